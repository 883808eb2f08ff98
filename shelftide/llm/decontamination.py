"""Detect and remove benchmark text in a corpus using only built-in DataFrame functions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. The benchmark's word n-grams are broadcast as a hash set. Every window of every document
is hashed and looked up map-side, and each hit is verified by comparing its words.

N-grams are hashed on a prefix as long as the shortest n-gram, so one scan covers all lengths. The
set's size is bounded for any benchmark: a larger benchmark only lets more false positives through to
verification. If the n-grams themselves are too large to broadcast, verification uses a shuffle join,
and candidates are first filtered against a second hash set of full n-grams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.llm.frames import (
    ascii_lower,
    join_lookup,
    max_broadcast_rows,
    fits_broadcast,
    unique_column_name,
    sanitize_text,
)
from shelftide.sources.scratch import materialize

# All non-alphanumeric ASCII. Java regexes use a lookup table for single characters but test ranges one by one.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` by matching documents against a benchmark of (``item_id``, ``text``).

    An item's windows are its runs of ``window`` words; a shorter item is a single window, and an item
    that is null or has no words has none. ``hit_words`` holds the sorted, zero-based positions of the
    document's words covered by a matching window. ``items`` holds the distinct ids of the matching
    items as sorted strings, with a null id as the empty string. A null or empty document has no
    words, very long documents are checked in full, and an empty benchmark matches nothing.
    """
    # Count words before joining the hits, so that no text is shuffled if the caller selects only the metrics.
    docs_with_counts = docs.withColumn(
        "n_words",
        F.regexp_count(sanitize_text(), F.lit(f"[^{_SEPARATORS}]+")).cast("long"),
    )
    marked, hits_col = _with_hits(docs_with_counts, benchmark, window)
    array_columns = {
        name: F.coalesce(F.col(hits_col)[name], F.array())
        for name in ("hit_words", "items")
    }
    return marked.withColumns(array_columns).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents in which :func:`mark_contamination` finds no hits, with their columns unchanged."""
    is_hit_col = unique_column_name(docs, "is_hit")
    contaminated_keys = (
        _find_verified_hits(docs, _with_constant_item_id(benchmark), window)
        .select("key", F.lit(True).alias(is_hit_col))
        .distinct()
    )
    return (
        join_lookup(docs, _text_key(), contaminated_keys, F.octet_length("key"))
        .where(F.isnull(is_hit_col))
        .drop(is_hit_col)
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from each document. Null texts stay null."""
    marked, hits_col = _with_hits(docs, _with_constant_item_id(benchmark), window)
    leading_separators = F.regexp_extract(sanitize_text(), f"^[{_SEPARATORS}]*", 0)
    words_with_separators = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )

    def remove_hit_words(words: Column) -> Column:
        clean_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), F.col(hits_col)["hit_words"]
        )
        return F.array_join(
            F.transform(clean_positions, lambda position: words[position]), ""
        )

    cleaned_text = F.concat(
        leading_separators,
        F.transform(F.array(words_with_separators), remove_hit_words)[0],
    )
    return marked.withColumn(
        "text", F.when(F.isnull(hits_col), F.col("text")).otherwise(cleaned_text)
    ).drop(hits_col)


def _with_constant_item_id(benchmark: DataFrame) -> DataFrame:
    """Give all items the same id, so that an n-gram shared by many items does not collect a long list of ids."""
    return benchmark.select(F.lit("").alias("item_id"), "text")


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of their hits (null if clean), and the name of that column."""
    verified_hits = _find_verified_hits(docs, benchmark, window)
    hit_spans = F.collect_set(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("hit_words")
    hits_by_key = verified_hits.groupBy("key").agg(
        hit_spans, F.collect_set("items").alias("items")
    )
    hit_fields = [
        F.sort_array(F.array_distinct(F.flatten(name))).alias(name)
        for name in ("hit_words", "items")
    ]
    hits_col = unique_column_name(docs, "hits")
    row_bytes = (
        96
        + 4 * F.size(f"{hits_col}.hit_words")
        + F.octet_length(F.array_join(f"{hits_col}.items", " " * 16))
    )
    return (
        join_lookup(
            docs,
            _text_key(),
            hits_by_key.select("key", F.struct(*hit_fields).alias(hits_col)),
            row_bytes,
        ),
        hits_col,
    )


def _text_key() -> Column:
    """Hash the text into a join key. Hits depend only on the text, so duplicates are merged before the shuffle."""
    return F.unhex(F.sha2(sanitize_text(), 256))


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct benchmark ``ngram``, with its ``length`` in words and its ``items``."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _words()
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).where(
        "length > 0"
    )
    by_ngram = _explode_window_starts(items, F.col("length")).groupBy(
        _ngram_text(), "length"
    )
    return materialize(by_ngram.agg(F.sort_array(F.collect_set("item")).alias("items")))


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return each occurrence of a benchmark n-gram: the text's ``key``, ``start``, ``length`` and the n-gram's ``items``."""
    ngrams = _build_benchmark_ngrams(benchmark, window)
    num_ngrams, min_length = ngrams.agg(
        F.count("*"), F.coalesce(F.min("length"), F.lit(window))
    ).first()
    slot = _bloom_slot(
        num_ngrams,
        max_broadcast_rows(docs.sparkSession, 32 + 4 * (window - min_length + 1)),
    )
    # Passing key and words through a generator makes Spark compute them once per text, not once per use.
    texts = docs.select(F.inline(F.array(F.struct(_text_key().alias("key"), _words()))))
    ngram_prefixes = ngrams.withColumns(
        {"words": F.split("ngram", " "), "start": F.lit(0)}
    )
    prefix_matches = _prefilter_by_hash(
        _explode_window_starts(texts, F.lit(min_length)),
        ngram_prefixes,
        _ngram_hash(min_length),
        slot,
    )
    candidates = prefix_matches.withColumn("length", F.explode("lengths")).select(
        "key", "start", _ngram_text()
    )
    if fits_broadcast(
        ngrams,
        48 + F.octet_length("ngram") + F.octet_length(F.array_join("items", " " * 16)),
    ):
        ngrams = F.broadcast(ngrams)
    else:
        # The prefix filter removes almost nothing when the shortest item has only one or two words.
        candidates = _prefilter_by_hash(
            candidates, ngrams, F.xxhash64("ngram"), slot
        ).drop("lengths")
    return candidates.join(ngrams, "ngram").drop("ngram")


def _prefilter_by_hash(
    df: DataFrame, ngrams: DataFrame, hash_expr: Column, slot: Column
) -> DataFrame:
    """Keep rows whose hash may match an n-gram's, and add the ``lengths`` of the n-grams in their slot."""
    df, ngrams = (
        side.withColumn("hash", hash_expr).withColumn("slot", slot)
        for side in (df, ngrams)
    )
    bloom_filter = ngrams.groupBy("slot").agg(
        F.bit_or(_bloom_mask()).alias("bits"), F.collect_set("length").alias("lengths")
    )
    candidates = df.join(F.broadcast(bloom_filter), "slot").where(
        F.col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask()
    )
    return candidates.drop("hash", "slot", "bits")


def _bloom_slot(num_hashes: int, max_slots: int) -> Column:
    """Map each ``hash`` to its own slot if all of them fit. Otherwise hashes share slots, as in a Bloom filter."""
    return (
        F.col("hash")
        if num_hashes <= max_slots
        else F.col("hash").bitwiseAND(2 ** (max_slots.bit_length() - 1) - 1)
    )


def _bloom_mask() -> Column:
    """Set up to three of 64 bits, selected by the high bits of ``hash``. The low bits select the slot."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(sanitize_text()), F.lit(f"[^{_SEPARATORS}]+"), 0
    ).alias("words")


def _explode_window_starts(texts: DataFrame, length: Column) -> DataFrame:
    """Return one row per ``start`` position of a sliding window of ``length`` over ``words``."""
    last_start = F.size("words") - length
    return texts.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )


def _ngram_hash(length: int) -> Column:
    return F.xxhash64(
        *(F.get("words", F.col("start") + offset) for offset in range(length))
    )


def _ngram_text() -> Column:
    return F.array_join(
        F.slice("words", F.col("start") + 1, F.col("length")), " "
    ).alias("ngram")
