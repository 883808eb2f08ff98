"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) P(word | class).

Based on Brown et al., "Class-Based n-gram Models of Natural Language" (1992). Texts are split on
ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.

All counts are computed over the full training set. Training first clusters a bounded set of *units*:
each of the most frequent words is its own unit, and the remaining words are pooled by suffix. Spark then
counts the neighbors of each pooled word by class and reassigns it to its best class, regardless of its
frequency or the vocabulary size. Only out-of-vocabulary words fall back to their suffix's class. Every word
keeps its exact count and class: common words are broadcast, and the rest are looked up with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelftide.llm.batches import (
    to_list_array,
    segment_sums,
    split_words,
    iter_text_chunks,
)
from shelftide.llm.frames import share, sanitize_text
from shelftide.llm.word_classes import (
    count_class_bigrams,
    exchange_clustering,
    reassign_classes,
)
from shelftide.operators.joins import skew_join
from shelftide.sources.scratch import materialize

_SUFFIX_LENGTH = 3
_MAX_BROADCAST_WORD_LENGTH = 48
_WORDS_PER_CHUNK = 500
# Score terms are rounded to multiples of this step so that their sum does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-38
_TEXT_BYTES_PER_CHUNK = 4 << 20
# Tokens missing from the broadcast lexicon: their position, and the assumed classes of the token and its two neighbors.
_RARE_TOKENS_SCHEMA = (
    "rare array<struct<word string, place int, before int, assumed int, after int>>"
)


@dataclass(frozen=True)
class ClassModelConfig:
    """Model size settings. ``broadcast_words`` only shifts work between a broadcast and a join.

    Every word seen at least ``min_count`` times is assigned a class based on its own neighbors.
    """

    classes: int = 64
    word_units: int = 1280
    ending_units: int = 766
    sweeps: int = 6
    broadcast_words: int = 400_000
    min_count: int = 1


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit ids: 0 for end-of-text, then ``words``, then the suffixes in ``endings``, then a catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        suffix_indices = pc.index_in(
            pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), value_set=self.endings
        )
        suffix_units = pc.add(
            suffix_indices.fill_null(len(self.endings)), len(self.words)
        )
        return 1 + pc.coalesce(
            pc.index_in(words, value_set=self.words), suffix_units
        ).to_numpy().astype(np.int32)


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``word_counts`` is a materialized table of (``word``, ``count``, ``moved_to``), and ``common_words``
    holds its most frequent rows. A word's class is ``moved_to`` or, if that is null, its unit's class
    in ``classes``. ``transitions[a, b]`` is P(class b | class a), with Witten-Bell smoothing towards the
    class frequencies. P(word | class) is the word's count plus one, divided by the class's entry in
    ``class_sizes``, which reserves probability mass for one unseen word per class.
    """

    word_counts: DataFrame
    common_words: pa.Table
    documents: int
    tokens: int
    distinct_tokens: int
    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    class_sizes: np.ndarray


def train_class_model(
    docs: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Train a model on the ``text`` column. Null or empty texts count as one end token, and duplicate rows all count."""
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    short_words = word_counts.where(is_short)
    histogram = sorted(
        short_words.groupBy(_frequency_bucket()).count().collect(), reverse=True
    )
    units, words_per_unit = _build_unit_vocabulary(
        word_counts, _get_top_words(short_words, histogram, config.word_units), config
    )

    bigrams = _build_bigram_matrix(texts, units.of, len(units))
    classes = np.unique(
        exchange_clustering(bigrams, config.classes, config.sweeps), return_inverse=True
    )[1]
    reassignments = _compute_reassignments(
        texts,
        units,
        classes,
        count_class_bigrams(bigrams, classes, classes.max() + 1),
        config.min_count,
    )
    word_counts = materialize(
        word_counts.join(reassignments.drop("moved_from"), "word", "left")
    )
    common_words = _collect_common_words(
        word_counts.where(is_short), histogram, config.broadcast_words
    )
    words_per_class = np.bincount(classes, words_per_unit)
    for old_class, new_class, num_words in (
        reassignments.groupBy("moved_from", "moved_to").count().collect()
    ):
        words_per_class[[old_class, new_class]] += -num_words, num_words

    pair_counts = _count_class_pairs(
        texts, _Lexicon(units, classes, common_words), reassignments
    )
    class_totals = pair_counts.sum(axis=1)
    num_successors = np.count_nonzero(pair_counts, axis=1)[:, None] + 1
    num_documents = int(class_totals[0])
    return ClassModel(
        word_counts=word_counts,
        common_words=common_words,
        documents=num_documents,
        tokens=int(class_totals.sum()),
        distinct_tokens=int(words_per_unit.sum()) + (num_documents > 0),
        units=units,
        classes=classes,
        transitions=(
            pair_counts + num_successors * (class_totals + 1) / (class_totals + 1).sum()
        )
        / (class_totals[:, None] + num_successors),
        class_sizes=class_totals + words_per_class + 1,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the whole text under the class model, and ``unigram_score``
    is the same under an add-one unigram model. ``n_known`` counts the tokens seen in training. A null
    or empty text counts as one end token. Ids may be null or duplicated, other columns are ignored, and
    a model trained on an empty corpus still gives finite scores.
    """
    transition_scores = np.log10(model.transitions / model.class_sizes)
    scorer = _Scorer(
        _Lexicon(model.units, model.classes, model.common_words), transition_scores
    )
    schema = f"doc_id long, n_tokens long, class_part double, known long, counted double, {_RARE_TOKENS_SCHEMA}"
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    partial_scores = texts.mapInArrow(
        partial(_score_batches, share(docs.sparkSession, scorer)), schema
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_df = skew_join(
        partial_scores.select("row", F.inline("rare")),
        model.word_counts,
        "word",
        "inner",
    )
    score_lookup = F.lit(transition_scores.ravel())
    rare_df = (
        _rare_bigram_cells(rare_df, len(transition_scores), F.col("count"))
        .groupBy("row")
        .agg(
            F.count("carried").alias("rare_known"),
            _deterministic_sum(F.log10(F.col("carried") + 1)).alias("rare_counted"),
            _deterministic_sum(
                score_lookup[F.col("new")] - score_lookup[F.col("old")]
            ).alias("change"),
        )
    )
    log_count_sum = (
        F.col("counted")
        + F.coalesce("rare_counted", F.lit(0.0))
        + log10(model.documents + 1)
    )
    score = F.col("class_part") + F.coalesce("change", F.lit(0.0)) + log_count_sum
    return partial_scores.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (
            F.col("known")
            + F.coalesce("rare_known", F.lit(0))
            + int(model.documents > 0)
        ).alias("n_known"),
        (
            log_count_sum
            - F.col("n_tokens") * log10(model.tokens + model.distinct_tokens + 1)
        ).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _Lexicon:
    """Word counts and classes available within a task. Any other word is assumed to have its unit's class."""

    units: UnitVocabulary
    classes: np.ndarray
    words: pa.Table

    def moved(self) -> "_Lexicon":
        """Return a smaller lexicon of only the reassigned words, which yields the same classes."""
        return _Lexicon(self.units, self.classes, self.words.drop_null())

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and count. The count is 0 for words not in the lexicon."""
        matches = self.words.drop_columns("word").take(
            pc.index_in(words, value_set=self.words["word"])
        )
        classes = pc.coalesce(
            matches["moved_to"],
            pa.array(self.classes[self.units.of(words)], pa.int32()),
        )
        return classes.to_numpy(), matches["count"].fill_null(0).to_numpy()


@dataclass(frozen=True)
class _Scorer:
    """The bounded-size part of a model. Scores everything except the counts and reassignments of rare words."""

    lexicon: _Lexicon
    steps: np.ndarray

    def score(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        vocab, codes, lengths = split_words(pc.ascii_lower(texts))
        classes, counts = self.lexicon.look_up(vocab)
        previous, current = _neighbors(classes[codes], lengths)
        is_common = (counts > 0)[codes]
        num_known = segment_sums(is_common, lengths)
        return {
            "n_tokens": lengths + 1,
            "class_part": segment_sums(self.steps[previous, current], lengths + 1),
            "known": num_known,
            "counted": segment_sums(np.log10(counts + 1)[codes], lengths),
            "rare": _collect_rare_tokens(vocab, codes, lengths, classes, counts),
        }


def _score_batches(
    scorer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_CHUNK):
            yield pa.record_batch(
                {"doc_id": doc_ids[: len(texts)], **scorer.value.score(texts)}
            )
            doc_ids = doc_ids[len(texts) :]


def _collect_rare_tokens(
    vocab: pa.Array,
    codes: np.ndarray,
    lengths: np.ndarray,
    classes: np.ndarray,
    counts: np.ndarray,
) -> pa.ListArray:
    is_rare = (counts == 0)[codes]
    previous, current = _neighbors(classes[codes], lengths)
    positions = np.flatnonzero(_neighbors(is_rare, lengths)[1]).astype(np.int32)
    fields = (
        vocab.take(codes[is_rare]),
        positions,
        previous[positions],
        current[positions],
        current[positions + 1],
    )
    tokens = pa.StructArray.from_arrays(
        fields, ["word", "place", "before", "assumed", "after"]
    )
    return to_list_array(tokens, segment_sums(is_rare, lengths))


def _extract_rare_token_batches(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_CHUNK):
            vocab, codes, lengths = split_words(pc.ascii_lower(texts))
            yield pa.record_batch(
                {
                    "rare": _collect_rare_tokens(
                        vocab, codes, lengths, *lexicon.value.look_up(vocab)
                    )
                }
            )


def _deterministic_sum(values: Column) -> Column:
    return F.sum(F.rint(values / _QUANTIZATION_STEP)) * _QUANTIZATION_STEP


def _rare_bigram_cells(
    rare_tokens: DataFrame, size: int, token_value: Column
) -> DataFrame:
    """Return each bigram that contains a rare token, with its ``row`` and flat index in the class-pair matrix.

    ``old`` and ``new`` are the indices before and after reassignment. ``carried`` is the second token's ``token_value``.
    """
    adjacent_bigrams = F.expr(
        "stack(2, place, before, assumed, NULL, moved_to, carried, place + 1, assumed, after, moved_to, NULL, NULL)"
        " AS (bigram, old_left, old_right, new_left, new_right, carried)"
    )
    bigrams = (
        rare_tokens.withColumn("carried", token_value)
        .select("row", adjacent_bigrams)
        .groupBy("row", "bigram", "old_left", "old_right")
    )
    left, right = (
        F.coalesce(F.max(f"new_{side}"), f"old_{side}") for side in ("left", "right")
    )
    cells = bigrams.agg(
        (left * size + right).alias("new"), F.max("carried").alias("carried")
    )
    return cells.select(
        "row",
        (F.col("old_left") * size + F.col("old_right")).alias("old"),
        "new",
        "carried",
    )


def _count_class_pairs(
    texts: DataFrame, lexicon: _Lexicon, reassignments: DataFrame
) -> np.ndarray:
    """Count class bigrams after applying all reassignments, including those missing from the lexicon."""
    reassigned_lexicon = lexicon.moved()
    size = int(lexicon.classes.max()) + 1
    broadcast_lexicon = share(texts.sparkSession, reassigned_lexicon)
    pair_counts = _build_bigram_matrix(
        texts, lambda words: broadcast_lexicon.value.look_up(words)[0], size
    )
    if reassignments.count() > len(reassigned_lexicon.words):
        rare_tokens = texts.mapInArrow(
            partial(_extract_rare_token_batches, share(texts.sparkSession, lexicon)),
            _RARE_TOKENS_SCHEMA,
        )
        rare_tokens = materialize(
            rare_tokens.withColumn("row", F.monotonically_increasing_id())
        ).select("row", F.inline("rare"))
        changes = (
            _rare_bigram_cells(
                skew_join(rare_tokens, reassignments, "word", "inner"), size, F.lit(0)
            )
            .groupBy("old", "new")
            .count()
        )
        deltas = changes.selectExpr(
            "stack(2, old, -count, new, count) AS (cell, count)"
        )
        pair_counts += _collect_count_matrix(deltas, size)
    return pair_counts


def _compute_reassignments(
    texts: DataFrame,
    units: UnitVocabulary,
    classes: np.ndarray,
    pairs: np.ndarray,
    min_count: int,
) -> DataFrame:
    """Run one parallel exchange step and return a materialized table of the words that leave their suffix's class."""
    schema = "word string, unit int, slots array<int>, counts array<long>"
    neighbor_counts = texts.mapInArrow(
        partial(_count_neighbors, units, classes), schema
    )
    by_word = neighbor_counts.repartition("word").sortWithinPartitions("word")
    schema = "word string, moved_from int, moved_to int"
    return materialize(
        by_word.mapInArrow(partial(_reassign_words, classes, pairs, min_count), schema)
    )


def _count_neighbors(
    units: UnitVocabulary, classes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each pooled word's neighbors, with a slot per following class, per preceding class, and for self-bigrams."""
    num_classes = classes.max() + 1
    num_slots = 2 * num_classes + 1
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_CHUNK):
            vocab, codes, lengths = split_words(pc.ascii_lower(texts))
            unit_ids = np.insert(units.of(vocab), 0, 0)
            class_ids = classes[unit_ids]
            is_pooled = unit_ids > len(units.words)
            previous, current = _neighbors(codes + 1, lengths)
            differs = previous != current
            following = (
                previous * num_slots
                + np.where(differs, class_ids[current], 2 * num_classes)
            )[is_pooled[previous]]
            preceding = (current * num_slots + num_classes + class_ids[previous])[
                is_pooled[current] & differs
            ]
            cells, counts = np.unique(np.r_[following, preceding], return_counts=True)
            word_ids, sizes = np.unique(cells // num_slots, return_counts=True)
            list_columns = {
                "slots": to_list_array((cells % num_slots).astype(np.int32), sizes),
                "counts": to_list_array(counts, sizes),
            }
            yield pa.record_batch(
                {
                    "word": vocab.take(word_ids - 1),
                    "unit": unit_ids[word_ids],
                    **list_columns,
                }
            )


def _reassign_words(
    classes: np.ndarray,
    pairs: np.ndarray,
    min_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_slots = 2 * len(pairs) + 1

    def reassign_chunk(
        words: pa.Array, old_classes: np.ndarray, neighbor_counts: np.ndarray
    ) -> pa.RecordBatch:
        new_classes = reassign_classes(pairs, old_classes, neighbor_counts).astype(
            np.int32
        )
        reassignments = pa.record_batch(
            {
                "word": words,
                "moved_from": old_classes.astype(np.int32),
                "moved_to": new_classes,
            }
        )
        return reassignments.filter(
            (new_classes != old_classes)
            & (neighbor_counts[:, len(pairs) :].sum(axis=1) >= min_count)
        )

    # Buffer the last word of each batch, since its rows may continue in the next batch.
    pending = None
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["word"])
        words, run_ends = runs.values, runs.run_ends.to_numpy()
        word_indices = np.repeat(
            np.arange(len(words)), np.diff(run_ends, prepend=0)
        ).repeat(batch["slots"].value_lengths())
        slots, counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "counts")
        )
        neighbor_counts = np.bincount(
            word_indices * num_slots + slots, counts, len(words) * num_slots
        ).reshape(-1, num_slots)
        old_classes = classes[batch["unit"].to_numpy()[run_ends - 1]]
        if pending and pending[0] == words[:1]:
            neighbor_counts[:1] += pending[2]
        elif pending:
            yield reassign_chunk(*pending)
        for start in range(0, len(words) - 1, _WORDS_PER_CHUNK):
            chunk = slice(start, min(start + _WORDS_PER_CHUNK, len(words) - 1))
            yield reassign_chunk(
                words[chunk], old_classes[chunk], neighbor_counts[chunk]
            )
        pending = words[-1:], old_classes[-1:], neighbor_counts[-1:]
    if pending:
        yield reassign_chunk(*pending)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_CHUNK):
            vocab, codes, _ = split_words(pc.ascii_lower(texts))
            yield pa.record_batch({"word": vocab, "count": np.bincount(codes)})


def _build_bigram_matrix(
    texts: DataFrame, group_of: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    return _collect_count_matrix(
        texts.mapInArrow(
            partial(_count_bigrams, group_of, size), "cell int, count long"
        ),
        size,
    )


def _collect_count_matrix(cell_counts: DataFrame, size: int) -> np.ndarray:
    totals = cell_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros((size, size))
    matrix.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix


def _count_bigrams(
    group_of: Callable[[pa.Array], np.ndarray],
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size**2, np.int64)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_CHUNK):
            vocab, codes, lengths = split_words(pc.ascii_lower(texts))
            previous, current = _neighbors(group_of(vocab)[codes], lengths)
            np.add.at(counts, previous * size + current, 1)
    cells = np.flatnonzero(counts).astype(np.int32)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _neighbors(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (previous, current) token arrays, with a 0 that ends each text and also precedes the next."""
    tokens = np.insert(values, np.cumsum(lengths), 0)
    return np.roll(tokens, 1), tokens


def _build_unit_vocabulary(
    word_counts: DataFrame, top_words: list[str], config: ClassModelConfig
) -> tuple[UnitVocabulary, np.ndarray]:
    """Return units for ``top_words`` and the most frequent suffixes of other words, and the number of words per unit."""
    other_words = word_counts.where(~F.col("word").isin(top_words))
    by_suffix = other_words.groupBy(
        F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending")
    )
    by_suffix = by_suffix.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words")
    )
    top_suffixes = (
        by_suffix.orderBy(F.desc("tokens"), "ending")
        .limit(config.ending_units)
        .collect()
    )
    words_per_unit = [0, *[1] * len(top_words), *(row.words for row in top_suffixes)]
    units = UnitVocabulary(
        pa.array(top_words, pa.string()),
        pa.array([row.ending for row in top_suffixes], pa.string()),
    )
    return units, np.array([*words_per_unit, word_counts.count() - sum(words_per_unit)])


def _frequency_bucket() -> Column:
    """Bucket ``count`` on a log scale. A histogram of the buckets finds frequent words without sorting the vocabulary."""
    return F.floor(8 * F.log2("count"))


def _get_top_words(
    word_counts: DataFrame, histogram: list[Row], size: int
) -> list[str]:
    running_totals = np.cumsum([num_words for _, num_words in histogram])
    buckets = [
        bucket
        for (bucket, num_words), total in zip(histogram, running_totals)
        if total - num_words < size
    ]
    ranked = word_counts.where(_frequency_bucket().isin(buckets)).orderBy(
        F.desc("count"), "word"
    )
    return [row.word for row in ranked.take(size)]


def _collect_common_words(
    word_counts: DataFrame, histogram: list[Row], max_words: int
) -> pa.Table:
    running_totals = np.cumsum([num_words for _, num_words in histogram])
    buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    return word_counts.where(_frequency_bucket().isin(buckets)).toArrow()
