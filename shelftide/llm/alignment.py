"""Token alignment between two tokenizers on the same texts, for cross-vocabulary distillation.

Both token sequences (*sides*) decode to the same bytes, so each token has a byte span. Two spans overlap
if and only if one contains the start of the other. An as-of join keyed by document matches each token
start to the covering token on the other side, and the union of both directions gives all *links*.
A *group* ends wherever both sides have a token boundary at the same byte offset.

Texts are encoded with a leading space. A text has no tokens if it is null or empty, or if either tokenizer
fails to round-trip it byte for byte. Long texts are aligned without truncation, using memory proportional
to their length. Ids may be null or duplicated, each row gets its own result, and other columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.llm.batches import (
    iter_document_chunks,
    concat_segments,
    to_list_array,
    segment_sums,
    iter_text_chunks,
)
from shelftide.llm.byte_encoders import ByteEncoder, split_before_spaces
from shelftide.llm.frames import (
    max_broadcast_rows,
    share,
    unique_column_name,
    sanitize_text,
)
from shelftide.operators.joins import skew_join
from shelftide.sources.scratch import materialize

Columns = dict[str, np.ndarray | pa.Array]

# Output schema of Alignment.tallies.
PAIR_COUNTS_SCHEMA = "pairs array<long>, repeats array<int>"

# Encoding is faster on large batches of words, while alignment is faster on arrays that fit in the CPU cache.
_ENCODED_BYTES = 4 << 20
_ALIGNED_BYTES = 256 << 10
_PAIR_COUNTS_PER_CHUNK = 1 << 18
_ID_BITS = 20


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's output for a batch of documents: flattened token ``ids`` and per-document token ``counts``."""

    ids: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the document index of each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def split(self, num_docs: int) -> tuple["Tokens", "Tokens"]:
        """Split into the tokens of the first ``num_docs`` documents and the remainder."""
        num_tokens = self.counts[:num_docs].sum()
        return Tokens(self.ids[:num_tokens], self.counts[:num_docs]), Tokens(
            self.ids[num_tokens:], self.counts[num_docs:]
        )


@dataclass(frozen=True)
class Alignment:
    """Token alignment for a batch of documents. ``links`` and ``group_ends`` hold indices into ``a`` and ``b``."""

    a: Tokens
    b: Tokens
    links: tuple[np.ndarray, np.ndarray]
    link_counts: np.ndarray
    group_ends: tuple[np.ndarray, np.ndarray]
    group_counts: np.ndarray

    def lists(self) -> Columns:
        """Return the array columns output by :func:`align_tokens`."""
        columns = {}
        for prefix, side, links, group_ends in zip(
            "ab", (self.a, self.b), self.links, self.group_ends
        ):
            doc_offsets = np.cumsum(side.counts) - side.counts
            for suffix, values, counts in (
                ("ids", side.ids, side.counts),
                (
                    "links",
                    links - np.repeat(doc_offsets, self.link_counts),
                    self.link_counts,
                ),
                (
                    "group_ends",
                    group_ends - np.repeat(doc_offsets, self.group_counts),
                    self.group_counts,
                ),
            ):
                columns[f"{prefix}_{suffix}"] = to_list_array(
                    values.astype(np.int32), counts
                )
        return columns

    def tallies(self) -> Columns:
        """Return each document's distinct linked token id ``pairs``, bit-packed as integers, and their link counts."""
        doc_indices = np.repeat(np.arange(len(self.link_counts)), self.link_counts)
        keys = (
            doc_indices << _ID_BITS | self.a.ids[self.links[0]]
        ) << _ID_BITS | self.b.ids[self.links[1]]
        keys, frequencies = np.unique(keys, return_counts=True)
        pairs_per_doc = np.bincount(
            keys >> 2 * _ID_BITS, minlength=len(self.link_counts)
        )
        pairs = keys & ((1 << 2 * _ID_BITS) - 1)
        return {
            "pairs": to_list_array(pairs, pairs_per_doc),
            "repeats": to_list_array(frequencies.astype(np.int32), pairs_per_doc),
        }

    def written_groups(self) -> pa.Array:
        """Serialize each document's groups to bytes in the format ``a1,a2|b1;a3|b2,b3``, with decimal token ids."""
        (a_ends, b_ends), doc_sizes = self.group_ends, self.a.counts + self.b.counts
        a_sizes = np.diff(a_ends, prepend=0)
        b_sizes = np.diff(b_ends, prepend=0)
        ids = np.empty(doc_sizes.sum(), np.int32)
        delimiter_codes = np.zeros(doc_sizes.sum(), np.int32)
        ids[np.arange(len(self.a.ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = (
            self.a.ids
        )
        ids[np.arange(len(self.b.ids)) + np.repeat(a_ends, b_sizes)] = self.b.ids
        for code, ends in enumerate(
            (
                a_ends + b_ends - b_sizes,
                a_ends + b_ends,
                np.cumsum(doc_sizes)[doc_sizes > 0],
            ),
            1,
        ):
            delimiter_codes[ends - 1] = code
        delimiters = pa.array([",", "|", ";", ""])
        dict_array = pa.array(
            ids * len(delimiters) + delimiter_codes
        ).dictionary_encode()
        token_ids, delimiter_codes = np.divmod(
            dict_array.dictionary.to_numpy(), len(delimiters)
        )
        formatted_ids = pc.binary_join_element_wise(
            pa.array(token_ids).cast(pa.string()), delimiters.take(delimiter_codes), ""
        )
        return concat_segments(formatted_ids.take(dict_array.indices), doc_sizes)


def align_tokens(
    docs: DataFrame, encoder_a: ByteEncoder, encoder_b: ByteEncoder
) -> DataFrame:
    """Return one row per document with ``doc_id`` and three arrays per tokenizer, in text order.

    ``a_ids`` and ``b_ids`` are the token ids. Link *i* connects the tokens at indices ``a_links[i]`` and
    ``b_links[i]``. Group *i* ends at the exclusive indices ``a_group_ends[i]`` and ``b_group_ends[i]``.
    """
    schema = ", ".join(
        f"{side}_{suffix} array<int>"
        for side in "ab"
        for suffix in ("ids", "links", "group_ends")
    )
    return map_alignments(docs, encoder_a, encoder_b, Alignment.lists, schema)


def map_alignments(
    docs: DataFrame,
    encoder_a: ByteEncoder,
    encoder_b: ByteEncoder,
    describe: Callable[[Alignment], Columns],
    schema: str,
) -> DataFrame:
    """Align each document and return ``doc_id`` with the columns that ``describe`` computes from the alignment.

    The full alignment is many times larger than the text.
    """
    if max(len(encoder_a.token_bytes), len(encoder_b.token_bytes)) > 1 << _ID_BITS:
        raise ValueError(f"A vocabulary may have at most {1 << _ID_BITS} ids.")
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.concat(F.lit(" "), sanitize_text()).alias("text"),
    )
    align_partition = partial(
        _align_batches, share(docs.sparkSession, (encoder_a, encoder_b)), describe
    )
    return texts_df.mapInArrow(align_partition, f"doc_id long, {schema}")


def count_pairs(doc_pairs_df: DataFrame) -> DataFrame:
    """Return a materialized table with one row per linked ``pair``: its ``a_id``, ``b_id`` and link ``count``.

    ``is_best`` flags the most frequent pair for each ``b_id``, including ties.
    """
    exploded_df = doc_pairs_df.select(F.inline(F.arrays_zip("pairs", "repeats")))
    counts_df = exploded_df.groupBy(F.col("pairs").alias("pair")).agg(
        F.sum("repeats").alias("count")
    )
    id_cols = {
        "a_id": F.shiftright("pair", _ID_BITS),
        "b_id": F.col("pair") % (1 << _ID_BITS),
    }
    counts_df = materialize(counts_df.withColumns(id_cols))
    with_max_df = counts_df.join(
        counts_df.groupBy("b_id").agg(F.max("count").alias("highest")), "b_id"
    )
    return materialize(
        with_max_df.selectExpr(
            "pair", "a_id", "b_id", "count", "count = highest AS is_best"
        )
    )


def score_links(doc_pairs_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``repeats`` with the number of best-pair links (``n_best``) and ``count_sum`` over all links.

    The most frequent pairs are broadcast, up to the broadcast limit, and the rest are looked up with a join.
    """
    spark = doc_pairs_df.sparkSession
    columns = ("pair", "count", "is_best")
    top_pairs = (
        counts_df.select(*columns)
        .orderBy(F.desc("count"))
        .limit(max_broadcast_rows(spark, 17))
        .toArrow()
    )
    broadcast_lookup = share(
        spark,
        (
            pd.Index(top_pairs["pair"].to_numpy()),
            *(top_pairs[name].to_numpy() for name in columns[1:]),
        ),
    )

    @F.arrow_udf(
        "n_best long, count_sum long, rare array<struct<pair long, repeats int>>"
    )
    def score_frequent_pairs(pairs: pa.Array, frequencies: pa.Array) -> pa.Array:
        chunk_size = max(
            1, len(pairs) * _PAIR_COUNTS_PER_CHUNK // max(len(pairs.values), 1)
        )
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(pairs), chunk_size)
        )
        return pa.concat_arrays(
            _score_link_batch(*broadcast_lookup.value, pairs[chunk], frequencies[chunk])
            for chunk in chunks
        )

    row_id_col, partial_col, rare_col = (
        unique_column_name(doc_pairs_df, name) for name in ("row", "own", "rest")
    )
    partial_df = doc_pairs_df.withColumns(
        {
            partial_col: score_frequent_pairs("pairs", "repeats"),
            row_id_col: F.monotonically_increasing_id(),
        }
    )
    partial_df = materialize(partial_df.drop("pairs", "repeats"))
    rare_df = skew_join(
        partial_df.select(row_id_col, F.inline(F.col(partial_col).rare)),
        counts_df.select(*columns),
        "pair",
        "inner",
    )
    rare_sums = F.expr(
        "struct(sum(repeats * int(is_best)) AS n_best, sum(repeats * count) AS count_sum)"
    ).alias(rare_col)
    totals = {
        name: F.col(partial_col)[name] + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        partial_df.join(rare_df.groupBy(row_id_col).agg(rare_sums), row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, partial_col, rare_col)
    )


def _align_batches(
    encoders: Broadcast,
    describe: Callable[[Alignment], Columns],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabularies = [encoder.token_bytes for encoder in encoders.value]
    for doc_ids, chunk_texts in iter_document_chunks(batches, _ENCODED_BYTES):
        words = split_before_spaces(chunk_texts)
        remaining_tokens = [
            Tokens(*encoder.encode_split(*words)) for encoder in encoders.value
        ]
        for texts in iter_text_chunks(chunk_texts, _ALIGNED_BYTES):
            sides, remaining_tokens = zip(
                *(side.split(len(texts)) for side in remaining_tokens)
            )
            alignment = _align(
                *_filter_lossless_tokens(texts, sides, vocabularies), vocabularies
            )
            yield pa.record_batch(
                {"doc_id": doc_ids[: len(texts)], **describe(alignment)}
            )
            doc_ids = doc_ids[len(texts) :]


def _filter_lossless_tokens(
    texts: pa.Array, sides: tuple[Tokens, ...], vocabularies: list[pa.Array]
) -> list[Tokens]:
    """Drop both sides' tokens for texts that contain only the leading space or fail to round-trip on either side."""
    is_valid = pc.binary_length(texts).to_numpy() > 1
    for side, vocabulary in zip(sides, vocabularies):
        decoded = concat_segments(vocabulary.take(side.ids), side.counts)
        is_valid &= pc.equal(decoded, texts.cast(decoded.type)).to_numpy(
            zero_copy_only=False
        )
    return [
        Tokens(side.ids[np.repeat(is_valid, side.counts)], side.counts * is_valid)
        for side in sides
    ]


def _align(a: Tokens, b: Tokens, vocabularies: list[pa.Array]) -> Alignment:
    a_spans, b_spans = map(_token_byte_spans, (a, b), vocabularies)
    a_to_b = _find_covering_tokens(a_spans, b_spans)
    b_to_a = _find_covering_tokens(b_spans, a_spans)
    # Tokens with the same start match in both directions, so add only the b tokens that start inside an a token.
    interior_indices = np.flatnonzero(
        a_spans["start"].to_numpy()[b_to_a] != b_spans["start"].to_numpy()
    )
    # The alignment is monotonic, so sorting each side independently keeps the links paired.
    a_links = np.sort(
        np.r_[np.arange(len(a.ids)), b_to_a[interior_indices]], kind="stable"
    )
    b_links = np.sort(np.r_[a_to_b, interior_indices], kind="stable")
    is_group_end = (
        a_spans["end"].to_numpy()[a_links] == b_spans["end"].to_numpy()[b_links]
    )
    link_counts = np.diff(np.searchsorted(a_links, np.r_[0, np.cumsum(a.counts)]))
    group_ends = a_links[is_group_end] + 1, b_links[is_group_end] + 1
    return Alignment(
        a,
        b,
        (a_links, b_links),
        link_counts,
        group_ends,
        segment_sums(is_group_end, link_counts),
    )


def _token_byte_spans(side: Tokens, vocabulary: pa.Array) -> pd.DataFrame:
    """Return each token's byte span. Offsets accumulate across documents because the as-of join needs sorted keys."""
    lengths = pc.binary_length(vocabulary).to_numpy()[side.ids]
    ends = np.cumsum(lengths)
    return pd.DataFrame(
        {"document": side.owners(), "start": ends - lengths, "end": ends}, copy=False
    )


def _find_covering_tokens(spans: pd.DataFrame, other_spans: pd.DataFrame) -> np.ndarray:
    """Return, for each token, the index of the token in ``other_spans`` that contains its first byte."""
    join_keys = ["document", "start"]
    indexed_spans = other_spans[join_keys].assign(position=np.arange(len(other_spans)))
    return pd.merge_asof(spans[join_keys], indexed_spans, on="start", by="document")[
        "position"
    ].to_numpy()


def _score_link_batch(
    pair_index: pd.Index,
    counts: np.ndarray,
    is_best: np.ndarray,
    pairs: pa.Array,
    frequencies: pa.Array,
) -> pa.Array:
    lengths, pairs, frequencies = (
        pairs.value_lengths().to_numpy(),
        pairs.flatten().to_numpy(),
        frequencies.flatten().to_numpy(),
    )
    lookup_indices = pair_index.get_indexer(pairs)
    is_rare = lookup_indices < 0
    matched = np.flatnonzero(lookup_indices >= 0)
    rare_lengths = segment_sums(is_rare, lengths)
    sums = (
        segment_sums(
            values[lookup_indices[matched]] * frequencies[matched],
            lengths - rare_lengths,
        )
        for values in (is_best, counts)
    )
    rare_pairs = pa.StructArray.from_arrays(
        [pairs[is_rare], frequencies[is_rare]], ["pair", "repeats"]
    )
    return pa.StructArray.from_arrays(
        [*sums, to_list_array(rare_pairs, rare_lengths)],
        ["n_best", "count_sum", "rare"],
    )
