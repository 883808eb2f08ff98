"""Pack documents into training sequences with best-fit decreasing to avoid unnecessary truncation.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are processed from
longest to shortest, and each is assigned to the open sequence with the least free space that fits it. A
segment tree over the remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal free space. The algorithm therefore
runs on the length histogram, whose size is bounded by the capacity, and assigns whole ranges at once. Spark
ranks the pieces of each length and joins them to the resulting plan. Packing efficiency matches a single
global pass over the corpus, with no extra underfilled sequences per partition.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftide.llm.batches import from_byte_buffers, iter_document_chunks, concat_ranges
from shelftide.llm.byte_encoders import ByteEncoder
from shelftide.llm.encoders import TextEncoder
from shelftide.llm.frames import share, unique_column_name, sanitize_text
from shelftide.session import get_shuffle_partitions
from shelftide.sources.scratch import materialize

_TEXT_BYTES_PER_CHUNK = 4 << 20
_BUCKETS_PER_PARTITION = 4


class Placement(NamedTuple):
    """Assigns pieces of one ``length`` ranked in [``first_rank``, ``end_rank``) to consecutive sequences.

    ``each`` is the number of pieces per sequence.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


class FreeSpaceTree:
    """Max segment tree that indexes ranges of open sequences by their free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, sequences: range) -> None:
        """Insert a range of sequences that each have the given free space."""
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range of sequences for ``length`` with its free space, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def split_into_pieces(
    docs: DataFrame, encoder: ByteEncoder | TextEncoder, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity``, shortest piece first.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its token offset in the document (``start``),
    its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only
    ``end_id``, and long text is never truncated. Document IDs may be null or duplicated. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    split_fn = partial(
        _split_batches, share(docs.sparkSession, encoder), end_id, capacity
    )
    return texts.mapInArrow(
        split_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, zero-based and without gaps.

    Pieces of equal ``length`` are ordered deterministically by a hash of their columns, and duplicate
    rows are placed separately. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``. Empty input returns no rows.
    """
    pieces = materialize(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    rank_col = unique_column_name(pieces, "rank")
    placement_col = unique_column_name(pieces, "step")
    placements = pa.array(
        plan_placements(histogram, capacity),
        pa.struct(dict.fromkeys(Placement._fields, pa.int64())),
    )
    plan = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.table({placement_col: placements}))
    )

    ranked = _with_rank(pieces, histogram, rank_col)
    placement = F.col(placement_col)
    index = F.col(rank_col) - F.col(placement_col).first_rank
    joined = ranked.join(
        plan,
        (F.col("length") == placement["length"])
        & (index >= 0)
        & (F.col(rank_col) < placement.end_rank),
    )
    sequence_id = placement.first_sequence + F.call_function(
        "div", index, placement.each
    )
    offset = placement.offset + index % placement.each * F.col("length")
    return joined.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        rank_col, placement_col
    )


def build_packed_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for masking."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    ).alias("ids")
    grouped = assigned_pieces.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    )


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Run best-fit decreasing on a histogram of piece lengths.

    Each length creates at most two new ranges of sequences, and a range holds fewer than ``sqrt(2 * capacity)``
    distinct lengths. The plan therefore has fewer than ``(2 * capacity) ** 1.5`` entries for any corpus.
    """
    tree = FreeSpaceTree(capacity)
    num_sequences = 0
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, sequences = tree.take_tightest(length) or (
                capacity,
                range(num_sequences, num_sequences + count),
            )
            # Adding a piece makes a sequence an even better fit, so keep filling it until no more pieces fit.
            per_sequence = min(free_space // length, count - rank)
            filled = sequences[: (count - rank) // per_sequence]
            plan.append(
                Placement(
                    length,
                    rank,
                    rank + per_sequence * len(filled),
                    filled.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank = plan[-1].end_rank
            tree.put(free_space - per_sequence * length, filled)
            if free_space == capacity:
                num_sequences = filled.stop
            else:
                tree.put(free_space, sequences[len(filled) :])
    return plan


def _with_rank(
    pieces: DataFrame, histogram: Mapping[int, int], rank_col: str
) -> DataFrame:
    """Rank pieces within each length, salting frequent lengths (such as full capacity) into buckets to avoid skew."""
    spark, (num_buckets_col, bucket_col, hash_col) = pieces.sparkSession, (
        unique_column_name(pieces, name) for name in ("lanes", "lane", "tie")
    )
    rows_per_bucket = sum(histogram.values()) / (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    bucket_counts = {
        bucket_col: list(histogram),
        num_buckets_col: [
            ceil(count / rows_per_bucket) for count in histogram.values()
        ],
    }
    bucket_counts = spark.createDataFrame(
        pa.table(
            {
                name: pa.array(values, pa.int64())
                for name, values in bucket_counts.items()
            }
        )
    )
    salted = pieces.withColumn(hash_col, F.xxhash64("*")).join(
        F.broadcast(bucket_counts), F.col("length") == F.col(bucket_col)
    )
    salted = salted.withColumn(
        bucket_col,
        F.struct("length", F.pmod(hash_col, num_buckets_col).alias("number")),
    )
    # Safe to broadcast: there is one bucket per length plus a few per partition, regardless of the piece count.
    rows_before = F.sum("count").over(
        Window.partitionBy(F.col(bucket_col)["length"]).orderBy(bucket_col)
    ) - F.col("count")
    bucket_offsets = F.broadcast(
        salted.groupBy(bucket_col)
        .count()
        .select(bucket_col, rows_before.alias(rank_col))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(bucket_col).orderBy(hash_col, "doc_id", "piece")
        )
        - 1
    )
    return (
        salted.join(bucket_offsets, bucket_col)
        .withColumn(rank_col, F.col(rank_col) + local_rank)
        .drop(num_buckets_col, bucket_col, hash_col)
    )


def _split_batches(
    encoder: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_document_chunks(batches, _TEXT_BYTES_PER_CHUNK):
        ids, token_counts = encoder.value.encode(texts)
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
        piece_counts = token_counts // capacity + 1
        doc_index = np.repeat(np.arange(len(texts)), piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (token_counts % capacity + 1)[doc_index] + piece_index * capacity
        start = np.maximum(end - capacity, 0)
        columns = {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
        }
        yield pa.record_batch(
            columns
            | {
                "ids": from_byte_buffers(
                    ids, ids.itemsize * np.r_[0, np.cumsum(end - start)]
                )
            }
        )
