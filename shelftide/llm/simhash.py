"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Spark range-partitions the distinct fingerprints by Gray rank, which gives evenly sized shards even
when the data is skewed. The bits common to each shard form the upper levels of the index, which
route a fingerprint only to the shards that could contain a neighbor. Each shard builds the lower
levels locally and streams the probes from other shards against them.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their
halves. Fingerprints are therefore indexed twice, once with each half leading, and a search allows
only that many differences in the leading half. This finds every edge and prunes much earlier.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelftide.llm.batches import to_list_array, iter_sorted_groups
from shelftide.llm.components import SpanningForest, with_component_ids
from shelftide.llm.frames import join_lookup, unique_column_name, sanitize_text
from shelftide.llm.gray_index import GrayIndex, gray_rank
from shelftide.operators.joins import skew_join, union_all
from shelftide.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
# Caps the size of the upper index levels, which are sent to every task. Beyond this limit, shards get larger.
_MAX_SHARDS = 1 << 17


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. A text with fewer than
    ``shingle_words`` words is a single shingle. A null or empty text has fingerprint 0 and is
    clustered like any other. Rows with duplicate ids are fingerprinted independently. A row with a
    null id can connect other rows, but ``component_id`` is null only if every id in the component
    is null. Long texts are not truncated. Other columns are ignored.
    """
    hashed = materialize(
        docs.select(
            "doc_id", simhash_fingerprint(sanitize_text(), shingle_words).alias("node")
        )
    )
    clusters = _cluster_fingerprints(hashed, max_distance, shard_rows)
    return skew_join(hashed, clusters, "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 50_000,
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`cluster_by_simhash` cluster, even if it has exact copies.

    Texts are not shuffled if the keys of the rows to drop are small enough to broadcast. Otherwise
    they are shuffled once. ``dropDuplicates`` runs only on the retained rows that have exact copies.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    node = simhash_fingerprint(sanitize_text(), shingle_words).alias("node")
    hashed = materialize(docs.select("doc_id", row_key.alias("identity"), node))
    min_keys = hashed.groupBy("node").agg(F.min("identity").alias("identity"))
    clustered = min_keys.join(
        _cluster_fingerprints(hashed, max_distance, shard_rows), "node"
    )
    retained = clustered.groupBy("component").agg(
        F.min("identity").alias("identity"), F.lit(True).alias("stays")
    )
    key_stats = union_all([hashed, retained]).groupBy(
        F.col("identity").cast("string").alias("key")
    )
    key_stats = key_stats.agg(
        F.count("node").alias("rows"), (F.count("stays") > 0).alias("stays")
    )
    duplicate_keys = materialize(key_stats.where("rows > 1 OR NOT stays"))
    flag_col = unique_column_name(docs, "listed")

    def flag_rows(keys: DataFrame) -> DataFrame:
        lookup = keys.select("key", F.lit(True).alias(flag_col))
        return join_lookup(docs, row_key.cast("string"), lookup, F.octet_length("key"))

    unique_docs = flag_rows(duplicate_keys).where(F.isnull(flag_col)).drop(flag_col)
    if duplicate_keys.where("stays").isEmpty():
        return unique_docs
    copies = (
        flag_rows(duplicate_keys.where("stays"))
        .where(F.col(flag_col))
        .withColumn(flag_col, row_key.cast("string"))
    )
    return unique_docs.union(copies.dropDuplicates([flag_col]).drop(flag_col))


def simhash_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased before hashing.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint_bytes(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text.cast("binary"))


def find_hamming_links(
    nodes: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return edges between distinct 64-bit ``node`` values within Hamming distance ``max_distance``.

    Redundant edges may be omitted, but the connected components are the same as with all such pairs.
    """
    num_shards = min(max(ceil(2 * nodes.count() / shard_rows), 1), _MAX_SHARDS)
    codes = nodes.selectExpr(
        "stack(2, 0, node, 1, shiftleft(node, 32) | shiftrightunsigned(node, 32)) AS (turned, code)"
    ).withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    # Odd shards hold fingerprints with their halves swapped.
    shard = (2 * F.spark_partition_id() + F.col("turned")).alias("shard")
    codes = materialize(
        codes.repartitionByRange(num_shards, "turned", "rank").select(shard, "code")
    )

    route = partial(_route_to_shards, _build_shard_indexes(codes), max_distance)
    routed = codes.mapInArrow(route, "shard int, visits boolean, codes array<long>")
    by_shard = routed.repartition(2 * num_shards, "shard").sortWithinPartitions(
        "shard", "visits"
    )
    return by_shard.mapInArrow(
        partial(_search_shards, max_distance), "source long, target long"
    )


def _fingerprint_bytes(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    return with_component_ids(
        nodes, find_hamming_links(nodes, max_distance, shard_rows)
    )


def _build_shard_indexes(codes: DataFrame) -> list[tuple[np.ndarray, GrayIndex]]:
    """Return ``(shard_ids, index)`` for the even shards and for the odd shards, with one index leaf per shard."""
    common_bits = F.expr("~(bit_and(code) ^ bit_or(code))").alias("mask")
    summaries = (
        codes.groupBy("shard")
        .agg(F.bit_and("code").alias("pattern"), common_bits)
        .toArrow()
        .sort_by("shard")
    )
    shard_ids, patterns, masks = (column.to_numpy() for column in summaries.columns)
    selectors = (shard_ids % 2 == parity for parity in (0, 1))
    return [
        (
            shard_ids[sel],
            GrayIndex(patterns[sel].view(np.uint64), masks[sel].view(np.uint64)),
        )
        for sel in selectors
    ]


def _route_to_shards(
    upper_levels: list[tuple[np.ndarray, GrayIndex]],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each code to its own shard, and as a probe to every later shard that the upper levels cannot prune."""
    for (source_shard,), shard_batches in iter_sorted_groups(batches, ["shard"]):
        shard_ids, index = upper_levels[source_shard % 2]
        for batch in shard_batches:
            codes = batch["code"].to_numpy()
            for probes, leaves in index.search(
                codes.view(np.uint64), max_distance, max_distance // 2
            ):
                order = np.argsort(leaves)
                order = order[shard_ids[leaves[order]] >= source_shard]
                target_shards, sizes = np.unique(
                    shard_ids[leaves[order]], return_counts=True
                )
                packed = to_list_array(codes[probes[order]], sizes)
                yield pa.record_batch(
                    {
                        "shard": target_shards,
                        "visits": target_shards != source_shard,
                        "codes": packed,
                    }
                )


def _search_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (shard,), shard_batches in iter_sorted_groups(batches, ["shard"]):
        for endpoints in _find_shard_links(shard_batches, max_distance):
            if shard % 2:
                endpoints = [
                    (codes << np.uint64(32)) | (codes >> np.uint64(32))
                    for codes in endpoints
                ]
            yield pa.record_batch(
                [codes.view(np.int64) for codes in endpoints], ["source", "target"]
            )


def _find_shard_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a spanning forest of one shard's edges. Its local codes must precede the probes from other shards."""

    def extract_codes(batch: pa.RecordBatch) -> np.ndarray:
        return batch["codes"].flatten().to_numpy().view(np.uint64)

    def link_neighbors(probes: np.ndarray) -> np.ndarray:
        anchors = np.full(len(probes), -1)
        for matches in index.search(probes, max_distance, max_distance // 2):
            forest.visit(*matches, anchors)
        return anchors

    batch_groups = (group for _, group in iter_sorted_groups(batches, ["visits"]))
    local_codes = np.concatenate([extract_codes(batch) for batch in next(batch_groups)])
    local_codes = local_codes[np.argsort(gray_rank(local_codes))]
    index = GrayIndex(local_codes)
    forest = SpanningForest(len(local_codes))
    link_neighbors(local_codes)
    for probe_codes in map(extract_codes, next(batch_groups, ())):
        anchors = link_neighbors(probe_codes)
        yield probe_codes[anchors >= 0], local_codes[anchors[anchors >= 0]]
    roots = local_codes[forest.roots]
    yield local_codes[roots != local_codes], roots[roots != local_codes]
