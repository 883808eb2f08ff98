"""Build a prefix trie over conversation turns to measure the computation reusable in training or serving.

In the sorted list of distinct conversations, those sharing a prefix form an interval: the widest one
around any of them in which no adjacent pair has a shorter longest common prefix (LCP). The left and
right bounds of each prefix are found independently, by binary search on a sparse table of LCP minima.
Every node metric is then a sum or minimum over its interval, so no tree traversal is needed.

Spark range-partitions the conversations into evenly sized blocks, even if many share a first turn, and
each block has its own table. When an interval reaches a block boundary, a table of per-block minima
locates the block where it starts, and its partial aggregates are merged using that block's index as the key.

A conversation does not have to fit in one task. It is split into segments (``leg``) of a fixed number of turns.
The segments are what is sorted, each preceded by a prefix key (``origin``) that hashes all earlier turns.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftide.llm.batches import concat_ranges, to_byte_buffers
from shelftide.llm.frames import share, sanitize_text
from shelftide.operators.joins import skew_join
from shelftide.operators.timeline import Timeline, count_before, sum_after, sum_before
from shelftide.sources.scratch import materialize

# Number of SHA-256 bytes used as a turn's key.
_KEY_BYTES = 16
# Caps the broadcast table of per-block minima. Beyond this limit, the block size grows instead.
_MAX_BLOCKS = 1 << 20
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = (
    "conv_id",
    "leg",
    "depth",
    "parent_conv_id",
    *_SUM_COLUMNS,
    "first_rank",
    "last_rank",
)
_PARTIAL_NODE_COLUMNS = (*_NODE_COLUMNS, "home", "parent_home")
# Maps each column holding a total over a conversation's later segments to the node metric it is added to.
_DOWNSTREAM_SUM_COLUMNS = {"leaves_beyond": "n_leaves", "saved_beyond": "saved_tokens"}
_IS_MULTI_SEGMENT = "leg > 0 OR goes_on"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``nodes`` (one row per prefix) and ``members`` (one ``rank`` per ``conv_id`` and segment).

    Duplicate conversations share their ranks. A node's members are ranked from ``first_rank`` to ``last_rank``:
    ``n_convs`` in total, of which ``n_ends``, all at the first rank, end at the node. A node is identified by its
    ``depth`` and smallest member (``conv_id``), and its parent by ``parent_conv_id``. ``n_leaves`` counts the leaves
    of its subtree, and ``saved_tokens`` sums ``(n_convs - 1)`` times the size of the last turn over that subtree.
    """

    nodes: DataFrame
    members: DataFrame


class SparseTable:
    """Sparse table for range minimum queries, storing the minimum of every power-of-two-length range."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while 2 * (width := 1 << len(self._levels) - 1) <= len(values):
            self._levels.append(
                np.minimum(self._levels[-1][:-width], self._levels[-1][width:])
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range. Ranges must be non-empty."""
        result = np.empty(len(starts), self._levels[0].dtype)
        levels = np.frexp(ends - starts)[1] - 1
        for level, minima in enumerate(self._levels):
            mask = levels == level
            result[mask] = np.minimum(
                minima[starts[mask]], minima[ends[mask] - (1 << level)]
            )
        return result

    def reach(
        self, positions: np.ndarray, thresholds: np.ndarray, leftwards: bool
    ) -> np.ndarray:
        """Extend a range from each position while its values are at least the threshold, and return the far bound."""
        bounds = positions.copy()
        for level, minima in reversed(list(enumerate(self._levels))):
            starts = bounds - (1 << level) if leftwards else bounds
            in_range = np.flatnonzero((starts >= 0) & (starts < len(minima)))
            extendable = in_range[minima[starts[in_range]] >= thresholds[in_range]]
            bounds[extendable] += -(1 << level) if leftwards else 1 << level
        return bounds


def build_conversation_steps(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """Return one row per turn with ``conv_id``, a 1-based ``depth``, a hash ``key`` of role and text, and ``size``.

    The size defaults to the text length in code points; pass an expression, such as a token count, to override
    it. A null ``turn`` sorts first, ties are broken by role and text, and duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Only the key is
    shuffled, not the text, unless the turn is tied. Very long conversations are numbered in slices.
    Other columns are ignored.
    """
    role = sanitize_text("role")
    text = sanitize_text()
    size = F.length(text) if size is None else F.coalesce(size, F.lit(0))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias("place"),
        F.struct(role.alias("role"), text.alias("text")).alias("wording"),
        _key(F.length(role), role, text).alias("key"),
        size.cast("long").alias("size"),
    )
    tied_turns = materialize(hashed.groupBy("place").count().where("count > 1"))
    tied_content = F.when(F.col("count") > 1, F.col("wording")).alias("wording")
    # Duplicate rows are interchangeable, so order them by input partition. This lets a large group of them be split.
    tiebreakers = tied_content, F.spark_partition_id().alias("origin")
    keyed = materialize(
        hashed.join(tied_turns, "place", "left").select(
            "place.*", *tiebreakers, "key", "size"
        )
    )
    numbered = (
        Timeline.of(keyed, ["conv_id"], ["turn", "wording", "origin"])
        .add(before=count_before())
        .rows
    )
    return numbered.select(
        "conv_id", (F.col("before") + 1).alias("depth"), "key", "size"
    )


def build_trie(
    steps: DataFrame, block_turns: int = 200_000, leg_turns: int = 1000
) -> PrefixTrie:
    """Build the trie from :func:`build_conversation_steps` output. Block and segment sizes do not affect the metrics.

    The root has depth 0, no parent, and all conversations as members. A step with depth 0 is not a turn, so
    it can represent an empty conversation. Duplicates are merged before sorting. Empty input produces
    no nodes.
    """
    segments = _split_into_segments(steps, leg_turns).withColumns(
        dict.fromkeys(_DOWNSTREAM_SUM_COLUMNS, F.lit(0).cast("long"))
    )
    if not segments.where(_IS_MULTI_SEGMENT).isEmpty():
        multi_segment = _with_downstream_sums(
            _with_prefix_keys(segments.where(_IS_MULTI_SEGMENT), leg_turns), block_turns
        )
        segments = segments.where(f"NOT ({_IS_MULTI_SEGMENT})").unionByName(
            multi_segment
        )
    segment_trie = _build_segment_trie(segments, block_turns)
    nodes = segment_trie.nodes.where(
        f"depth BETWEEN IF(leg = 0, 1, 2) AND {leg_turns + 1}"
    )
    depth = F.col("leg") * leg_turns + F.col("depth") - 1
    parent = F.when(F.col("depth") > 1, F.col("parent_conv_id"))
    return PrefixTrie(
        nodes.withColumns({"depth": depth, "parent_conv_id": parent}).drop("leg"),
        segment_trie.members,
    )


def _key(*values: Column | str) -> Column:
    return F.left(F.sha2(F.concat_ws(":", *values), 256), F.lit(2 * _KEY_BYTES))


def _split_into_segments(steps: DataFrame, leg_turns: int) -> DataFrame:
    """Collect each segment's ``keys`` and ``sizes``, plus the next segment's first key (size 0) for counting children.

    A full segment always has a successor (``goes_on``), possibly empty, so that the next prefix key covers
    all members of the segment's last node.
    """
    primary_segment = F.expr(f"greatest(depth - 1, 0) DIV {leg_turns}")
    segment_ids = F.expr(
        f"sequence(greatest(depth - 2, 0) DIV {leg_turns}, depth DIV {leg_turns})"
    )
    size = (
        F.when(F.col("leg") == primary_segment, F.col("size"))
        .otherwise(0)
        .alias("size")
    )
    turn = F.when(
        F.col("depth") > F.col("leg") * leg_turns, F.struct("depth", "key", size)
    )
    grouped = steps.withColumn("leg", F.explode(segment_ids)).groupBy("conv_id", "leg")
    segments = grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    select_exprs = (
        "array_join(turns.key, '') AS keys",
        "turns.size AS sizes",
        f"size(turns) >= {leg_turns} AS goes_on",
    )
    return materialize(segments.selectExpr("conv_id", "leg", *select_exprs)).withColumn(
        "origin", _key(F.lit(""))
    )


def _with_prefix_keys(segments: DataFrame, leg_turns: int) -> DataFrame:
    """Set ``origin`` to a hash of all earlier segments. Digests include the index, so their sum is order-sensitive."""
    digest = _key("leg", F.left("keys", F.lit(2 * _KEY_BYTES * leg_turns)))
    high, low = (
        sum_before(F.conv(digest.substr(pos, 16), 16, 10).cast("decimal(20, 0)"))
        for pos in (1, 17)
    )
    summed = Timeline.of(segments, ["conv_id"], ["leg"]).add(high=high, low=low).rows
    prefix_key = F.when(F.col("leg") > 0, _key("leg", "high", "low")).otherwise(
        F.col("origin")
    )
    return materialize(summed.withColumn("origin", prefix_key).select(segments.columns))


def _with_downstream_sums(segments: DataFrame, block_turns: int) -> DataFrame:
    """Add to each segment the leaf count and saved tokens contributed by its conversation's later segments.

    The totals under a prefix key are attributed to its smallest member, which also belongs to every ancestor node.
    """
    prefix_nodes = _build_segment_trie(
        segments.where("leg > 0"), block_turns
    ).nodes.where("depth = 1")
    with_totals = materialize(
        segments.join(
            prefix_nodes.select("conv_id", "leg", *_DOWNSTREAM_SUM_COLUMNS.values()),
            ["conv_id", "leg"],
            "left",
        )
    )
    sums = {name: sum_after(metric) for name, metric in _DOWNSTREAM_SUM_COLUMNS.items()}
    return materialize(
        Timeline.of(with_totals, ["conv_id"], ["leg"])
        .add(**sums)
        .rows.select(segments.columns)
    )


def _build_segment_trie(segments: DataFrame, block_turns: int) -> PrefixTrie:
    """Build the trie of segment paths, with the prefix keys at depth 1."""
    paths = segments.withColumns(
        {
            "path": F.unhex(F.concat("origin", "keys")),
            "sizes": F.array_prepend("sizes", 0),
        }
    )
    agg_fns = dict.fromkeys(
        ("conv_id", "leg", "goes_on", "sizes"), F.min
    ) | dict.fromkeys(_DOWNSTREAM_SUM_COLUMNS, F.sum)
    agg_exprs = F.count("*").alias("copies"), *(
        agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()
    )
    deduplicated = materialize(paths.groupBy("path").agg(*agg_exprs))
    num_prefixes = deduplicated.agg(F.sum(F.size("sizes") + 1)).first()[0] or 1
    partitioned = deduplicated.repartitionByRange(
        min(ceil(num_prefixes / block_turns), _MAX_BLOCKS), "path"
    )
    id_columns = {
        "block": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    ranked = materialize(
        partitioned.sortWithinPartitions("path").withColumns(id_columns)
    )
    boundaries = share(segments.sparkSession, _Edges.of(ranked))

    def process_block(block: pa.Table) -> pa.Table:
        return _build_partial_nodes(boundaries.value, block)

    partial_nodes = materialize(
        ranked.groupBy("block").applyInArrow(
            process_block, ", ".join(f"{name} long" for name in _PARTIAL_NODE_COLUMNS)
        )
    )
    members = skew_join(
        paths.select("conv_id", "path"), ranked.select("path", "rank"), "path", "inner"
    ).drop("path")
    return PrefixTrie(_merge_partial_nodes(partial_nodes), members)


@dataclass(frozen=True)
class _Edges:
    """Boundary metadata for each block.

    Holds the block ID, the LCP across its left boundary (-1 at both ends of the sorted list), and its
    minimum LCP including that boundary.
    """

    blocks: np.ndarray
    lcps: np.ndarray
    minima: SparseTable

    @classmethod
    def of(cls, ranked: DataFrame) -> "_Edges":
        @F.arrow_udf("long")
        def lcp_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(_common_prefix_lengths(left, right))

        block_bounds = ranked.groupBy("block").agg(
            F.min("path").alias("first"), F.max("path").alias("last")
        )
        previous_last = F.coalesce(
            F.lag("last").over(Window.orderBy("block")), F.lit(b"")
        )
        # The minimum LCP in a sorted block is the LCP of its first and last paths.
        block_lcps = block_bounds.select(
            "block", lcp_udf(previous_last, "first"), lcp_udf("first", "last")
        )
        blocks, boundary_lcps, inner_lcps = (
            column.to_numpy()
            for column in block_lcps.toArrow().sort_by("block").columns
        )
        lcps = np.r_[-1, boundary_lcps[1:], -1]
        return cls(
            blocks, lcps, SparseTable(np.minimum(lcps[: len(blocks)], inner_lcps))
        )


def _common_prefix_lengths(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the LCP length, in turns, of each pair of paths."""
    (left_data, left_offsets), (right_data, right_offsets) = to_byte_buffers(
        left
    ), to_byte_buffers(right)
    min_lengths = (
        np.minimum(np.diff(left_offsets), np.diff(right_offsets)) // _KEY_BYTES
    )
    left_keys, right_keys = (
        data.reshape(-1, _KEY_BYTES)[
            concat_ranges(offsets[:-1] // _KEY_BYTES, min_lengths)
        ]
        for data, offsets in ((left_data, left_offsets), (right_data, right_offsets))
    )
    starts = np.cumsum(min_lengths) - min_lengths
    mismatches = np.r_[
        np.flatnonzero((left_keys != right_keys).any(axis=1)), min_lengths.sum()
    ]
    return np.minimum(
        mismatches[np.searchsorted(mismatches, starts)] - starts, min_lengths
    )


def _build_partial_nodes(boundaries: _Edges, block: pa.Table) -> pa.Table:
    """Compute partial node aggregates for one block. For a node spanning blocks, ``home`` is its starting block."""
    block = block.sort_by("rank").combine_chunks().to_batches()[0]
    block_index = np.searchsorted(boundaries.blocks, block["block"][0].as_py())
    conv_ids, segment_ids, copies, ranks = (
        block[name].to_numpy() for name in ("conv_id", "leg", "copies", "rank")
    )
    has_next, downstream_leaves, downstream_saved = (
        np.asarray(block[name]) for name in ("goes_on", *_DOWNSTREAM_SUM_COLUMNS)
    )
    lengths = block["sizes"].value_lengths().to_numpy().astype(np.int64)
    # lcps[i] is the LCP of rows i - 1 and i.
    lcps = np.r_[
        boundaries.lcps[block_index],
        _common_prefix_lengths(block["path"][:-1], block["path"][1:]),
        boundaries.lcps[block_index + 1],
    ]

    # Every prefix of every row is a candidate; the leftmost one in each interval represents the node.
    row_offsets = np.cumsum(lengths + 1) - lengths - 1
    rows = np.repeat(np.arange(len(block)), lengths + 1)
    depths = concat_ranges(np.zeros_like(lengths), lengths + 1)
    lcp_table = SparseTable(lcps[1:-1])
    left_bounds, right_bounds = (
        lcp_table.reach(rows, depths, leftwards) for leftwards in (True, False)
    )
    nodes = np.flatnonzero(left_bounds == rows)
    left = left_bounds[nodes]
    right = right_bounds[nodes]
    depth = depths[nodes]
    parent = np.where(
        depth > 0,
        np.searchsorted(nodes, row_offsets[left_bounds[nodes - 1]] + depth - 1),
        0,
    )
    starts_in_block = lcps[left] < depth
    ends_in_block = lcps[right + 1] < depth

    def range_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[right + 1] - prefix_sums[left]

    # From a node's turn onward, a row saves the tokens it shares with the previous row, and each duplicate saves all.
    sizes = np.insert(
        block["sizes"].flatten().to_numpy(), np.cumsum(lengths) - lengths, 0
    )
    prefix_tokens = np.cumsum(sizes)
    prefix_tokens -= prefix_tokens[row_offsets][rows]
    shared_tokens = prefix_tokens[row_offsets + np.maximum(lcps[:-1], 0)]
    ancestor_tokens = (prefix_tokens - sizes)[nodes]
    saved_tokens = (
        range_sum((copies - 1) * prefix_tokens[row_offsets + lengths] + shared_tokens)
        - range_sum(copies) * ancestor_tokens
    )
    saved_tokens -= starts_in_block * (shared_tokens[left] - ancestor_tokens)

    start_block = np.full(len(nodes), block_index)
    start_block[~starts_in_block] = (
        boundaries.minima.reach(
            start_block[~starts_in_block], depth[~starts_in_block], leftwards=True
        )
        - 1
    )
    is_complete = starts_in_block & ends_in_block
    min_conv_id = SparseTable(conv_ids).minimum(left, right + 1)
    columns = {
        "conv_id": min_conv_id,
        "leg": segment_ids[left],
        "depth": depth,
        "parent_conv_id": pa.array(min_conv_id[parent], mask=depth == 0),
        "n_convs": range_sum(copies),
        "n_ends": copies[left] * (lengths[left] == depth),
        "n_children": np.bincount(
            parent[starts_in_block & (depth > 0)], minlength=len(nodes)
        ),
        "n_leaves": range_sum(((lcps[1:] < lengths) & ~has_next) + downstream_leaves),
        "saved_tokens": saved_tokens + range_sum(downstream_saved),
        "first_rank": ranks[left],
        "last_rank": ranks[right],
        "home": pa.array(start_block, mask=is_complete),
        "parent_home": pa.array(
            start_block[parent], mask=is_complete[parent] | (depth == 0)
        ),
    }
    return pa.table(columns)


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge nodes that span blocks, update their children's ``parent_conv_id``, and union with the complete nodes."""
    agg_fns = {
        "conv_id": F.min,
        "leg": F.min,
        "first_rank": F.min,
        "last_rank": F.max,
        "parent_home": F.min,
    }
    agg_fns |= dict.fromkeys(_SUM_COLUMNS, F.sum)
    cross_block = partial_nodes.where("home IS NOT NULL").groupBy("home", "depth")
    cross_block = materialize(
        cross_block.agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
    )
    parents = cross_block.selectExpr(
        "home AS parent_home", "depth + 1 AS depth", "conv_id AS smallest"
    )
    nodes = partial_nodes.where("home IS NULL").unionByName(
        cross_block, allowMissingColumns=True
    )
    children = skew_join(
        nodes.where("parent_home IS NOT NULL"), parents, ["parent_home", "depth"]
    )
    children = children.withColumn("parent_conv_id", F.col("smallest"))
    return (
        nodes.where("parent_home IS NULL")
        .select(*_NODE_COLUMNS)
        .union(children.select(*_NODE_COLUMNS))
    )
