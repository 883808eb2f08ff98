"""Range joins rewritten as equi-joins using dyadic interval decomposition.

The points of each key are indexed from 0. An aligned *block* (level, index) covers the 2**level
points starting at index * 2**level. A range decomposes into a few blocks and a point belongs to one
block per level, so a point is in a range if and only if they share a block. Aggregating and joining
by block replaces the cross join of ranges and points with O(log n) rows per range and per point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.timeline import (
    Timeline,
    count_after,
    count_before,
    first_after,
)
from shelftide.sources.scratch import materialize

BLOCK_COLUMNS = ("block_level", "block_index")


def explode_range_blocks(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into the blocks that make up the half-open range [``start``, ``end``)."""
    levels = _explode_levels(df.where(start < end), end - start)
    start_block = -F.call_function(
        "shiftright", -start.cast("bigint"), F.col("block_level")
    )
    end_block = F.call_function("shiftright", end.cast("bigint"), F.col("block_level"))
    # A boundary block is needed only if its sibling is not also inside the range.
    boundary_blocks = F.array(
        F.when(start_block % 2 == 1, start_block),
        F.when(end_block % 2 == 1, end_block - 1),
    )
    return (
        levels.where(start_block < end_block)
        .withColumn("block_index", F.explode(boundary_blocks))
        .where("block_index IS NOT NULL")
    )


def explode_point_blocks(
    df: DataFrame, point: Column, point_count: Column
) -> DataFrame:
    """Explode each row into the blocks that contain ``point``, given ``point_count`` points in total."""
    block_index = F.call_function(
        "shiftright", point.cast("bigint"), F.col("block_level")
    )
    return _explode_levels(df, point_count).withColumn("block_index", block_index)


def min_value_as_of(
    changes: DataFrame,
    probes: DataFrame,
    key: str,
    series_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """For each probe, return the minimum value across all series of its key as of the probe's timestamp.

    A change (key, series, ``at``, ``value``) sets the value of its series from ``at`` onward. ``order_by``
    breaks timestamp ties, and a null value removes the series. A probe is (key, ``at``, ``probe_id``).
    The result has ``probe_id`` and ``value``, and omits probes for which no series has a value.
    """
    is_probe = F.col("probe_id").isNotNull()
    # Changes have a null probe_id and nulls sort first, so a probe includes changes with the same timestamp.
    timeline = Timeline.of(
        materialize(union_all([changes, probes])),
        [key],
        ["at", "probe_id", series_col, *order_by],
    )
    indexed = materialize(
        timeline.add(point=count_before(is_probe), ahead=count_after(is_probe)).rows
    )

    latest_values = indexed.where(~is_probe & (F.col("ahead") > 0)).groupBy(
        key, series_col, "point", "ahead"
    )
    latest_values = materialize(
        latest_values.agg(F.max_by("value", F.struct("at", *order_by)).alias("value"))
    )
    intervals = (
        Timeline.of(latest_values, [series_col], ["point"])
        .add(until=first_after("point"))
        .rows.where("value IS NOT NULL")
    )
    interval_blocks = explode_range_blocks(
        intervals, F.col("point"), F.coalesce("until", F.col("point") + F.col("ahead"))
    )
    block_minimums = interval_blocks.groupBy(key, *BLOCK_COLUMNS).agg(
        F.min("value").alias("value")
    )

    probe_blocks = indexed.where(is_probe).select(key, "probe_id", "point", "ahead")
    probe_blocks = explode_point_blocks(
        probe_blocks, F.col("point"), F.col("point") + 1 + F.col("ahead")
    )
    return (
        skew_join(probe_blocks, block_minimums, [key, *BLOCK_COLUMNS], "inner")
        .groupBy("probe_id")
        .agg(F.min("value").alias("value"))
    )


def _explode_levels(df: DataFrame, point_count: Column) -> DataFrame:
    """Explode each row into the levels whose block size is at most ``point_count``."""
    return df.withColumn(
        "block_level", F.explode(F.sequence(F.lit(0), F.length(F.bin(point_count)) - 1))
    )
