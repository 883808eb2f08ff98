"""Skew-resistant joins for tables with hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.session import get_hot_key_threshold, get_shuffle_partitions
from shelftide.sources.scratch import materialize

_FAN_OUT_CHUNK_SIZE = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_ids(df: DataFrame, id_column: str, ids: Sequence[int]) -> DataFrame:
    """Keep rows with one of the given ids, or all rows if ``ids`` is empty.

    Apply this directly to scans, because :func:`skew_join` blocks predicate pushdown.
    """
    return df.where(F.col(id_column).isin(*ids)) if ids else df


def skew_join(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's output partitioning. The join is therefore
    isolated from the partitioning of adjacent operators. Shuffling the dimension also gives AQE its
    actual size, so it is broadcast exactly when it is small enough.
    """
    on = [on] if isinstance(on, str) else list(on)
    # greatest(k, k) equals k, but the optimizer cannot tell, so it discards the known partitioning.
    opaque_keys = {key: F.expr(f"greatest({key}, {key})") for key in on}
    return df.join(dimension.withColumns(opaque_keys), on, how).withColumns(opaque_keys)


def fan_out(events: DataFrame, recipients: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return one row per event and recipient with the same join key. ``recipients`` must have a ``user_id``.

    AQE detects skew from a join's input size, but here it is the output that is large. Recipients
    of hot keys are therefore salted into buckets, and each event is replicated to every bucket of its key.
    """
    spark = events.sparkSession
    on = list(on)
    bucket_size = min(_FAN_OUT_CHUNK_SIZE, get_hot_key_threshold(spark))
    hot_keys = materialize(
        recipients.groupBy(*on)
        .agg(F.ceil(F.count("*") / bucket_size).alias("_blocks"))
        .where("_blocks > 1")
    )
    if hot_keys.isEmpty():
        return skew_join(events, recipients, on, "inner")
    num_buckets = F.coalesce("_blocks", F.lit(1))
    recipients = skew_join(recipients, hot_keys, on).withColumn(
        "_block", F.pmod(F.xxhash64("user_id"), num_buckets)
    )
    events = skew_join(events, hot_keys, on).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Repartition the events to preserve parallelism even if the recipients are small enough to broadcast.
    events = events.drop("_blocks").repartition(get_shuffle_partitions(spark))
    return events.join(recipients.drop("_blocks"), [*on, "_block"]).drop("_block")
