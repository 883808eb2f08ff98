"""Column expressions and DataFrame transformations shared by the corpus operators."""

import pickle
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators.timeline import Timeline, sum_before
from shelftide.sources.scratch import materialize

BROADCAST_BYTES = "spark.shelftide.broadcastBytes"

_ROW_OVERHEAD_BYTES = 48
_UNIFORM_HASH_BITS = 53


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). Deterministic, so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _UNIFORM_HASH_BITS) / float(
        2**_UNIFORM_HASH_BITS
    )


def hash_sample(df: DataFrame, key_cols: Sequence[str], size: int) -> DataFrame:
    """Return one row for each of the ``size`` distinct keys with the lowest :func:`uniform_hash`.

    Only the hashes are sorted, so full rows are never shuffled into a single partition.
    """
    hashes_df = df.select(uniform_hash(*key_cols).alias("draw"))
    fraction = (
        2 * size / max(hashes_df.agg(F.approx_count_distinct("draw")).first()[0], 1)
    )
    lowest_df = (
        hashes_df.where(F.col("draw") < fraction).distinct().orderBy("draw").limit(size)
    )
    return df.where(
        uniform_hash(*key_cols) <= lowest_df.agg(F.max("draw")).first()[0]
    ).dropDuplicates(list(key_cols))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name derived from ``name`` that does not collide with any column of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_cols:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column. The struct is evaluated once, even with a downstream filter."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, F.explode(F.array(struct)))
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Return whether a materialized DataFrame fits within ``spark.shelftide.broadcastBytes`` (default 32 MiB)."""
    return (
        df.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    ) <= _get_broadcast_threshold(df.sparkSession)


def max_broadcast_rows(spark: SparkSession, row_bytes: int) -> int:
    """Return how many rows of the given size fit within the broadcast threshold, with a minimum of one."""
    return max(_get_broadcast_threshold(spark) // (row_bytes + _ROW_OVERHEAD_BYTES), 1)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, row_bytes: Column
) -> DataFrame:
    """Left join a lookup table that has one row per ``key``, adding its non-key columns.

    The lookup table is broadcast if it is small enough. Otherwise a shuffle join is used, in
    which adaptive query execution handles skewed keys.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, row_bytes):
        lookup_df = F.broadcast(lookup_df)
    key_col = unique_column_name(df, "key")
    keyed_df = df.withColumn(key_col, key).drop(
        *(column for column in lookup_df.columns if column != "key")
    )
    return keyed_df.join(
        lookup_df.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. Large inputs are summed in slices rather than in one task."""
    partition_col = unique_column_name(df, "line")
    timeline = Timeline.of(
        materialize(df.withColumn(partition_col, F.lit(0))), [partition_col], order_by
    )
    return timeline.add(**{output_col: sum_before(value)}).rows.drop(partition_col)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size, along with its class definition, once to each Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


class _PickleByValue:
    """Unpickles as the wrapped object. Broadcasts use standard pickle, which would serialize its class by reference."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
