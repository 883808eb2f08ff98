"""Expose the state of a store's streaming queries as DataFrames.

Spark's state data source reads a checkpoint as of the last completed micro-batch, with one task per
state partition. It is read-only, so these reports can run concurrently with the streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide.functions.times import from_micros
from shelftide.operators.drop_alerts import cooldown_interval
from shelftide.operators.joins import filter_by_ids, union_all
from shelftide.sources.scratch import materialize, new_scratch_path
from shelftide.sources.store import Store, no_rows
from shelftide.streaming.alerts import HIGH_VOLUME_COOLDOWNS, DROP_ALERTS
from shelftide.streaming.changes import VARIANT_CHANGES, stream_variant_changes
from shelftide.streaming.runner import Feed
from shelftide.streaming.state import decode_state_timestamp

_VARIANT_STATE_SCHEMA = (
    "key struct<product_external_id string, variant_external_id string>, "
    "value struct<groupState struct<at long, fetch_id long, price double, stock int>>"
)
_COOLDOWN_STATE_SCHEMA = "key struct<product_id long>, value struct<groupState struct<fired_at long, latest long>>"
_STATE_SIZE_SCHEMA = (
    "stream string, operator string, partitions int, keys long, largest_partition long, "
    "keys_with_timeout long, next_timeout_at timestamp_ntz"
)


def stream_variant_state(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Run ``stream_variant_changes`` and return each crawled variant's latest price and stock instead of the changes."""
    target = target or new_scratch_path(spark, "store")
    stream_variant_changes(spark, source, target, feed)
    return remembered_variants(spark, target)


def remembered_variants(
    spark: SparkSession, source: str, external_ids: Sequence[str] = ()
) -> DataFrame:
    """Return the price and stock that ``stream_variant_changes`` will compare each variant's next observation against.

    ``fetch_id`` and ``seen_at`` give the source response and its timestamp. ``external_ids`` filters by product.
    """
    state = _read_state(
        Store(spark, source), VARIANT_CHANGES, _VARIANT_STATE_SCHEMA
    ).select("key.*", "value.groupState.*")
    state = state.withColumn("seen_at", decode_state_timestamp(F.col("at"))).drop("at")
    return (
        state.where(F.col("product_external_id").isin(*external_ids))
        if external_ids
        else state
    )


def running_cooldowns(
    spark: SparkSession, source: str, product_ids: Sequence[int] = ()
) -> DataFrame:
    """Return the products with an active cooldown in ``stream_drop_cooldown``, to explain why a drop fired no alert.

    A cooldown spans the last ``fired_at`` to ``quiet_until``, inclusive. The current event time is that of the latest drop.
    """
    store = Store(spark, source)
    state = materialize(
        _read_state(store, DROP_ALERTS, _COOLDOWN_STATE_SCHEMA).select(
            "key.product_id", "value.groupState.*"
        )
    )
    fired_alerts = [
        state.select(
            "product_id", decode_state_timestamp(F.col("fired_at")).alias("fired_at")
        )
    ]
    if store.has(HIGH_VOLUME_COOLDOWNS.name):
        fired_alerts.append(HIGH_VOLUME_COOLDOWNS.read(store))
    by_product = filter_by_ids(
        union_all(fired_alerts), "product_id", product_ids
    ).groupBy("product_id")
    cooldowns = by_product.agg(F.max("fired_at").alias("fired_at")).withColumn(
        "quiet_until", F.col("fired_at") + cooldown_interval()
    )
    return cooldowns.where(
        F.col("quiet_until")
        >= state.agg(decode_state_timestamp(F.max("latest"))).scalar()
    )


def stream_state_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Count the state keys, and the keys with a timeout, for each stateful operator of a store's streams.

    ``largest_partition`` is the maximum key count per task. ``partitions`` is fixed when a stream first starts.
    """
    store = Store(spark, source)
    if not store.run:
        raise FileNotFoundError(f"There is no store in {source}")
    sizes = [no_rows(spark, StructType.fromDDL(_STATE_SIZE_SCHEMA))]
    for stream in sorted(store.folder.names("_streams")):
        if _has_state(store, stream):
            operators = spark.read.format("state-metadata").load(
                store.folder.path(f"_streams/{stream}")
            )
            sizes += [
                _measure_state_size(store, stream, operator)
                for operator in operators.collect()
            ]
    return union_all(sizes)


def _has_state(store: Store, stream: str) -> bool:
    committed_batches = filter(
        str.isdigit, store.folder.names(f"_streams/{stream}/commits")
    )
    return store.folder.has(f"_streams/{stream}/state") and any(committed_batches)


def _read_state(store: Store, stream: str, schema: str) -> DataFrame:
    """Read the ``key`` and ``value`` of a stream's only stateful operator. Empty if the stream has had no input."""
    if not store.folder.has(f"_streams/{stream}"):
        raise FileNotFoundError(
            f"The stream {stream} has not run on {store.folder.uri}"
        )
    if not _has_state(store, stream):
        return no_rows(store.spark, StructType.fromDDL(schema))
    return store.spark.read.format("statestore").load(
        store.folder.path(f"_streams/{stream}")
    )


def _measure_state_size(store: Store, stream: str, operator: Row) -> DataFrame:
    read_options = {
        "operatorId": operator.operatorId,
        "storeName": operator.stateStoreName,
    }
    state = store.spark.read.format("statestore").load(
        store.folder.path(f"_streams/{stream}"), **read_options
    )
    timeouts = state.select(
        "partition_id", _timeout_micros(state.schema["value"].dataType).alias("timeout")
    )
    agg_exprs = "count(*) AS keys", "count(timeout) AS timed", "min(timeout) AS timeout"
    return (
        timeouts.groupBy("partition_id")
        .agg(*map(F.expr, agg_exprs))
        .agg(
            F.lit(stream).alias("stream"),
            F.lit(operator.operatorName).alias("operator"),
            F.lit(operator.numPartitions).alias("partitions"),
            F.zeroifnull(F.sum("keys")).alias("keys"),
            F.zeroifnull(F.max("keys")).alias("largest_partition"),
            F.zeroifnull(F.sum("timed")).alias("keys_with_timeout"),
            from_micros(F.min("timeout")).alias("next_timeout_at"),
        )
    )


def _timeout_micros(value_schema: StructType) -> Column:
    if "timeoutTimestamp" in value_schema.names:
        return F.col("value.timeoutTimestamp") * 1000
    return (
        F.col("value.expiresAtMicros")
        if "expiresAtMicros" in value_schema.names
        else F.lit(None).cast("long")
    )
