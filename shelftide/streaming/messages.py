"""Streaming jobs that maintain tables derived from topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions import json
from shelftide.functions.measures import is_true
from shelftide.functions.times import hour_start, seconds_between
from shelftide.monitoring import METRIC_NAMES, observe_metrics
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.priorities import priority_tier
from shelftide.operators.timeline import Timeline, max_before
from shelftide.session import run_concurrently
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.schemas import PAYLOAD_SCHEMAS, PRIORITIES_TOPIC
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store
from shelftide.sources.topics import (
    decode_messages,
    get_new_rejected_messages,
    rejection_reason,
)
from shelftide.streaming.runner import Feed, Stream

CURRENT_PRIORITIES = KeyedTable("current_priorities", ["external_id"])
DEAD_LETTERS = "dead_letters"

HOURLY_INTAKE = KeyedTable("hourly_intake", ["topic", "hour_start"])
# One row per commit with that batch's contribution to the hourly metrics.
INTAKE_BATCHES = "intake_batches"
# High-water mark per topic: the ``latest`` publish time seen so far.
TOPIC_CLOCKS = KeyedTable("topic_clocks", ["topic"])

_COUNT_COLUMNS = (*METRIC_NAMES, "on_time")


def decoded_table(topic: str) -> str:
    """Return the name of the table that stores a topic's valid messages as typed rows."""
    return f"decoded_{topic.replace('-', '_')}"


def stream_current_priorities(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain the latest published priority for each product. A late message never overwrites a newer one."""
    stream = Stream(Store.for_job(spark, source, target), CURRENT_PRIORITIES.name, feed)
    decoded = observe_metrics(
        decode_messages(stream.messages(PRIORITIES_TOPIC), PRIORITIES_TOPIC),
        refused=F.count("reason"),
    )
    messages = decoded.where("reason IS NULL AND product_id != ''")
    latest_priorities = (
        messages.groupBy(F.col("product_id").alias("external_id"))
        .agg(F.max(F.struct("published_at", "msg_offset", "priority")).alias("latest"))
        .select("external_id", "latest.*")
        .select(
            "external_id",
            "priority",
            priority_tier().alias("tier"),
            "published_at",
            "msg_offset",
        )
    )
    store = stream.run(latest_priorities, CURRENT_PRIORITIES.update, "update")
    return CURRENT_PRIORITIES.read(store)


def stream_dead_letters(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Decode each topic into its own typed table and return the dead letters with their rejection reasons."""
    stream = Stream(Store.for_job(spark, source, target), DEAD_LETTERS, feed)
    return stream.run(
        _validate_messages(stream.first_deliveries(stream.messages())), _route_messages
    ).read(DEAD_LETTERS)


def stream_intake_report(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Count every message read as redelivered, rejected, late or on time, per topic and hour.

    A message is late if a preceding message in its topic has a later publish time. Its delay is
    measured against the latest such time. Messages read in earlier batches count as preceding it.
    The same metrics are logged per micro-batch and stored per commit in a separate table.
    """
    stream = Stream(
        Store.for_job(spark, source, target),
        HOURLY_INTAKE.name,
        feed,
        ordered_by=F.col("msg_offset"),
    )
    deliveries = stream.messages()
    deduplicated = _validate_messages(stream.first_deliveries(deliveries)).withColumn(
        "is_refused", F.isnotnull("reason")
    )
    combined = union_all(
        [deliveries, deduplicated.drop("reason", "decodes", *PAYLOAD_SCHEMAS)]
    ).drop("msg_key", "payload")
    return HOURLY_INTAKE.read(stream.run(combined, _stage_intake_metrics))


def _validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages from any topic. Invalid ones keep their raw payload and get a rejection ``reason``."""
    decoded = json.decode_by_kind(
        messages, "payload", "topic", PAYLOAD_SCHEMAS
    ).withColumn("reason", rejection_reason(F.col("decodes")))
    validated = decoded.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )
    return observe_metrics(validated, refused=F.count("reason"))


def _route_messages(store: Store, messages: DataFrame) -> None:
    tables = {DEAD_LETTERS: get_new_rejected_messages(store, DEAD_LETTERS, messages)}
    for topic in PAYLOAD_SCHEMAS:
        valid_messages = messages.where(
            F.col("reason").isNull() & (F.col("topic") == topic)
        )
        tables[decoded_table(topic)] = valid_messages.select(
            "msg_offset", "msg_key", "published_at", f"`{topic}`.*"
        )
    store.stage(append=tables)


def _stage_intake_metrics(store: Store, batch: DataFrame) -> None:
    """Stage intake metrics. ``batch`` has one row per delivery, plus one with ``is_refused`` per unique message."""
    timeline = Timeline.of(
        batch.where("is_refused IS NOT NULL"), ["topic"], ["msg_offset"]
    )
    deduplicated = timeline.add(reached=max_before("published_at")).rows
    high_water_mark = F.col("reached")
    if store.has(TOPIC_CLOCKS.name):
        deduplicated = skew_join(deduplicated, TOPIC_CLOCKS.read(store), "topic")
        high_water_mark = F.greatest("reached", "latest")
    is_late = ~F.col("is_refused") & is_true(high_water_mark > F.col("published_at"))
    with_delay = deduplicated.withColumn(
        "delay",
        F.when(is_late, seconds_between(F.col("published_at"), high_water_mark)),
    )

    combined = union_all([batch.where("is_refused IS NULL"), with_delay])
    rows_read = F.count_if(F.isnull("is_refused"))
    hourly_metrics = combined.groupBy(
        "topic", hour_start("published_at").alias("hour_start")
    ).agg(
        rows_read.alias("rows_read"),
        (rows_read - F.count("is_refused")).alias("redelivered"),
        F.count_if("is_refused").alias("refused"),
        F.count("delay").alias("late"),
        F.count_if(~F.col("is_refused") & F.isnull("delay")).alias("on_time"),
        F.max("delay").alias("max_delay_seconds"),
        F.max("published_at").alias("latest"),
    )
    hourly_metrics = materialize(observe_metrics(hourly_metrics, late=F.sum("late")))
    aggregates = [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    ]
    batch_number = store.mark(INTAKE_BATCHES, 0) + 1
    store.set_mark(INTAKE_BATCHES, batch_number)
    run_concurrently(
        store.spark,
        lambda: HOURLY_INTAKE.fold(store, hourly_metrics, *aggregates),
        lambda: TOPIC_CLOCKS.fold(
            store, hourly_metrics, F.max("latest").alias("latest")
        ),
        lambda: store.stage(
            append={
                INTAKE_BATCHES: hourly_metrics.groupBy(
                    F.lit(batch_number).alias("batch")
                ).agg(*aggregates)
            }
        ),
    )
