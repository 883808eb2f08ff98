"""Record-level reconciliation of what each stage of the chain sent against what the next stage received.

Spark checkpoints guarantee exactly-once processing only as long as no checkpoint is lost, no backup is
restored and nothing else writes to a topic folder. The audit therefore does not rely on them: it
compares the rows directly, with a single shuffle on their digests, which avoids hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide.operators.catalog import get_active_products
from shelftide.operators.joins import skew_join, union_all
from shelftide.plans.alerts.firing import Cooldowns
from shelftide.plans.crawl.ingest import OUTCOMES_TABLE, is_saved
from shelftide.sources.arrivals import watermark_table
from shelftide.sources.files import Folder
from shelftide.sources.schemas import (
    ALERTS_TOPIC,
    QUEUE_SCHEMAS,
    QUEUE_RECORD_SCHEMA,
    UPDATES_TOPIC,
)
from shelftide.sources.store import ERASED_USERS_TABLE, Store, no_rows
from shelftide.sources.topics import decode_messages
from shelftide.streaming import chain

_COOLDOWNS_BY_CHAIN = {
    chain.CRAWL_ALERTS: chain.CRAWL_COOLDOWNS,
    chain.PERSONAL_ALERTS: chain.PERSONAL_COOLDOWNS,
}
_SIDES = ("sent", "received", "erased")
_DIGEST_COLUMNS = ("high", "low")
_ALERT_ID_SCHEMA = StructType(
    [chain.ALERT_SCHEMA[name] for name in ("user_id", "product_id", "recency")]
)


@dataclass(frozen=True)
class _StageAudit:
    """The input and output rows of a stage. Records are matched on ``published_at`` and ``fields``."""

    stage: str
    fields: tuple[str, ...]
    sent: DataFrame
    received: DataFrame | None = None
    erased: DataFrame | None = None

    def entries(self) -> Iterator[DataFrame]:
        # xxhash64 skips nulls, so also hash a null flag per field. Two salted hashes form a 128-bit digest.
        hash_inputs = [*self.fields, *map(F.isnull, self.fields)]
        digest = [
            F.xxhash64(F.lit(column), *hash_inputs).alias(column)
            for column in _DIGEST_COLUMNS
        ]
        for side, df in zip(_SIDES, (self.sent, self.received, self.erased)):
            if df is not None:
                yield df.select(
                    F.lit(self.stage).alias("stage"),
                    "published_at",
                    *digest,
                    F.lit(side).alias("side"),
                )


def handover_audit(
    spark: SparkSession, source: str, topic_folder: str | None = None
) -> DataFrame:
    """Reconcile the input and output records of a store's chain, per stage and record date.

    Each record ``sent`` is either ``passed_on`` or ``waiting`` (the earliest since ``oldest_waiting_at``). Records
    still waiting after the chain has caught up are lost. Duplicates count as ``repeated`` and records never
    sent as ``unexpected``, so a modified record is both waiting and unexpected. ``erased`` counts records of
    erased accounts that remain in a topic folder. Analyzers store no row per update, so an update counts as
    passed on once the analyzer's watermark for the product reaches it. Safe to run concurrently with the chain.
    """
    store = Store(spark, source)
    if not (outbox_topics := list(filter(store.has, QUEUE_SCHEMAS))):
        raise FileNotFoundError(f"No job has queued records in {source}")
    topics_root = Folder(spark, topic_folder or store.folder.path(chain.TOPICS))
    published = {
        topic: _read_published(store, topics_root, topic) for topic in QUEUE_SCHEMAS
    }

    audits = [
        _audit_publisher(store, topic, published[topic]) for topic in outbox_topics
    ]
    if store.has(OUTCOMES_TABLE):
        audits.append(_audit_crawler(store))
    for chain_name, cooldowns in _COOLDOWNS_BY_CHAIN.items():
        if store.folder.has(f"_streams/{chain_name}_analyzer"):
            audits.append(
                _audit_analyzer(store, chain_name, cooldowns, published[UPDATES_TOPIC])
            )
            audits.append(_audit_notifier(store, chain_name, published[ALERTS_TOPIC]))
    return _reconcile_entries(
        union_all(entries for audit in audits for entries in audit.entries())
    )


def _read_published(store: Store, topics_root: Folder, topic: str) -> DataFrame:
    """Read a topic folder's committed records, excluding those queued after the store was opened."""
    records = no_rows(store.spark, QUEUE_RECORD_SCHEMA)
    if topics_root.names(f"{topic}/_spark_metadata"):
        records = store.spark.read.schema(QUEUE_RECORD_SCHEMA).parquet(
            topics_root.path(topic)
        )
    return records.where(F.col("msg_offset") <= store.highest_id(topic))


def _with_alert_ids(alerts: DataFrame) -> DataFrame:
    """Decode the payload fields that identify each alert's user and price drop."""
    return decode_messages(alerts, ALERTS_TOPIC, _ALERT_ID_SCHEMA)


def _audit_crawler(store: Store) -> _StageAudit:
    fields = "fetch_id", "external_id AS msg_key", "fetched_at AS published_at"
    saved = store.read(OUTCOMES_TABLE).where(is_saved()).selectExpr(*fields)
    queued = store.read(UPDATES_TOPIC)
    return _StageAudit(
        "crawler", ("fetch_id", "msg_key"), saved, queued.where("fetch_id IS NOT NULL")
    )


def _audit_publisher(store: Store, topic: str, published: DataFrame) -> _StageAudit:
    queued, erased = store.read(topic), None
    if topic == ALERTS_TOPIC and store.has(ERASED_USERS_TABLE):
        queued = store.without_erased(_with_alert_ids(queued))
        published = _with_alert_ids(published)
        erased = skew_join(
            published, store.read(ERASED_USERS_TABLE), "user_id", "left_semi"
        )
    fields = "msg_offset", "msg_key", "payload"
    return _StageAudit(
        f"{topic} publisher", fields, queued, store.without_erased(published), erased
    )


def _audit_analyzer(
    store: Store, chain_name: str, cooldowns: Cooldowns, published: DataFrame
) -> _StageAudit:
    products = get_active_products(
        store.read("products"), F.col("external_id").alias("msg_key")
    )
    updates = skew_join(
        published.where("fetch_id IS NOT NULL"), products, "msg_key", "inner"
    )
    processed = None
    watermarks = watermark_table(cooldowns.step, ["product_id"])
    if store.has(watermarks.name):
        processed = skew_join(updates, watermarks.read(store), "product_id").where(
            "published_at <= handled_until"
        )
    return _StageAudit(f"{chain_name} analyzer", ("msg_offset",), updates, processed)


def _audit_notifier(store: Store, chain_name: str, published: DataFrame) -> _StageAudit:
    alerts = store.without_erased(
        _with_alert_ids(published.where(F.col("consumer") == chain_name))
    )
    notifications = None
    if store.has(f"notified_{chain_name}"):
        notifications = store.read(f"notified_{chain_name}").join(
            store.read("notifications"), "id"
        )
        notifications = store.without_erased(
            notifications.withColumnRenamed("delivered_at", "published_at")
        )
    return _StageAudit(
        f"{chain_name} notifier",
        ("fetch_id", "recency", "user_id", "product_id"),
        alerts,
        notifications,
    )


def _reconcile_entries(entries: DataFrame) -> DataFrame:
    side_counts = (F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    record_counts = entries.groupBy("stage", "published_at", *_DIGEST_COLUMNS).agg(
        *side_counts
    )
    return record_counts.groupBy(
        "stage", F.to_date("published_at").alias("record_date")
    ).agg(
        F.expr("sum(sent) AS sent"),
        F.expr("sum(least(sent, received)) AS passed_on"),
        F.expr("sum(greatest(sent - received, 0)) AS waiting"),
        F.expr("sum(IF(sent > 0, greatest(received - sent, 0), 0)) AS repeated"),
        F.expr("sum(IF(sent = 0, received, 0)) AS unexpected"),
        F.expr("sum(erased) AS erased"),
        F.expr("min(IF(sent > received, published_at, NULL)) AS oldest_waiting_at"),
    )
