"""Crawler, analyzer and notifier as a chain of streaming queries that communicate only through topics.

::

    responses -> crawler -> topics/product-updates -> analyzer -> topics/user-notifications -> notifier

Each stage commits its outbox records together with its tables. A publisher appends them to the topic
folder using Spark's file sink, and the next stage streams that folder via the sink's metadata log. Each
query has its own checkpoint, so the chain can stop at any point without losing or duplicating records.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide.monitoring import observe_metrics
from shelftide.operators.alert_book import ALERT_KEY_COLUMNS
from shelftide.operators.catalog import get_active_products
from shelftide.operators.drop_alerts import build_alert_records, fan_out_to_followers
from shelftide.operators.inbox import build_price_drop_notifications
from shelftide.operators.joins import union_all
from shelftide.operators.merge import assign_surrogate_ids
from shelftide.plans.alerts.firing import (
    Cooldowns,
    read_candidate_favorites,
    fire_default_alerts,
    fire_personal_alerts,
    lookup_batch_products,
)
from shelftide.plans.alerts.subscriptions import (
    ALERT_ROUTES,
    get_alert_lifetimes,
    get_new_requests,
    stage_requests,
)
from shelftide.plans.crawl.ingest import ingest
from shelftide.sources.arrivals import late_table_name, stage_late_rows
from shelftide.sources.exports import has_generated_id
from shelftide.sources.schemas import (
    ALERTS_TOPIC,
    PAYLOAD_SCHEMAS,
    QUEUE_RECORD_SCHEMA,
    UPDATES_TOPIC,
)
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store
from shelftide.sources.topics import (
    decode_messages,
    get_new_rejected_messages,
    build_outbox_appends,
)
from shelftide.streaming.exchange import build_publisher_query
from shelftide.streaming.runner import Feed, Query, Stream, run_queries

# Takes a store, new updates and product details; stages watermarks and cooldowns; returns an enriched row per user and drop.
FireAlertsFn = Callable[[Store, DataFrame, DataFrame], DataFrame]

# Store subfolder containing one folder per topic.
TOPICS = "topics"

CRAWL_ALERTS = "crawl_alerts"
CRAWL_COOLDOWNS = Cooldowns(
    "crawl_alert_cooldowns", ["product_id"], f"{CRAWL_ALERTS}_documents"
)
PERSONAL_ALERTS = "personal_alerts"
PERSONAL_COOLDOWNS = Cooldowns(
    "personal_alert_cooldowns", ALERT_KEY_COLUMNS, f"{PERSONAL_ALERTS}_documents"
)
LATE_REQUESTS = late_table_name("alert_requests")

# Each document is evaluated against all imported history, plus the crawled changes up to its own.
_DOCUMENT_ORDER = ("is_crawled", "at", "fetch_id")
# Payload schemas written by the chain. Other consumers of the topics ignore the extra fields.
_UPDATE_SCHEMA = (
    StructType([*PAYLOAD_SCHEMAS[UPDATES_TOPIC]])
    .add("name", "string")
    .add("is_active", "boolean")
)
ALERT_SCHEMA = (
    StructType([*PAYLOAD_SCHEMAS[ALERTS_TOPIC]])
    .add("recency", "integer")
    .add("threshold", "double")
)


def stream_product_updates(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Run only the crawler: ingest product responses as their files arrive and publish an update record for each.

    Records are written to the feed's ``topic_folder`` (default: ``topics`` in the store), where an
    analyzer can consume them. Returns all published records, as read back from that folder.
    """
    store = Store.for_job(spark, source, target)
    topics_path = feed.topic_folder or store.folder.path(TOPICS)
    crawler = Stream(store, "crawler", feed, ordered_by=F.col("fetched_at"))
    ingest_query = crawler.into_store(
        crawler.table("crawl_responses").where("kind = 'product'"), _stage_responses
    )
    run_queries(
        feed, ingest_query, build_publisher_query(store, UPDATES_TOPIC, topics_path)
    )
    records = decode_messages(
        spark.read.schema(QUEUE_RECORD_SCHEMA).parquet(
            f"{topics_path}/{UPDATES_TOPIC}"
        ),
        UPDATES_TOPIC,
        _UPDATE_SCHEMA,
    )
    return records.select(
        "fetch_id",
        F.col("msg_key").alias("record_key"),
        "name",
        "is_active",
        "last_updated",
    )


def crawl_to_notification(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest new responses, fire price drop alerts and notify the followers of the affected products.

    Each stage consumes all pending upstream records, so the next run completes an interrupted
    one. Returns all notifications created by this chain.
    """
    store = Store.for_job(spark, source, target)
    ingest(store, store.read("crawl_responses"))
    run_queries(
        Feed(), *_build_downstream_queries(store, CRAWL_ALERTS, _fire_follower_alerts)
    )
    return _read_notifications(store.reopen(), CRAWL_ALERTS).drop("threshold")


def personal_notification_job(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Create notifications from responses and alert requests, using each user's alerts as of the crawl time.

    The analyzer also consumes updates that other jobs write to the store. It never runs while received
    requests are waiting to be applied. A request that arrives behind the watermark only takes effect
    going forward, and such a document is saved but fires no alerts; both are recorded as late.
    Returns all notifications created by this chain.
    """
    store = Store.for_job(spark, source, target)
    batch_lock = Lock()
    crawler = Stream(store, PERSONAL_ALERTS, feed, ordered_by=F.col("at"))
    responses = (
        crawler.table("crawl_responses")
        .where("kind = 'product'")
        .withColumn("at", F.col("fetched_at"))
    )
    requests = crawler.table("api_requests").where(F.col("route").isin(*ALERT_ROUTES))
    events = union_all([responses, requests.withColumn("at", F.col("received_at"))])
    downstream_queries = _build_downstream_queries(
        store, PERSONAL_ALERTS, _fire_user_alerts, feed.batch_limit, batch_lock
    )
    run_queries(
        feed,
        crawler.into_store(events, _stage_requests_and_responses, turn=batch_lock),
        *downstream_queries,
    )
    return _read_notifications(store.reopen(), PERSONAL_ALERTS)


def _build_downstream_queries(
    store: Store,
    chain: str,
    fire: FireAlertsFn,
    batch_limit: int | None = None,
    batch_lock: AbstractContextManager = nullcontext(),
) -> list[Query]:
    topics_path = store.folder.path(TOPICS)
    analyzer = Stream(
        store,
        f"{chain}_analyzer",
        Feed(batch_limit=batch_limit),
        ordered_by=F.col("published_at"),
    )
    notifier = Stream(store, f"{chain}_notifier")

    def consume_topic(
        stream: Stream, topic: str, payload_schema: StructType, predicate: str
    ) -> DataFrame:
        records = stream.handed_over(
            f"{topics_path}/{topic}", QUEUE_RECORD_SCHEMA
        ).where(predicate)
        # Each micro-batch is materialized, so keep the raw key and payload only for diagnosing rejected messages.
        raw_columns = {
            column: F.when(F.isnotnull("reason"), F.col(column))
            for column in ("msg_key", "payload")
        }
        return observe_metrics(
            decode_messages(records, topic, payload_schema).withColumns(raw_columns),
            refused=F.count("reason"),
        )

    updates = consume_topic(
        analyzer, UPDATES_TOPIC, _UPDATE_SCHEMA, "fetch_id IS NOT NULL"
    )
    alerts = consume_topic(
        notifier, ALERTS_TOPIC, ALERT_SCHEMA, f"consumer = '{chain}'"
    )
    return [
        build_publisher_query(store, UPDATES_TOPIC, topics_path),
        analyzer.into_store(
            updates, partial(_stage_alerts, chain, fire), turn=batch_lock
        ),
        build_publisher_query(store, ALERTS_TOPIC, topics_path),
        notifier.into_store(alerts, partial(_stage_notifications, chain)),
    ]


def _stage_responses(store: Store, batch: DataFrame) -> None:
    ingest(store, batch.select(store.read("crawl_responses").columns), commit=False)


def _stage_requests_and_responses(store: Store, batch: DataFrame) -> None:
    watermark = F.greatest(
        _get_stage_clock(store, "crawler"), _get_stage_clock(store, "analyzer")
    )
    requests = materialize(get_new_requests(store, batch))
    if not requests.isEmpty() or not store.has("price_alerts"):
        stage_requests(store, requests)
        stage_late_rows(
            store, "alert_requests", requests.where(F.col("received_at") < watermark)
        )
    _advance_stage_clock(store, "crawler", batch)
    _stage_responses(store, batch)


def _stage_alerts(
    chain: str, fire: FireAlertsFn, store: Store, messages: DataFrame
) -> None:
    """Use ``fire`` to evaluate each published document's latest product price changes, and stage alerts in the outbox."""
    documents = messages.where("reason IS NULL")
    products = lookup_batch_products(store, documents.select("external_id"))
    documents = documents.join(
        get_active_products(products, "external_id", "url"), "external_id"
    )
    order_exprs = "true AS is_crawled", "published_at AS at", "fetch_id"
    named = documents.selectExpr(
        "fetch_id AS update_id",
        "fetch_id",
        "name AS product_name",
        "url AS product_url",
    )
    fired_alerts = fire(
        store, documents.selectExpr("product_id", *order_exprs, "fetch_id AS id"), named
    )
    consumer = F.lit(chain).alias("consumer")
    records = build_alert_records(
        fired_alerts, "at", ALERT_SCHEMA, "fetch_id", consumer
    )
    rejected_table = f"refused_{chain}_updates"
    store.stage(
        append={
            **build_outbox_appends(store, ALERTS_TOPIC, records),
            rejected_table: get_new_rejected_messages(store, rejected_table, messages),
        }
    )


def _fire_follower_alerts(
    store: Store, updates: DataFrame, named: DataFrame
) -> DataFrame:
    fired_alerts = fire_default_alerts(
        store, CRAWL_COOLDOWNS, CRAWL_COOLDOWNS.on_time(store, updates), _DOCUMENT_ORDER
    )
    return fan_out_to_followers(
        materialize(fired_alerts.join(named, "update_id")),
        read_candidate_favorites(store, fired_alerts),
    )


def _fire_user_alerts(store: Store, updates: DataFrame, named: DataFrame) -> DataFrame:
    updates = PERSONAL_COOLDOWNS.on_time(store, updates)
    _advance_stage_clock(store, "analyzer", updates)
    lifetimes = get_alert_lifetimes(
        store, among=updates.select("product_id").distinct()
    )
    return fire_personal_alerts(
        store, PERSONAL_COOLDOWNS, updates, lifetimes, _DOCUMENT_ORDER, named
    )


def _stage_notifications(chain: str, store: Store, messages: DataFrame) -> None:
    alerts_with_ids = assign_surrogate_ids(
        messages.where("reason IS NULL"),
        store.highest_id("notifications"),
        ["msg_offset"],
    )
    store.stage(
        append={
            "notifications": build_price_drop_notifications(
                alerts_with_ids, "published_at"
            ),
            f"notified_{chain}": alerts_with_ids.select(
                "id", "fetch_id", "recency", "threshold"
            ),
            f"refused_{chain}": get_new_rejected_messages(
                store, f"refused_{chain}", messages
            ),
        }
    )


def _read_notifications(store: Store, chain: str) -> DataFrame:
    # The chain only assigns store-generated ids, so filtering on them avoids reading and shuffling imported notifications.
    notifications = store.read(f"notified_{chain}").join(
        store.read("notifications").where(has_generated_id()), "id"
    )
    return notifications.select(
        "fetch_id",
        "recency",
        "user_id",
        "product_id",
        "threshold",
        "message",
        "delivered_at",
    )


def _get_stage_clock(store: Store, stage: str) -> Column:
    return F.lit(store.mark(f"{PERSONAL_ALERTS} {stage} clock")).cast("timestamp_ntz")


def _advance_stage_clock(store: Store, stage: str, df: DataFrame) -> None:
    max_event_time = df.agg(
        F.greatest(F.max("at"), _get_stage_clock(store, stage)).cast("string")
    ).first()[0]
    store.set_mark(f"{PERSONAL_ALERTS} {stage} clock", max_event_time)
