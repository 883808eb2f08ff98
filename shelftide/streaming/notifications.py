"""Streaming jobs that maintain user notifications from alert messages, mark-read requests and daily cleanups."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.times import as_utc, date_lit, timestamp_lit
from shelftide.operators import inbox
from shelftide.operators.joins import union_all
from shelftide.operators.merge import assign_surrogate_ids
from shelftide.plans.notifications.upkeep import (
    CLEANUPS_TABLE,
    NOT_FOUND_TABLE,
    READ_MARKS_TABLE,
)
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.requests import select_route_requests
from shelftide.sources.schemas import ALERTS_TOPIC
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live
from shelftide.sources.topics import get_new_rejected_messages
from shelftide.streaming.runner import Feed, Stream

# Maps each notification (id) to its source message (msg_offset).
NOTIFIED_OFFSETS = "notified_offsets"
REJECTED_ALERTS = "refused_alert_messages"
UNREAD_COUNTS = KeyedTable("unread_counts", ["user_id"])
# Buffered messages and requests whose event time is later than the service's current time.
PENDING_EVENTS = "waiting_notification_events"

DEFAULT_AS_OF = datetime(2025, 7, 8)
DEFAULT_FIRST_CLEANUP = date(2025, 7, 1)

_INGEST = "notification_ingest"
_SERVICE = "notification_service"
_NEXT_CLEANUP = f"{_SERVICE} next cleanup"
_COUNTED_AT = f"{_SERVICE} counted at"


def notification_ingest_job(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Format and store each alert message as an unread notification, and return all notifications ingested so far.

    Redelivered messages are deduplicated across batches.
    """
    stream = Stream(
        _open_exclusive_consumer_store(spark, source, target, _SERVICE), _INGEST, feed
    )
    store = stream.run(stream.decoded(ALERTS_TOPIC), _stage_notifications)
    return (
        store.read(NOTIFIED_OFFSETS)
        .join(store.read("notifications"), "id")
        .select(
            "msg_offset", "user_id", "product_id", "message", "is_read", "delivered_at"
        )
    )


def notification_service_job(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed = Feed(),
    as_of: datetime = DEFAULT_AS_OF,
    first_cleanup: date = DEFAULT_FIRST_CLEANUP,
) -> DataFrame:
    """Ingest alerts, apply mark-read requests and expire old notifications each midnight, in event-time order.

    A request only affects notifications that are delivered and unexpired at the time of the request.
    Events after ``as_of`` are buffered for a run with a later cutoff; a long-running service uses the
    event times as its clock instead. Also maintains each user's unread count. Returns every notification
    with its ``origin`` (stored or message) and the time at which a request marked it as read.
    """
    until = datetime.max if feed.every else as_utc(as_of)
    stream = Stream(
        _open_exclusive_consumer_store(spark, source, target, _INGEST),
        _SERVICE,
        feed,
        ordered_by=F.col("at"),
    )
    requests = stream.table("api_requests").where(
        "route IN ('mark_read', 'mark_all_read')"
    )
    events = union_all(
        [
            stream.decoded(ALERTS_TOPIC),
            stream.first_deliveries(requests, ["request_id"]),
        ]
    )
    events = events.withColumn("at", F.coalesce("published_at", "received_at"))
    store = stream.run(events, partial(_process_batch, first_cleanup, until))
    if not feed.every:
        is_cleanup_due = _get_next_cleanup_date(store, first_cleanup) <= until.date()
        if (
            is_cleanup_due
            or not store.read(PENDING_EVENTS)
            .where(F.col("at") <= timestamp_lit(until))
            .isEmpty()
        ):
            _process_events(store, store.read(PENDING_EVENTS), first_cleanup, until)
            store.commit()

    read_marks = (
        store.read(READ_MARKS_TABLE)
        .groupBy("notification_id")
        .agg(F.min("marked_at"))
        .toDF("id", "marked_at")
    )
    enriched = (
        store.read("notifications")
        .join(store.read(NOTIFIED_OFFSETS), "id", "left")
        .join(read_marks, "id", "left")
    )
    return enriched.selectExpr(
        "IF(msg_offset IS NULL, 'stored', 'message') AS origin",
        "coalesce(msg_offset, id) AS source_id",
        "user_id",
        "product_id",
        "message",
        "delivered_at",
        "is_read",
        "marked_at",
        "deleted_at",
    )


def _open_exclusive_consumer_store(
    spark: SparkSession, source: str, target: str | None, conflicting_job: str
) -> Store:
    store = Store.for_job(spark, source, target)
    if store.mark(f"{conflicting_job} batch") is not None:
        raise ValueError(
            f"{conflicting_job}_job turns this store's alerts into notifications. A second job would repeat them."
        )
    return store


def _stage_notifications(store: Store, messages: DataFrame) -> None:
    valid_alerts = assign_surrogate_ids(
        messages.where("reason IS NULL"),
        store.highest_id("notifications"),
        ["msg_offset"],
    )
    store.stage(
        append={
            "notifications": inbox.build_price_drop_notifications(
                valid_alerts, "published_at"
            ),
            NOTIFIED_OFFSETS: valid_alerts.select("id", "msg_offset"),
            REJECTED_ALERTS: get_new_rejected_messages(
                store, REJECTED_ALERTS, messages
            ),
        }
    )


def _process_batch(
    first_cleanup: date, until: datetime, store: Store, batch: DataFrame
) -> None:
    cutoff = min(batch.agg(F.max("at")).first()[0] or datetime.min, until)
    _process_events(
        store,
        (
            batch.unionByName(store.read(PENDING_EVENTS))
            if store.has(PENDING_EVENTS)
            else batch
        ),
        first_cleanup,
        cutoff,
    )


def _process_events(
    store: Store, events: DataFrame, first_cleanup: date, cutoff: datetime
) -> None:
    """Stage the changes from all events and cleanups up to ``cutoff``.

    A notification's expiration time depends only on its delivery time, so requests and cleanups
    need not be replayed sequentially: a request applies if it precedes the expiration time.
    """
    are_counts_current = store.mark(_COUNTED_AT) == _get_notifications_version(store)
    due_events = events.where(F.col("at") <= timestamp_lit(cutoff))
    next_cleanup = _get_next_cleanup_date(store, first_cleanup)
    mark_read_requests = select_route_requests(due_events, "mark_read")
    mark_all_requests = select_route_requests(due_events, "mark_all_read")
    candidates = [
        store.read(
            "notifications",
            among=mark_read_requests.selectExpr("notification_id AS id").distinct(),
        ),
        store.read(
            "notifications", among=mark_all_requests.select("user_id").distinct()
        ).where("NOT is_read"),
    ]
    if next_cleanup <= cutoff.date():
        candidates.append(
            store.during(
                "notifications",
                datetime.min,
                cutoff - timedelta(days=rules.RETENTION_DAYS),
            )
        )
    _stage_notifications(store, due_events.where("msg_offset IS NOT NULL"))
    inserted = store.last_written("notifications")
    candidates = live(union_all([*candidates, inserted])).dropDuplicates(["id"])
    candidates = materialize(
        candidates.withColumn("expires_at", inbox.expiration_time(next_cleanup))
    )

    mark_read_requests = materialize(
        inbox.validate_mark_read_requests(candidates, mark_read_requests)
    )
    read_marks = inbox.compute_read_marks(
        candidates, mark_read_requests, mark_all_requests
    ).withColumnRenamed("notification_id", "id")
    marked_at = F.when(F.col("marked_at") < F.col("expires_at"), F.col("marked_at"))
    expired_at = F.when(
        F.col("expires_at") <= timestamp_lit(cutoff), F.col("expires_at")
    )
    updates = candidates.join(read_marks, "id", "left").withColumns(
        {"marked_at": marked_at, "deleted_at": expired_at}
    )
    updates = materialize(
        updates.where("marked_at IS NOT NULL OR deleted_at IS NOT NULL")
    )
    is_read = F.when(F.col("marked_at").isNull(), F.col("is_read")).otherwise(True)
    updates = updates.withColumns(
        {"is_read": is_read, "updated_at": F.greatest("updated_at", "marked_at")}
    )
    store.stage(
        replace={PENDING_EVENTS: events.where(F.col("at") > timestamp_lit(cutoff))},
        append={
            READ_MARKS_TABLE: updates.where("marked_at IS NOT NULL").selectExpr(
                "id AS notification_id", "marked_at"
            ),
            NOT_FOUND_TABLE: mark_read_requests.where("NOT is_found").drop("is_found"),
        },
        change={"notifications": updates},
    )
    if next_cleanup <= cutoff.date():
        _stage_cleanups(store, updates, next_cleanup, cutoff.date())
    affected_users = union_all(
        [updates.select("user_id"), inserted.select("user_id")]
    ).distinct()
    _stage_unread_counts(store, affected_users if are_counts_current else None)


def _get_next_cleanup_date(store: Store, first_cleanup: date) -> date:
    return date.fromisoformat(store.mark(_NEXT_CLEANUP, first_cleanup.isoformat()))


def _stage_cleanups(
    store: Store, updates: DataFrame, start_date: date, end_date: date
) -> None:
    cleanup_dates = store.spark.range(1).select(
        F.explode(F.sequence(date_lit(start_date), date_lit(end_date))).alias("as_of")
    )
    expired = updates.where("deleted_at IS NOT NULL").selectExpr(
        "deleted_at AS as_of", "id"
    )
    combined = union_all(
        [cleanup_dates.selectExpr("CAST(as_of AS timestamp_ntz) AS as_of"), expired]
    )
    store.stage(
        append={
            CLEANUPS_TABLE: combined.groupBy("as_of").agg(
                F.count("id").alias("expired")
            )
        }
    )
    store.set_mark(_NEXT_CLEANUP, (end_date + timedelta(days=1)).isoformat())


def _stage_unread_counts(store: Store, users: DataFrame | None) -> None:
    """Recompute unread counts for ``users``, or for all if None (first run, or another job wrote notifications)."""
    unread_count = F.expr(
        "count_if(deleted_at IS NULL AND NOT is_read) AS unread_count"
    )
    counts = (
        store.read("notifications", among=users).groupBy("user_id").agg(unread_count)
    )
    if users is None:
        store.stage(replace={UNREAD_COUNTS.name: counts})
    else:
        UNREAD_COUNTS.update(store, counts)
    store.set_mark(_COUNTED_AT, _get_notifications_version(store))


def _get_notifications_version(store: Store) -> list:
    return [store.highest_id("notifications"), *store.imports("notifications")]
