"""Jobs that update stored notifications."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.times import timestamp_lit
from shelftide.operators import inbox
from shelftide.sources.requests import select_route_requests
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

READ_MARKS_TABLE = "notification_read_marks"
NOT_FOUND_TABLE = "mark_read_not_found"
# One row per cleanup with the number of notifications it expired.
CLEANUPS_TABLE = "notification_cleanups"

_log = logging.getLogger(__name__)


def notification_read_job(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the requests to mark one or all of a user's notifications as read.

    Returns every non-deleted notification with its read status and the time a request marked it as read.
    """
    store = Store.for_job(spark, source, target)
    notifications = store.read("notifications")
    requests = store.read("api_requests")
    mark_read_requests = materialize(
        inbox.validate_mark_read_requests(
            notifications, select_route_requests(requests, "mark_read")
        )
    )
    read_marks = materialize(
        inbox.compute_read_marks(
            notifications,
            mark_read_requests,
            select_route_requests(requests, "mark_all_read"),
        )
    )
    not_found = store.unseen(
        mark_read_requests.where("NOT is_found").drop("is_found"),
        NOT_FOUND_TABLE,
        ["request_id"],
    )
    store.commit(
        change={"notifications": inbox.apply_read_marks(notifications, read_marks)},
        append={READ_MARKS_TABLE: read_marks, NOT_FOUND_TABLE: not_found},
    )
    return (
        store.live("notifications")
        .select(F.col("id").alias("notification_id"), "user_id", "is_read")
        .join(store.read(READ_MARKS_TABLE), "notification_id", "left")
    )


def notification_cleanup_job(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Soft-delete notifications older than 30 days. Returns the outcome for each notification."""
    outcomes = expire_notifications(Store.for_job(spark, source, target), as_of)
    return outcomes.select(
        F.col("id").alias("notification_id"), "user_id", "outcome", "deleted_at"
    )


def expire_notifications(store: Store, as_of: datetime) -> DataFrame:
    """Commit soft deletes for expired notifications and return all notifications with their ``outcome``."""
    notifications = store.read("notifications")
    past_retention = store.during(
        "notifications", datetime.min, as_of - timedelta(days=rules.RETENTION_DAYS)
    )
    store.stage(
        change={
            "notifications": inbox.expire(
                past_retention.where(inbox.is_expiring(as_of)), as_of
            )
        }
    )
    expired_count = store.last_written("notifications").count()
    summary = store.spark.range(1).select(
        timestamp_lit(as_of).alias("as_of"),
        F.lit(expired_count).cast("bigint").alias("expired"),
    )
    store.commit(append={CLEANUPS_TABLE: summary})
    _log.info("Expired %d notifications", expired_count)
    return inbox.expire(notifications, as_of)
