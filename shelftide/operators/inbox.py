"""Build user notifications, mark them as read and expire them."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.text import price_drop_message
from shelftide.functions.times import date_lit, interval_days, timestamp_lit
from shelftide.operators.catalog import get_followers, filter_to_active_products
from shelftide.operators.joins import fan_out
from shelftide.operators.timeline import forward_as_of_join
from shelftide.sources.scratch import materialize
from shelftide.sources.store import live

# Notification types.
PRICE_DROP = "PRICE_DROP"
BACK_IN_STOCK = "BACK_IN_STOCK"
NEW_PRODUCT = "NEW_PRODUCT"


def build_price_drop_notifications(
    alerts: DataFrame, delivered_at_column: str
) -> DataFrame:
    """Add the columns of an unread notification, except ``id``, to each alert."""
    timestamp_columns = dict.fromkeys(
        ("delivered_at", "created_at", "updated_at"), F.col(delivered_at_column)
    )
    filled_alerts = alerts.fillna({"previous_price": 0.0, "new_price": 0.0})
    return filled_alerts.withColumns(
        {"message": price_drop_message(), "is_read": F.lit(False), **timestamp_columns}
    )


def build_restock_notifications(
    stock_history: DataFrame, favorites: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per restock (from exactly zero to positive) and user following the product at that time."""
    restocks = live(stock_history).where("previous_stock = 0 AND new_stock > 0")
    restocks = restocks.withColumnsRenamed(
        {"id": "history_id", "created_at": "delivered_at"}
    )
    notifications = fan_out(
        filter_to_active_products(restocks, products),
        get_followers(favorites),
        ["product_id"],
    )
    return notifications.where("followed_at <= delivered_at").withColumn(
        "notification_type", F.lit(BACK_IN_STOCK)
    )


def validate_mark_read_requests(
    notifications: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add ``is_found`` to each mark_read request: whether its notification existed when the request was received.

    If notifications have an ``expires_at`` column, they count as missing from that time on.
    """
    timestamp_columns = [
        name for name in ("delivered_at", "expires_at") if name in notifications.columns
    ]
    joined = requests.join(
        live(notifications).selectExpr("id AS notification_id", *timestamp_columns),
        "notification_id",
        "left",
    )
    exists_condition = "delivered_at <= received_at" + (
        " AND received_at < expires_at" if "expires_at" in timestamp_columns else ""
    )
    return joined.withColumn("is_found", F.expr(f"({exists_condition}) IS TRUE")).drop(
        *timestamp_columns
    )


def compute_read_marks(
    notifications: DataFrame,
    mark_read_requests: DataFrame,
    mark_all_requests: DataFrame,
) -> DataFrame:
    """Return each ``notification_id`` that the requests mark as read, with the earliest such time (``marked_at``).

    A mark-all request covers every unread notification delivered by then, so each notification is
    joined only to its user's next mark-all request rather than to all later ones.
    """
    candidates = (
        live(notifications)
        .where("is_read IS NOT TRUE")
        .withColumnRenamed("id", "notification_id")
    )
    mark_all_times = mark_all_requests.where("user_id IS NOT NULL").select(
        "user_id", F.col("received_at").alias("at")
    )
    unread = candidates.where("NOT is_read").select(
        "notification_id", "user_id", F.col("delivered_at").alias("at")
    )
    bulk_marks = forward_as_of_join(
        unread, materialize(mark_all_times.distinct()), ["user_id"], "at", "sweep"
    )
    bulk_marks = bulk_marks.where("sweep IS NOT NULL").select(
        "notification_id", F.col("sweep.at").alias("received_at")
    )
    single_marks = mark_read_requests.where("is_found").join(
        candidates, "notification_id", "left_semi"
    )
    read_marks = bulk_marks.unionByName(
        single_marks.select("notification_id", "received_at")
    )
    return read_marks.groupBy("notification_id").agg(
        F.min("received_at").alias("marked_at")
    )


def apply_read_marks(notifications: DataFrame, read_marks: DataFrame) -> DataFrame:
    """Apply the output of :func:`compute_read_marks` and return only the updated notifications."""
    marked = notifications.join(
        read_marks.withColumnRenamed("notification_id", "id"), "id"
    )
    updated_at = F.greatest("updated_at", "marked_at")
    return marked.withColumns({"is_read": F.lit(True), "updated_at": updated_at}).drop(
        "marked_at"
    )


def is_expiring(as_of: datetime, retention_days: int = rules.RETENTION_DAYS) -> Column:
    """Return a predicate for active notifications that are older than the retention period."""
    return F.col("deleted_at").isNull() & (
        F.col("delivered_at") < timestamp_lit(as_of) - interval_days(retention_days)
    )


def expiration_time(
    next_cleanup: date, retention_days: int = rules.RETENTION_DAYS
) -> Column:
    """Return when a notification expires, assuming cleanup runs every midnight starting on ``next_cleanup``."""
    expiration_date = F.date_add(F.to_date("delivered_at"), retention_days + 1)
    return F.greatest(expiration_date, date_lit(next_cleanup)).cast("timestamp_ntz")


def expire(
    notifications: DataFrame,
    as_of: datetime,
    retention_days: int = rules.RETENTION_DAYS,
) -> DataFrame:
    """Soft-delete notifications older than the retention period. ``outcome`` is expired, kept or already_deleted."""
    outcome = (
        F.when(F.col("deleted_at").isNotNull(), "already_deleted")
        .when(is_expiring(as_of, retention_days), "expired")
        .otherwise("kept")
    )
    deleted_at = F.when(F.col("outcome") == "expired", timestamp_lit(as_of)).otherwise(
        F.col("deleted_at")
    )
    return notifications.withColumn("outcome", outcome).withColumn(
        "deleted_at", deleted_at
    )
