"""Streaming change detection for prices and stock."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.measures import is_true
from shelftide.functions.times import timestamp_lit, interval_seconds
from shelftide.operators import normalize
from shelftide.operators.catalog import get_active_products, exclude_deleted_products
from shelftide.operators.changes import (
    VARIANT_KEY_COLUMNS,
    detect_changes,
    get_stored_states,
)
from shelftide.operators.joins import union_all
from shelftide.operators.timeline import forward_as_of_join
from shelftide.plans.crawl.tracking import prepare_change_detection, lookup_catalog_rows
from shelftide.sources.arrivals import late_table_name, on_time
from shelftide.sources.schemas import UPDATES_TOPIC
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live
from shelftide.streaming.runner import Feed, Stream, run_queries
from shelftide.streaming.state import get_previous_observations

VARIANT_CHANGES = "variant_changes"
# Store subfolder used to pass decoded observations from one query to the next.
VARIANT_OBSERVATIONS = "variant_sightings"
LATE_OBSERVATIONS = late_table_name(VARIANT_OBSERVATIONS)

UNANNOUNCED_CHANGES = "unannounced_changes"
AWAITING_ANNOUNCEMENT = "changes_awaiting_announcement"
RECENT_ANNOUNCEMENTS = "recent_announcements"
# Single-row table with the watermark (maximum event time) of each stream.
ANNOUNCEMENT_CLOCKS = "announcement_clocks"

# Start of the product updates topic, and the maximum delay between a change and its announcement.
ANNOUNCED_SINCE = datetime(2025, 6, 17)
ANNOUNCEMENT_WINDOW_SECONDS = 60


def stream_variant_changes(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Append a row whenever a crawled variant's price or stock differs from its last known value.

    Each variant's latest observation is kept in streaming state. An observation that arrives after a newer
    one was processed would regress that state, so it goes to a late data table. A separate query decodes
    the response bodies because the observations are read twice. All available input is written in one commit.
    """
    store = Store.for_job(spark, source, target)
    decoder = Stream(store, VARIANT_OBSERVATIONS)
    tracker = Stream(store, VARIANT_CHANGES)
    decoded = normalize.extract_variant_observations(
        normalize.documents(decoder.table("crawl_responses"))
    )
    observations = tracker.handed_over(
        store.folder.path(VARIANT_OBSERVATIONS), decoded.schema
    )
    previous_observations = get_previous_observations(observations).select(
        F.struct("*").alias("previous")
    )
    run_queries(
        feed,
        decoder.into_folder(decoded, store.folder.path(VARIANT_OBSERVATIONS)),
        tracker.into_store(
            union_all([observations, previous_observations]), _stage_variant_changes
        ),
    )
    return store.reopen().read(VARIANT_CHANGES)


def stream_unannounced_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed = Feed(),
    since: datetime = ANNOUNCED_SINCE,
) -> DataFrame:
    """Find price changes that never reached alerting because no product update followed within a minute.

    A change stays pending until the topic's watermark passes its one-minute window, and an update is retained
    until the price history's watermark passes it, so state is bounded by the lag between the two streams.
    Returns both confirmed unannounced changes and those still pending.

    Rows that arrive behind their stream's watermark are recorded as late. A late change can no
    longer be evaluated, and a late update only matches changes that are still pending.
    """
    event_time = F.coalesce("created_at", "published_at")
    stream = Stream(
        Store.for_job(spark, source, target),
        UNANNOUNCED_CHANGES,
        feed,
        ordered_by=event_time,
    )
    changes = live(stream.table("price_histories")).where(
        F.col("created_at") >= timestamp_lit(since)
    )
    updates = stream.decoded(UPDATES_TOPIC).where("reason IS NULL").drop("payload")
    store = stream.run(
        union_all([changes.withColumnRenamed("id", "history_id"), updates]),
        _match_announcements,
    )
    return store.read(UNANNOUNCED_CHANGES).unionByName(
        store.read(AWAITING_ANNOUNCEMENT)
    )


def _stage_variant_changes(store: Store, batch: DataFrame) -> None:
    observations = batch.where("previous IS NULL").drop("previous")
    previous_observations = batch.where("previous IS NOT NULL").select("previous.*")
    products, variants = lookup_catalog_rows(
        store, *map(observations.select, VARIANT_KEY_COLUMNS)
    )
    changes = detect_changes(
        *prepare_change_detection(
            store,
            VARIANT_OBSERVATIONS,
            previous_observations,
            observations,
            get_stored_states(products, variants),
        )
    )
    changes = exclude_deleted_products(changes, products, "product_external_id").select(
        "fetch_id",
        "variant_external_id",
        "product_external_id",
        "previous_price",
        "new_price",
        "previous_stock",
        "new_stock",
        "changed_at",
    )
    store.stage(append={VARIANT_CHANGES: changes})


def _match_announcements(store: Store, batch: DataFrame) -> None:
    def union_with_stored(table: str, df: DataFrame) -> DataFrame:
        return df.unionByName(store.read(table)) if store.has(table) else df

    change_columns = ["history_id", "product_id", "change_percent", "created_at"]
    products = get_active_products(store.read("products"), "external_id")
    changes = batch.where("history_id IS NOT NULL").select(
        *change_columns, F.col("created_at").alias("at")
    )
    changes = on_time(store, "announceable_changes", changes, [])
    changes = changes.join(products, "product_id", "left_semi").select(change_columns)
    changes = materialize(union_with_stored(AWAITING_ANNOUNCEMENT, changes))
    updates = batch.where("history_id IS NULL").selectExpr(
        "msg_offset", "external_id", "published_at AS at"
    )
    on_time(store, "announcements", updates, [])
    updates = updates.join(products, "external_id").select("product_id", "at")
    updates = materialize(union_with_stored(RECENT_ANNOUNCEMENTS, updates).distinct())
    event_times = union_with_stored(
        ANNOUNCEMENT_CLOCKS, batch.select("created_at", "published_at")
    )
    store.stage(
        replace={
            ANNOUNCEMENT_CLOCKS: event_times.agg(
                *(F.max(column).alias(column) for column in event_times.columns)
            )
        }
    )

    def get_watermark(column: str) -> Column:
        return store.read(ANNOUNCEMENT_CLOCKS).select(column).scalar()

    deadline = F.col("created_at") + interval_seconds(ANNOUNCEMENT_WINDOW_SECONDS)
    joined = forward_as_of_join(
        changes.withColumn("at", F.col("created_at")),
        updates,
        ["product_id"],
        "at",
        "update",
    )
    unmatched = materialize(
        joined.where(~is_true(F.col("update.at") <= deadline)).select(change_columns)
    )
    is_overdue = is_true(deadline < get_watermark("published_at"))
    store.stage(
        append={UNANNOUNCED_CHANGES: unmatched.where(is_overdue)},
        replace={
            AWAITING_ANNOUNCEMENT: unmatched.where(~is_overdue),
            RECENT_ANNOUNCEMENTS: updates.where(
                ~is_true(F.col("at") < get_watermark("created_at"))
            ),
        },
    )
