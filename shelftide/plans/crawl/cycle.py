"""The crawl, analysis and reprioritization feedback loop, as a single job to schedule every few minutes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.times import as_utc, timestamp_lit
from shelftide.operators.catalog import get_active_products
from shelftide.plans.analysis.findings import analyze
from shelftide.plans.crawl.discovery import sync_categories
from shelftide.plans.crawl.fetch_list import plan_fetches
from shelftide.plans.crawl.ingest import ingest
from shelftide.plans.notifications.upkeep import expire_notifications
from shelftide.sources.arrivals import get_incremental_rows
from shelftide.sources.store import Store


def scheduled_crawl_feedback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the tasks due at ``as_of``, which defaults to the latest timestamp in the crawl log.

    Every run incrementally ingests categories and products. Once an hour the updated catalog is
    analyzed, which raises the priority of trending products, and once a day old notifications
    expire. Each tier's next batch is queued once per tier period, using priorities that reflect
    the analysis. The fetch list contains those batches plus new, requested and failed products,
    and the fetcher consumes it to produce the next responses. Period watermarks are persisted in
    the store, so the job catches up after a missed run and reruns are idempotent.

    Returns the priority list with each product's last crawl time and whether this run queued it.
    """
    store = Store.for_job(spark, source, target)
    responses = store.read("crawl_responses")
    as_of = as_utc(
        as_of or responses.agg(F.max("fetched_at")).first()[0] or rules.DEFAULT_AS_OF
    )

    responses = responses.where(F.col("fetched_at") <= timestamp_lit(as_of))
    category_lists, checkpoint = get_incremental_rows(
        store, "category_lists", responses.where("kind = 'categories'"), "fetch_id"
    )
    if not category_lists.isEmpty():
        store.stage(append=checkpoint)
        sync_categories(store, category_lists)
    ingest(store, responses)
    if claim_analysis(store, as_of):
        analyze(store, as_of)
    if _claim_period(store, "cleanup", timedelta(days=1), as_of):
        expire_notifications(store, as_of)
    tier_periods = {
        tier: timedelta(minutes=minutes)
        for tier, minutes in rules.TIER_INTERVAL_MINUTES.items()
    }
    due_tiers = [
        tier
        for tier, period in tier_periods.items()
        if _claim_period(store, f"{tier} tier", period, as_of)
    ]
    schedule = plan_fetches(store, due_tiers, as_of)

    crawled = get_active_products(
        store.read("products"),
        "external_id",
        F.col("last_updated").alias("last_crawled_at"),
    )
    queued_at = F.when(
        F.col("in_next_batch") & F.col("tier").isin(due_tiers), timestamp_lit(as_of)
    )
    return schedule.join(crawled, "external_id", "left").select(
        "external_id",
        "product_id",
        "priority",
        "origin",
        "tier",
        "last_crawled_at",
        queued_at.alias("queued_at"),
    )


def claim_analysis(store: Store, as_of: datetime) -> bool:
    """Return whether analysis is due in the hour containing ``as_of``. The next commit marks it as done."""
    return _claim_period(store, "analysis", timedelta(hours=1), as_of)


def _claim_period(store: Store, task: str, period: timedelta, as_of: datetime) -> bool:
    """Return whether ``task`` is due in the period containing ``as_of``. The next commit marks it as done."""
    period_index = (as_of - datetime.min) // period
    is_due = period_index > store.mark(f"{task} period", -1)
    if is_due:
        store.set_mark(f"{task} period", period_index)
    return is_due
