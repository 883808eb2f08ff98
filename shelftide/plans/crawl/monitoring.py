"""Reports on crawl health, freshness and retries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions import json
from shelftide.functions.measures import is_true
from shelftide.functions.times import hour_start, timestamp_lit, seconds_between
from shelftide.operators.catalog import get_followed_products, get_active_products
from shelftide.operators.priorities import tier_interval_minutes
from shelftide.operators.retries import classify_fetches, build_retry_plan
from shelftide.operators.timeline import Timeline, last_before
from shelftide.sources.responses import HTTP_OK, HTTP_TOO_MANY_REQUESTS
from shelftide.sources.schemas import BODY_SCHEMAS, UPDATES_TOPIC
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store
from shelftide.sources.topics import get_valid_messages


def crawl_health_hourly(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct, redelivered, failed, throttled, malformed and decoded responses per hour and request kind."""
    responses = (
        Store(spark, source)
        .read("crawl_responses")
        .where(F.col("kind").isin(*BODY_SCHEMAS))
    )
    is_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    decoded = json.decode_by_kind(
        responses.withColumn("body", F.when(is_ok, F.col("body"))),
        "body",
        "kind",
        BODY_SCHEMAS,
    )
    hour = hour_start("fetched_at").alias("hour_start")
    grouped_by_fetch = decoded.groupBy(
        "fetch_id", hour, "kind", "http_status", "decodes"
    )
    return (
        grouped_by_fetch.agg(F.count("*").alias("deliveries"))
        .groupBy("hour_start", "kind")
        .agg(
            F.count("*").alias("responses"),
            F.sum(F.col("deliveries") - 1).alias("redelivered"),
            F.count_if(~is_ok).alias("http_errors"),
            F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias(
                "throttled"
            ),
            F.count_if(is_ok & ~F.col("decodes")).alias("malformed"),
            F.count_if("decodes").alias("decoded"),
        )
    )


def crawl_freshness(
    spark: SparkSession, source: str, as_of: datetime = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each product meets its refresh interval. Followed products use the high tier's interval."""
    store = Store(spark, source)
    messages = store.read("topic_messages").where(
        F.col("published_at") <= timestamp_lit(as_of)
    )
    refreshes = materialize(
        get_valid_messages(messages, UPDATES_TOPIC)
        .select("external_id", "published_at")
        .distinct()
    )
    timeline = Timeline.of(refreshes, ["external_id"], ["published_at"]).add(
        previous=last_before("published_at")
    )
    gap_minutes = seconds_between(F.col("previous"), F.col("published_at")) / 60
    # Count late gaps for both tiers so the log can be aggregated to one row per product before the catalog join.
    refresh_stats = timeline.rows.groupBy("external_id").agg(
        F.count("*").alias("refreshes"),
        F.max("published_at").alias("last_refresh_at"),
        F.max(gap_minutes).alias("longest_gap_minutes"),
        *(
            F.count_if(gap_minutes > minutes).alias(f"late_for_{tier}")
            for tier, minutes in rules.TIER_INTERVAL_MINUTES.items()
        ),
    )
    products = (
        get_active_products(store.read("products"), "external_id")
        .join(get_followed_products(store.read("user_favorites")), "product_id", "left")
        .withColumn("interval_minutes", tier_interval_minutes(F.col("is_followed")))
    )
    is_fresh = (
        seconds_between(F.col("last_refresh_at"), timestamp_lit(as_of))
        <= F.col("interval_minutes") * 60
    )
    report = products.join(refresh_stats, "external_id", "left").select(
        "product_id",
        "interval_minutes",
        "refreshes",
        "last_refresh_at",
        "longest_gap_minutes",
        F.expr("IF(is_followed, late_for_high, late_for_regular)").alias("late_gaps"),
        (~is_true(is_fresh)).alias("is_overdue"),
    )
    return report.fillna({"refreshes": 0, "late_gaps": 0})


def crawl_retry_queue(spark: SparkSession, source: str) -> DataFrame:
    """Return the products and categories whose latest fetches all failed, with their next retry times.

    An unusable body also counts as a failure. The backoff doubles with each consecutive failure, capped
    at one day. A target reported as not found several times during those failures is flagged ``is_gone``
    and should be retired rather than retried.
    """
    return build_retry_plan(
        materialize(classify_fetches(Store(spark, source).read("crawl_responses")))
    )
