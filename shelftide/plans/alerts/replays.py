"""Replay, backfill and backtest alerts from historical logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.times import interval_hours
from shelftide.operators.catalog import get_followed_products, get_followers
from shelftide.operators.cooldown import apply_cooldown
from shelftide.operators.drop_alerts import (
    Inspection,
    extract_product_updates,
    cooldown_interval,
    get_active_price_drops,
)
from shelftide.operators.joins import fan_out, skew_join, union_all
from shelftide.operators.personal_alerts import evaluate_personal_alerts
from shelftide.operators.timeline import forward_as_of_join
from shelftide.plans.alerts.subscriptions import get_alert_lifetimes, get_new_requests
from shelftide.session import run_concurrently
from shelftide.sources.schemas import UPDATES_TOPIC
from shelftide.sources.scratch import materialize, materialize_all
from shelftide.sources.store import Store
from shelftide.sources.topics import get_valid_messages


def custom_threshold_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Replay each product update against the alerts that were active at the time, using per-user thresholds."""
    store = Store(spark, source)
    updates = extract_product_updates(
        get_valid_messages(store.read("topic_messages"), UPDATES_TOPIC),
        store.read("products"),
    )
    lifetimes, inspection = run_concurrently(
        spark,
        lambda: get_alert_lifetimes(
            store, pending=get_new_requests(store, store.read("api_requests"))
        ),
        lambda: Inspection.of(
            updates,
            store.read("price_histories"),
            store.read("variants"),
            threshold=0.0,
        ),
    )
    return evaluate_personal_alerts(lifetimes, inspection).select(
        F.col("update_id").alias("msg_offset"),
        "user_id",
        "history_id",
        "product_id",
        "threshold",
        "discount_percent",
        F.col("at").alias("published_at"),
    )


def drop_alert_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Backfill each follower's alerts over the full price history, using each drop's event time.

    A follower's cooldown starts at the first drop after they followed the product, so users who
    followed between the same two drops form a cohort with a shared cooldown.
    """
    store = Store(spark, source)
    drops, follow_events = materialize_all(
        get_active_price_drops(
            store.read("price_histories"),
            store.read("products"),
            store.read("variants"),
        ),
        get_followers(store.read("user_favorites")).withColumnRenamed(
            "followed_at", "at"
        ),
    )
    drop_times = materialize(drops.select("product_id", "at").distinct())
    cohorts = forward_as_of_join(
        follow_events, drop_times, ["product_id"], "at", "first_drop"
    ).where("first_drop IS NOT NULL")
    cohorts = materialize(
        cohorts.select("product_id", F.col("first_drop.at").alias("since"), "user_id")
    )

    firings = apply_cooldown(
        drop_times,
        ["product_id"],
        cooldown_interval(),
        starts=cohorts.drop("user_id").distinct(),
    )
    return fan_out(
        firings.join(drops, ["product_id", "at"]), cohorts, ["product_id", "since"]
    ).select(
        "user_id",
        "history_id",
        "product_id",
        "variant_id",
        "discount_percent",
        F.col("at").alias("alerted_at"),
    )


def alert_threshold_backtest(
    spark: SparkSession,
    source: str,
    thresholds: Sequence[int] = (5, 10, 20, 30, 50),
    cooldown_hours: Sequence[int] = (6, 24, 72),
) -> DataFrame:
    """Count the alerts current followers would have received, and the users reached, per threshold and cooldown.

    Alert counts are computed as drops times followers, without generating a row per alert.
    """
    store = Store(spark, source)
    favorites = store.read("user_favorites")
    exploded_thresholds = F.explode(F.lit(sorted(set(thresholds))))
    exploded_cooldowns = F.explode(F.lit(sorted(set(cooldown_hours))))
    drops = get_active_price_drops(
        store.read("price_histories"),
        store.read("products"),
        store.read("variants"),
        min(thresholds),
    )
    drop_counts = materialize(
        skew_join(drops, get_followed_products(favorites), "product_id", "left_semi")
        .withColumn("threshold", exploded_thresholds)
        .where("discount_percent >= threshold")
        .groupBy("product_id", "threshold", "at")
        .agg(F.count("*").alias("drops"))
    )

    scenario_columns = ["threshold", "cooldown_hours"]
    scenario_drops = drop_counts.withColumn("cooldown_hours", exploded_cooldowns)
    firings = apply_cooldown(
        scenario_drops,
        ["product_id", *scenario_columns],
        interval_hours(F.col("cooldown_hours")),
    )
    per_product = (
        firings.join(drop_counts, ["product_id", "threshold", "at"])
        .groupBy("product_id", *scenario_columns)
        .agg(F.count("*").alias("firings"), F.sum("drops").alias("drops"))
        .join(
            get_followers(favorites)
            .groupBy("product_id")
            .agg(F.count("*").alias("followers")),
            "product_id",
        )
        .select(
            *scenario_columns,
            "firings",
            (F.col("drops") * F.col("followers")).alias("alerts")
        )
    )

    # A product's first drop is never suppressed, so user reach does not depend on the cooldown.
    max_thresholds = drop_counts.groupBy("product_id").agg(
        F.max("threshold").alias("deepest")
    )
    reach = (
        skew_join(store.live("user_favorites"), max_thresholds, "product_id", "inner")
        .groupBy("user_id")
        .agg(F.max("deepest").alias("deepest"))
        .agg(
            *(
                F.count_if(F.col("deepest") >= threshold).alias(str(threshold))
                for threshold in set(thresholds)
            )
        )
        .unpivot([], None, "threshold", "users_reached")
        .select(
            F.col("threshold").cast("int"),
            exploded_cooldowns.alias("cooldown_hours"),
            "users_reached",
        )
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("firings", "alerts", "users_reached")
    )
    return union_all([per_product, reach]).groupBy(*scenario_columns).agg(*totals)
