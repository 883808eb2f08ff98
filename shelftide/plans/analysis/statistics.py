"""Summary statistics for the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.times import (
    interval_hours,
    last_hours_range,
    timestamp_lit,
    within_last,
)
from shelftide.operators.paging import rank_top_n
from shelftide.sources.store import Store


def product_stats(
    spark: SparkSession, source: str, as_of: datetime = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Count the products that existed at ``as_of``: total, active, and created or updated in the preceding day."""
    lookback = interval_hours(rules.RECENT_HOURS)
    was_updated = F.col("updated_at") != F.col("created_at")
    return (
        Store(spark, source)
        .live("products")
        .where(F.col("created_at") <= timestamp_lit(as_of))
        .agg(
            F.count("*").alias("total_products"),
            F.count_if("is_active").alias("active_products"),
            F.count_if(within_last("created_at", lookback, as_of)).alias(
                "new_products"
            ),
            F.count_if(within_last("updated_at", lookback, as_of) & was_updated).alias(
                "updated_products"
            ),
        )
    )


def price_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the all-time mean percentage price change and the counts of increases and decreases."""
    return (
        Store(spark, source)
        .live("price_histories")
        .agg(
            F.coalesce(F.avg("change_percent"), F.lit(0.0)).alias("avg_change"),
            F.count_if(F.col("change_percent") > 0).alias("increases"),
            F.count_if(F.col("change_percent") < 0).alias("decreases"),
        )
    )


def favorite_stats(spark: SparkSession, source: str) -> DataFrame:
    """Count favorites and the distinct users with at least one favorite."""
    return (
        Store(spark, source)
        .live("user_favorites")
        .agg(
            F.count("*").alias("total_favorites"),
            F.count_distinct("user_id").alias("users_with_favorites"),
        )
    )


def biggest_price_drops(
    spark: SparkSession,
    source: str,
    as_of: datetime = rules.DEFAULT_AS_OF,
    size: int = rules.LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the largest percentage price drops in the day before ``as_of``, breaking ties by earliest record."""
    store = Store(spark, source)
    drops = store.during(
        "price_histories", *last_hours_range(rules.RECENT_HOURS, as_of)
    ).where("change_percent < 0")
    names = store.read("products").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name")
    )
    enriched = drops.join(names, "product_id").select(
        F.col("id").alias("history_id"),
        "product_id",
        "product_name",
        "variant_id",
        "previous_price",
        "new_price",
        "change_percent",
    )
    return rank_top_n(
        enriched, size, lowest=[F.col("change_percent"), F.col("history_id")]
    )


def most_favorited_products(
    spark: SparkSession, source: str, size: int = rules.LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the top products by favorite count, including soft-deleted favorites."""
    store = Store(spark, source)
    counts = (
        store.read("user_favorites")
        .groupBy("product_id")
        .agg(F.count("*").alias("favorites"))
    )
    enriched = (
        store.read("products")
        .select(F.col("id").alias("product_id"), "name")
        .join(counts, "product_id")
    )
    return rank_top_n(enriched, size, lowest=[-F.col("favorites"), F.col("product_id")])
