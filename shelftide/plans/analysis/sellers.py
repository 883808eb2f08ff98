"""Seller comparison metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.operators.catalog import get_active_products
from shelftide.sources.store import Store

SELLER_KEY = "seller_external_id"


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each seller's catalog size, rating (weighted by rating count), availability, followers and pricing."""
    store = Store(spark, source)
    products = get_active_products(
        store.read("products"), SELLER_KEY, "rating", "rating_count"
    ).where(F.col(SELLER_KEY).isNotNull())
    is_sold_out = F.col("stock_count") <= 0
    variant_stats = store.live("variants").groupBy("product_id")
    variant_stats = variant_stats.agg(
        F.count("*").alias("variant_count"),
        F.count_if(is_sold_out).alias("sold_out_count"),
    )
    is_sudden_drop = F.col("change_percent") < rules.SUDDEN_DROP_PERCENT
    price_change_stats = store.live("price_histories").groupBy("product_id")
    price_change_stats = price_change_stats.agg(
        F.count("*").alias("price_changes"),
        F.count_if(is_sudden_drop).alias("sudden_drops"),
    )

    weight = F.when(
        F.col("rating").isNotNull() & (F.col("rating_count") > 0), F.col("rating_count")
    )
    count_columns = [
        "variant_count",
        "sold_out_count",
        "followers",
        "price_changes",
        "sudden_drops",
    ]
    totals = (
        products.join(variant_stats, "product_id", "left")
        .join(price_change_stats, "product_id", "left")
        .groupBy(SELLER_KEY)
        .agg(
            F.count("*").alias("product_count"),
            (F.sum(F.col("rating") * weight) / F.sum(weight)).alias("weighted_rating"),
            *(F.sum(name).alias(name) for name in count_columns if name != "followers"),
        )
    )
    favorites_by_seller = (
        store.live("user_favorites").join(products, "product_id").groupBy(SELLER_KEY)
    )
    scorecard = totals.join(
        favorites_by_seller.agg(F.count_distinct("user_id").alias("followers")),
        SELLER_KEY,
        "left",
    )
    return scorecard.select(
        SELLER_KEY, "product_count", "weighted_rating", *count_columns
    ).fillna(0, count_columns)
