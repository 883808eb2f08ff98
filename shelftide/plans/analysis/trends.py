"""Price and stock trends at the market, segment and product level."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions import times
from shelftide.functions.measures import is_price_drop, trend_aggregates
from shelftide.operators.catalog import get_active_products, get_active_variants
from shelftide.operators.timeline import Timeline, count_after
from shelftide.sources.schemas import MEASURE_COLUMNS
from shelftide.sources.store import Store


def daily_price_trend(
    spark: SparkSession,
    source: str,
    as_of: datetime = rules.DEFAULT_AS_OF,
    days: str | int | None = None,
) -> DataFrame:
    """Return the daily mean percentage price change and up/down/unchanged counts for the last ``days`` days."""
    return compute_daily_trend(Store(spark, source), "price", as_of, days)


def daily_stock_trend(
    spark: SparkSession,
    source: str,
    as_of: datetime = rules.DEFAULT_AS_OF,
    days: str | int | None = None,
) -> DataFrame:
    """Return the daily mean stock change in units and up/down/unchanged counts for the last ``days`` days."""
    return compute_daily_trend(Store(spark, source), "stock", as_of, days)


def compute_daily_trend(
    store: Store, measure: str, as_of: datetime, days: str | int | None
) -> DataFrame:
    """Aggregate a history table by date. ``days`` may be raw user input: anything but a positive integer means 30."""
    days_str = str(days).removeprefix("+")
    num_days = (
        int(days_str)
        if days_str.isascii() and days_str.isdigit() and int(days_str) > 0
        else rules.TREND_DAYS
    )
    recent = store.during(
        f"{measure}_histories", *times.last_hours_range(24 * num_days, as_of)
    )
    return recent.groupBy(F.to_date("created_at").alias("change_date")).agg(
        *trend_aggregates(MEASURE_COLUMNS[measure])
    )


def product_price_history(
    spark: SparkSession, source: str, product_ids: Sequence[int] = ()
) -> DataFrame:
    """Return price changes, optionally filtered by ``product_ids``. ``recency`` is 1 for each product's latest."""
    history = Store(spark, source).live("price_histories")
    return _rank_by_recency(
        history, product_ids, "previous_price", "new_price", "change_percent"
    )


def product_stock_history(
    spark: SparkSession, source: str, product_ids: Sequence[int] = ()
) -> DataFrame:
    """Return stock changes, optionally filtered by ``product_ids``. ``recency`` is 1 for each product's latest."""
    history = Store(spark, source).live("stock_histories")
    return _rank_by_recency(
        history, product_ids, "previous_stock", "new_stock", "change_quantity"
    )


def category_brand_price_trends(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate weekly price changes by category and brand, each alone, and overall, as labeled by ``grain``."""
    store = Store(spark, source)
    weekly = (
        store.live("price_histories")
        .where("change_percent IS NOT NULL")
        .groupBy("product_id", times.truncate_to_week("created_at").alias("week_start"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(is_price_drop()).alias("drops"),
            F.sum("change_percent").alias("percents"),
        )
    )
    week = "week_start"
    category = "category_id"
    brand = "brand_external_id"
    grains = {
        "category_brand": [category, brand],
        "category": [category],
        "brand": [brand],
        "all": [],
    }
    # The order of ``grains`` must match the grouping_id() values.
    grain = F.get(F.lit(list(grains)), F.grouping_id().cast("int"))
    return (
        weekly.join(
            get_active_products(store.read("products"), category, brand), "product_id"
        )
        .groupingSets(
            [[week, *columns] for columns in grains.values()], week, category, brand
        )
        .agg(
            grain.alias("grain"),
            F.sum("changes").alias("change_count"),
            F.count("*").alias("product_count"),
            F.sum("drops").alias("drop_count"),
            (F.sum("percents") / F.sum("changes")).alias("avg_change"),
        )
        .select(
            week,
            "grain",
            category,
            brand,
            "change_count",
            "product_count",
            "drop_count",
            "avg_change",
        )
    )


def category_price_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute each category's end-of-day price index for days with a change, with base 100 before the first change.

    The index is a geometric mean over the category's live variants, including unchanged ones. Unlike a mean of
    percentage changes, it returns to its previous level when a promotion ends or a mistyped price is corrected.
    """
    store = Store(spark, source)
    products = get_active_products(store.read("products"), "category_id").where(
        "category_id IS NOT NULL"
    )
    basket = (
        get_active_variants(store.read("variants"), "product_id")
        .join(products, "product_id")
        .drop("product_id")
    )
    daily = (
        store.live("price_histories")
        .where("previous_price > 0 AND new_price > 0")
        .select("variant_id", "created_at", "previous_price", "new_price")
        .distinct()
        .join(basket, "variant_id")
        .groupBy("category_id", F.to_date("created_at").alias("index_date"))
        .agg(
            F.count("*").alias("change_count"),
            F.expr("sum(ln(new_price / previous_price)) AS growth"),
        )
    )
    variant_counts = basket.groupBy("category_id").agg(
        F.count("*").alias("variant_count")
    )
    # After aggregation, each category's window partition has at most one row per day.
    cumulative_log_growth = F.sum("growth").over(
        Window.partitionBy("category_id").orderBy("index_date")
    )
    price_index = (100 * F.exp(cumulative_log_growth / F.col("variant_count"))).alias(
        "price_index"
    )
    return daily.join(variant_counts, "category_id").select(
        "category_id", "index_date", "variant_count", "change_count", price_index
    )


def _rank_by_recency(
    history: DataFrame, product_ids: Sequence[int], *columns: str
) -> DataFrame:
    if product_ids:
        history = history.where(F.col("product_id").isin(*product_ids))
    ranked = (
        Timeline.of(history, ["product_id"], ["created_at", "id"])
        .add(newer=count_after())
        .rows
    )
    recency = (F.col("newer") + 1).alias("recency")
    return ranked.select(
        F.col("id").alias("history_id"),
        "product_id",
        recency,
        "variant_id",
        *columns,
        "created_at",
    )
