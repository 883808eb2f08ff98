"""Price history analysis for individual variants and favorites."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.measures import percent_change
from shelftide.functions.times import last_days_range
from shelftide.operators.catalog import get_active_products, get_active_variants
from shelftide.operators.joins import filter_by_ids, skew_join, union_all
from shelftide.operators.ranges import min_value_as_of
from shelftide.operators.timeline import (
    Timeline,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live


def variant_price_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return each variant's prices as contiguous validity intervals (SCD Type 2) for point-in-time lookups.

    ``valid_to`` is exclusive, and null for the current price.
    """
    history = (
        Store(spark, source).live("price_histories").where("new_price IS NOT NULL")
    )
    return (
        Timeline.of(history, ["variant_id"], ["created_at", "id"])
        .add(next_at=first_after("created_at"))
        .where("NOT next_at <=> created_at")
        .add(price_before=last_before("new_price"))
        .where("NOT price_before <=> new_price")
        .add(valid_to=first_after("created_at"))
        .rows.selectExpr(
            "variant_id", "created_at AS valid_from", "valid_to", "new_price AS price"
        )
    )


def favorite_price_since_added(spark: SparkSession, source: str) -> DataFrame:
    """For each favorite, compare the product's lowest price when it was added with its current lowest price."""
    store = Store(spark, source)
    variants = get_active_variants(
        store.read("variants"),
        "product_id",
        "price",
        F.col("created_at").alias("listed_at"),
    )
    history = store.live("price_histories").drop("product_id")
    favorites = store.live("user_favorites").withColumnRenamed("id", "favorite_id")

    # A variant's initial price is the previous_price of its first change, or its stored price if it never changed.
    first_changes = history.groupBy("variant_id").agg(
        F.min(F.struct("created_at", "id", "previous_price")).alias("first")
    )
    initial_prices = variants.join(first_changes, "variant_id", "left").selectExpr(
        "product_id",
        "variant_id",
        "listed_at AS at",
        "IF(first IS NULL, price, first.previous_price) AS price",
    )
    price_changes = history.join(variants, "variant_id").selectExpr(
        "product_id",
        "variant_id",
        "greatest(listed_at, created_at) AS at",
        "new_price AS price",
        "created_at",
        "id",
    )
    price_events = (
        union_all([initial_prices, price_changes])
        .withColumn("value", _null_if_zero("price"))
        .drop("price")
    )
    probes = favorites.selectExpr(
        "product_id", "created_at AS at", "favorite_id AS probe_id"
    )
    prices_when_added = min_value_as_of(
        price_events, probes, "product_id", "variant_id", ["created_at", "id"]
    )

    current_prices = variants.groupBy("product_id").agg(
        F.min(_null_if_zero("price")).alias("price_now")
    )
    products = get_active_products(store.read("products")).join(
        current_prices, "product_id", "left"
    )
    return (
        skew_join(favorites, products, "product_id", "inner")
        .join(
            prices_when_added.toDF("favorite_id", "price_then"), "favorite_id", "left"
        )
        .select("favorite_id", "user_id", "product_id", "price_then", "price_now")
        .withColumn(
            "change_percent", percent_change(F.col("price_then"), F.col("price_now"))
        )
    )


def discount_claim_audit(
    spark: SparkSession,
    source: str,
    last_day: date = rules.DEFAULT_LAST_DAY,
    days: int = 30,
) -> DataFrame:
    """Validate each advertised discount against the recent price history.

    A discount is inflated if its ``original_price`` was never reached during the lookback window.
    """
    store = Store(spark, source)
    observed_prices = [_null_if_zero("previous_price"), _null_if_zero("new_price")]
    price_ranges = (
        live(store.during("price_histories", *last_days_range(days, last_day)))
        .groupBy("variant_id")
        .agg(
            F.min(F.least(*observed_prices)).alias("lowest_price"),
            F.max(F.greatest(*observed_prices)).alias("highest_price"),
        )
    )
    variants = get_active_variants(store.read("variants"), "price", "original_price")
    discounted_variants = variants.where("original_price > price AND price > 0")
    return (
        discounted_variants.join(price_ranges, "variant_id", "left")
        .withColumn("lowest_price", F.least("lowest_price", "price"))
        .withColumn("highest_price", F.greatest("highest_price", "price"))
        .selectExpr(
            "variant_id",
            "lowest_price",
            "highest_price",
            "(original_price - price) / original_price * 100 AS claimed_percent",
            "original_price > highest_price AS is_inflated",
            "price = lowest_price AS is_lowest",
        )
    )


def price_glitches(
    spark: SparkSession,
    source: str,
    factor: float = 5.0,
    min_changes: int = 5,
    variant_ids: Sequence[int] = (),
) -> DataFrame:
    """Find price outliers more than ``factor`` times above or below the variant's median, e.g. a missing decimal point.

    The median is exact. It is derived from cumulative counts, since an aggregate would have to hold all
    prices of a variant in memory. If ``variant_ids`` is given, only those variants are read.
    """
    history = (
        Store(spark, source).live("price_histories").where("new_price IS NOT NULL")
    )
    history = filter_by_ids(history, "variant_id", variant_ids)
    price_counts = materialize(
        history.groupBy("variant_id", "new_price").agg(F.count("*").alias("same"))
    )
    by_price = Timeline.of(price_counts, ["variant_id"], ["new_price"])
    ranked = by_price.add(lower=sum_before("same"), higher=sum_after("same")).rows
    total = F.col("lower") + F.col("same") + F.col("higher")
    median_rows = ranked.where(
        (total >= min_changes) & (2 * F.greatest("lower", "higher") <= total)
    )
    medians = median_rows.groupBy("variant_id").agg(
        F.avg("new_price").alias("median_price")
    )

    price = F.col("new_price")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    outliers = skew_join(history, medians, "variant_id", "inner").where(
        direction.isNotNull()
    )
    return outliers.select(
        F.col("id").alias("history_id"),
        "variant_id",
        price,
        median,
        direction.alias("direction"),
    )


def _null_if_zero(column: str) -> Column:
    """Return the price if positive, otherwise null. Zero is a sentinel value for "not for sale"."""
    return F.when(F.col(column) > 0, F.col(column))
