"""Approximate metrics from mergeable sketches, trading some accuracy for much smaller shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators.catalog import get_active_products
from shelftide.operators.joins import union_all
from shelftide.sources.store import Store

DAILY_SKETCHES_TABLE = "daily_repricing_sketches"

# HyperLogLog sketches use 2**14 registers: a standard error of about 0.8% in at most 16 KB.
_SKETCH_BITS = 14
# Quantile rank error is at most 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_category_audience(spark: SparkSession, source: str) -> DataFrame:
    """Return the favorite count and approximate distinct user count, per category and overall."""
    store = Store(spark, source)
    favorites = store.live("user_favorites").join(
        get_active_products(store.read("products"), "category_id"), "product_id"
    )
    per_category = favorites.groupBy(
        F.lit("category").alias("grain"), "category_id"
    ).agg(
        F.count("*").alias("favorites"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
    )
    overall = per_category.agg(
        F.lit("all").alias("grain"),
        F.sum("favorites").alias("favorites"),
        F.hll_union_agg("users").alias("users"),
    )
    estimates = union_all([per_category, overall]).withColumn(
        "approx_users", F.hll_sketch_estimate("users")
    )
    return estimates.drop("users").fillna(0, ["favorites", "approx_users"])


def approx_price_change_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate price change quantiles per category, for tuning alert and anomaly thresholds."""
    store = Store(spark, source)
    quantiles = F.percentile_approx(
        "change_percent", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        store.live("price_histories")
        .where("change_percent IS NOT NULL")
        .join(get_active_products(store.read("products"), "category_id"), "product_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("change_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_busiest_products(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Return the products that account for more than ``share`` of all price and stock changes.

    A frequent-items sketch yields at most 1 / share candidates, with no false negatives. A second pass
    counts only those candidates, so shuffle size is independent of the number of products.
    """
    store = Store(spark, source)
    changes = union_all(
        store.live(table).select("product_id")
        for table in ("price_histories", "stock_histories")
    )
    sketch = changes.stat.freqItems(["product_id"], share)
    candidates = sketch.select(F.explode("product_id_freqItems").alias("candidate"))
    counts = (
        changes.join(
            F.broadcast(candidates), F.col("product_id") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .agg(F.count("*").alias("approx_changes"))
    )
    # The counts have one row per candidate and one for all other products.
    counts_with_total = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("approx_changes").alias("all_changes"),
    )
    product_counts = counts_with_total.select(
        F.inline("counts"), "all_changes"
    ).withColumnRenamed("candidate", "product_id")
    return product_counts.where(
        F.col("product_id").isNotNull()
        & (F.col("approx_changes") > share * F.col("all_changes"))
    )


def approx_rolling_repriced_variants(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    spans: Sequence[int] = (7, 30),
) -> DataFrame:
    """Write daily sketches of repriced variants and estimate distinct counts over rolling windows of ``spans`` days."""
    store = Store.for_job(spark, source, target)
    by_day = store.live("price_histories").groupBy(
        F.to_date("created_at").alias("change_date")
    )
    variant_sketch = F.hll_sketch_agg("variant_id", _SKETCH_BITS).alias("variants")
    sketches = by_day.agg(F.count("*").alias("change_count"), variant_sketch)
    store.commit(replace={DAILY_SKETCHES_TABLE: sketches})
    return compute_rolling_estimates(store.read(DAILY_SKETCHES_TABLE), spans)


def compute_rolling_estimates(sketches: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Merge daily sketches to estimate, for each day, the distinct repriced variants in each trailing window."""
    exploded_sketches = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < span, F.col("variants")))
        ).alias(f"approx_variants_{span}d")
        for span in spans
    )
    daily_count = F.max(F.when(F.col("age") == 0, F.col("change_count"))).alias(
        "change_count"
    )
    by_day = exploded_sketches.groupBy(
        F.date_add("change_date", "age").alias("change_date")
    )
    return by_day.agg(daily_count, *estimates).where("change_count IS NOT NULL")
