"""Detect products with sustained trends, sudden price or stock changes, or high popularity."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions import json
from shelftide.functions.measures import is_true
from shelftide.functions.times import interval_hours, timestamp_lit, within_last
from shelftide.operators.joins import union_all
from shelftide.sources.schemas import PRIORITIES_TOPIC
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store
from shelftide.sources.topics import build_outbox_appends, to_outbox_records

FINDINGS_TABLE = "analysis_findings"
# One row per analysis run with the number of products per finding.
SUMMARIES_TABLE = "analysis_summaries"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FindingRule:
    """Threshold rule that matches when ``measure`` is above a positive ``limit`` or below a negative one."""

    measure: str
    limit: float

    def holds(self) -> Column:
        """Return a boolean column indicating whether a product matches this rule."""
        measure = F.col(self.measure)
        return is_true(measure > self.limit if self.limit > 0 else measure < self.limit)

    def strongest(self, products: DataFrame) -> DataFrame:
        """Return the top matching products, ranked by distance from the threshold."""
        sort_order = F.desc(self.measure) if self.limit > 0 else F.asc(self.measure)
        top_products = (
            products.where(self.holds())
            .orderBy(sort_order, "product_id")
            .limit(rules.MAX_PRODUCTS_PER_FINDING)
        )
        return top_products.select(
            "product_id",
            "external_id",
            F.col(self.measure).cast("double").alias("measure"),
        )


MOVEMENT_RULES = {
    "rising_price": FindingRule("avg_price_change", rules.RISING_PRICE_PERCENT),
    "falling_stock": FindingRule("avg_stock_change", rules.FALLING_STOCK_UNITS),
    "sudden_drop": FindingRule("steepest_recent_drop", rules.SUDDEN_DROP_PERCENT),
    "sudden_restock": FindingRule("largest_recent_restock", rules.SUDDEN_RESTOCK_UNITS),
}
TRENDING_RULE = FindingRule("favorite_count", rules.TRENDING_FAVORITES)


def product_trend_flags(
    spark: SparkSession, source: str, as_of: datetime = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Return each product's mean price and stock change, with a flag for each of the four movement rules."""
    return with_movement_flags(_measure_products(Store(spark, source), as_of))


def hourly_analysis_job(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Record the top 100 products per finding and request a higher crawl priority for trending products.

    Returns the findings at ``as_of``. The analysis is skipped if it has already run for that timestamp.
    """
    store = Store.for_job(spark, source, target)
    analyze(store, as_of)
    return read_findings_at(store, as_of)


def with_movement_flags(product_measures: DataFrame) -> DataFrame:
    """Select each product's mean changes and add a flag for each movement rule."""
    flags = (rule.holds().alias(name) for name, rule in MOVEMENT_RULES.items())
    return product_measures.select(
        "product_id", "avg_price_change", "avg_stock_change", *flags
    )


def read_findings_at(store: Store, as_of: datetime) -> DataFrame:
    """Read the findings recorded for ``as_of``."""
    return (
        store.read(FINDINGS_TABLE)
        .where(F.col("as_of") == timestamp_lit(as_of))
        .drop("as_of")
    )


def analyze(
    store: Store,
    as_of: datetime,
    measure_fn: Callable[[Store, datetime], DataFrame] | None = None,
) -> None:
    """Commit the findings at ``as_of``, their summary and the priority records, unless they already exist.

    Product measures come from ``measure_fn`` if given, or else from a scan of the price and stock histories.
    """
    as_of_ts = timestamp_lit(as_of)
    if (
        store.has(SUMMARIES_TABLE)
        and not store.read(SUMMARIES_TABLE).where(F.col("as_of") == as_of_ts).isEmpty()
    ):
        return
    product_measures = materialize((measure_fn or _measure_products)(store, as_of))
    top_by_finding = {
        name: rule.strongest(product_measures) for name, rule in MOVEMENT_RULES.items()
    }
    trending = TRENDING_RULE.strongest(product_measures.where("is_active"))
    top_by_finding["trending"] = trending.withColumn(
        "priority", F.lit(rules.TRENDING_PRIORITY)
    )
    findings = materialize(
        union_all(
            df.select(as_of_ts.alias("as_of"), F.lit(name).alias("finding"), "*")
            for name, df in top_by_finding.items()
        )
    )

    summary = findings.agg(
        as_of_ts.alias("as_of"),
        *(F.count_if(F.col("finding") == name).alias(name) for name in top_by_finding)
    )
    payload = json.encode(F.col("external_id").alias("product_id"), "priority")
    records = to_outbox_records(
        findings.where("priority IS NOT NULL"),
        PRIORITIES_TOPIC,
        F.col("external_id"),
        payload,
        as_of_ts,
    )
    store.commit(
        append={
            FINDINGS_TABLE: findings,
            SUMMARIES_TABLE: summary,
            **build_outbox_appends(store, PRIORITIES_TOPIC, records),
        }
    )
    _log.info("Products per finding: %s", summary.first().asDict())


def _measure_products(store: Store, as_of: datetime) -> DataFrame:
    """Compute the measures used by the finding rules for every stored product."""
    is_recent = within_last("created_at", interval_hours(rules.RECENT_HOURS), as_of)
    price_measures, stock_measures = (
        store.read(table)
        .where(F.col("created_at") <= timestamp_lit(as_of))
        .groupBy("product_id")
        for table in ("price_histories", "stock_histories")
    )
    price_measures = price_measures.agg(
        F.avg("change_percent").alias("avg_price_change"),
        F.min(F.when(is_recent, F.col("change_percent"))).alias("steepest_recent_drop"),
    )
    stock_measures = stock_measures.agg(
        F.avg("change_quantity").alias("avg_stock_change"),
        F.max(F.when(is_recent, F.col("change_quantity"))).alias(
            "largest_recent_restock"
        ),
    )
    products = store.read("products").selectExpr(
        "id AS product_id", "external_id", "is_active", "favorite_count"
    )
    return products.join(price_measures, "product_id", "left").join(
        stock_measures, "product_id", "left"
    )
