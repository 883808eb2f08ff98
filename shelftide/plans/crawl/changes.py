"""Change detection between consecutive crawls of a product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators import changes, normalize
from shelftide.operators.catalog import (
    get_active_products,
    get_active_variants,
    exclude_deleted_products,
)
from shelftide.operators.timeline import Timeline, last_before
from shelftide.plans.crawl.documents import read_documents
from shelftide.sources.responses import CRAWL_ORDER
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

# The document fields whose changes are logged.
TRACKED_FIELDS = (
    "name",
    "categoryId",
    "brandId",
    "sellerId",
    "isInStock",
    "installmentCount",
)

_CHANGE_KEY = ("fetch_id", "variant_external_id", "product_external_id")


def price_change_detection(spark: SparkSession, source: str) -> DataFrame:
    """Detect price changes in the crawl log, using the stored prices as the baseline."""
    return changes.price_changes(_load_detected_changes(spark, source)).select(
        *_CHANGE_KEY, "previous_price", "new_price", "change_percent", "changed_at"
    )


def stock_change_detection(spark: SparkSession, source: str) -> DataFrame:
    """Detect stock changes in the crawl log, using the stored stock levels as the baseline."""
    return changes.get_stock_changes(_load_detected_changes(spark, source)).select(
        *_CHANGE_KEY, "previous_stock", "new_stock", "change_quantity", "changed_at"
    )


def product_field_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return changes to ``TRACKED_FIELDS`` between a product's documents. Upserts do not retain this history."""
    values = F.array(*(F.col(field).cast("string") for field in TRACKED_FIELDS)).alias(
        "values"
    )
    versions = read_documents(spark, source).select(
        F.col("id").alias("external_id"), *CRAWL_ORDER, values
    )
    timeline = Timeline.of(
        materialize(versions.distinct()), ["external_id"], CRAWL_ORDER
    )
    changed_versions = timeline.add(before=last_before("values")).rows.where(
        "before != values"
    )
    return (
        changed_versions.select("*", F.posexplode("values").alias("index", "new_value"))
        .select(
            "fetch_id",
            F.get(F.lit(list(TRACKED_FIELDS)), "index").alias("field_name"),
            "external_id",
            F.get("before", "index").alias("old_value"),
            "new_value",
            F.col("fetched_at").alias("changed_at"),
        )
        .where("old_value != new_value")
    )


def vanished_variants(spark: SparkSession, source: str) -> DataFrame:
    """Return the live variants missing from their product's latest document, with their last-seen timestamps.

    Upserts leave these variants unchanged, so their price and stock go stale unless they are retired separately.
    """
    store = Store(spark, source)
    crawl_order = F.struct(*CRAWL_ORDER).alias("turn")
    # Each document yields one observation per variant, plus one with a null variant id for the product itself.
    observed_id = F.explode(F.array_append("variants.id", F.lit(None))).alias(
        "variant_external_id"
    )
    observations = read_documents(spark, source).select(
        F.col("id").alias("product_external_id"), observed_id, crawl_order
    )
    last_seen = materialize(
        observations.groupBy(*changes.VARIANT_KEY_COLUMNS).agg(
            F.max("turn").alias("seen")
        )
    )

    latest_crawls = last_seen.where("variant_external_id IS NULL").selectExpr(
        "product_external_id", "seen AS crawled"
    )
    products = get_active_products(
        store.read("products"), F.col("external_id").alias("product_external_id")
    )
    external_id = F.col("external_id").alias("variant_external_id")
    variants = get_active_variants(
        store.read("variants"), "product_id", external_id, "price", "stock_count"
    )
    return (
        variants.join(products.join(latest_crawls, "product_external_id"), "product_id")
        .join(last_seen, list(changes.VARIANT_KEY_COLUMNS), "left")
        .where("seen IS DISTINCT FROM crawled")
        .selectExpr(
            *variants.columns,
            "seen.fetched_at AS last_seen_at",
            "crawled.fetched_at AS last_crawled_at"
        )
    )


def _load_detected_changes(spark: SparkSession, source: str) -> DataFrame:
    store = Store(spark, source)
    products = store.read("products")
    observations = normalize.extract_variant_observations(read_documents(spark, source))
    detected_changes = changes.detect_changes(
        observations, changes.get_stored_states(products, store.read("variants"))
    )
    return exclude_deleted_products(detected_changes, products, "product_external_id")
