"""Change detection: compare each crawled snapshot of a variant with its previous state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.functions.measures import percent_change
from shelftide.operators.joins import skew_join
from shelftide.operators.timeline import Timeline, last_before
from shelftide.sources.responses import CRAWL_ORDER
from shelftide.sources.scratch import materialize

VARIANT_KEY_COLUMNS = ("product_external_id", "variant_external_id")


def get_stored_states(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Return each variant's stored ``price`` and ``stock``, with nulls as 0, and an ``is_deleted`` flag."""
    product_keys = products.select(
        F.col("id").alias("product_id"),
        F.col("external_id").alias("product_external_id"),
    )
    return variants.join(product_keys, "product_id").select(
        "product_external_id",
        F.col("external_id").alias("variant_external_id"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("stock_count", F.lit(0)).alias("stock"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
    )


def detect_changes(snapshots: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Return the snapshots whose price or stock changed, with ``previous_price`` and ``previous_stock``.

    A variant's first snapshot is compared with its stored state. If there is none, the variant is
    new and no change is reported. Deleted variants are ignored.
    """
    # Duplicates match the preceding snapshot, so they are dropped without an extra shuffle.
    # The partition id is a tiebreaker that allows a large group of duplicates to be split.
    snapshots = materialize(snapshots.withColumn("_task", F.spark_partition_id()))
    timeline = Timeline.of(
        snapshots,
        VARIANT_KEY_COLUMNS,
        [*CRAWL_ORDER, "new_price", "new_stock", "_task"],
    )
    lagged = timeline.add(
        previous_price=last_before("new_price"), previous_stock=last_before("new_stock")
    ).rows
    # Most snapshots match the previous one, so filter them out before joining to the stored state.
    candidates = lagged.where(
        "NOT (previous_price <=> new_price AND previous_stock <=> new_stock)"
    )
    return (
        skew_join(
            candidates,
            stored_states.select(*VARIANT_KEY_COLUMNS, "price", "stock", "is_deleted"),
            VARIANT_KEY_COLUMNS,
        )
        .withColumn("previous_price", F.coalesce("previous_price", "price"))
        .withColumn("previous_stock", F.coalesce("previous_stock", "stock"))
        .where(
            "is_deleted IS NOT TRUE AND (previous_price != new_price OR previous_stock != new_stock)"
        )
        .withColumnRenamed("fetched_at", "changed_at")
        .drop("price", "stock", "is_deleted", "_task")
    )


def price_changes(changes: DataFrame) -> DataFrame:
    """Filter detected changes to price changes and add ``change_percent``."""
    price_changes = changes.where("previous_price != new_price")
    return price_changes.withColumn(
        "change_percent", percent_change(F.col("previous_price"), F.col("new_price"))
    )


def get_stock_changes(changes: DataFrame) -> DataFrame:
    """Filter detected changes to stock changes and add ``change_quantity``."""
    stock_changes = changes.where("previous_stock != new_stock")
    return stock_changes.withColumn(
        "change_quantity", F.col("new_stock").cast("bigint") - F.col("previous_stock")
    )
