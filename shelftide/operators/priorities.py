"""Crawl priorities and scheduling, which determine how soon each product is fetched again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.operators.catalog import get_followed_products, get_active_products
from shelftide.sources.store import overlaid


def priority_tier() -> Column:
    """Map ``priority`` to its crawl tier."""
    return F.when(F.col("priority") >= rules.HIGH_TIER_PRIORITY, "high").otherwise(
        "regular"
    )


def tier_interval_minutes(is_high: Column) -> Column:
    """Return a tier's crawl interval in minutes."""
    return F.when(is_high, rules.TIER_INTERVAL_MINUTES["high"]).otherwise(
        rules.TIER_INTERVAL_MINUTES["regular"]
    )


def derive_default_priorities(
    products: DataFrame, favorites: DataFrame, listed_ids: DataFrame | None = None
) -> DataFrame:
    """Derive default priorities for active products: highest if followed, low if only listed.

    ``listed_ids`` holds the ``external_id`` values found in category listings.
    """
    active_products = get_active_products(products, "external_id").join(
        get_followed_products(favorites), "product_id", "left"
    )
    has_priority = is_followed = F.col("is_followed").isNotNull()
    if listed_ids is not None:
        listed_ids = listed_ids.select(
            "external_id", F.lit(True).alias("is_listed")
        ).distinct()
        active_products = active_products.join(listed_ids, "external_id", "left")
        has_priority = is_followed | F.col("is_listed")
    return active_products.where(has_priority).select(
        "external_id",
        F.when(is_followed, rules.FAVORITE_PRIORITY)
        .otherwise(rules.LISTED_PRIORITY)
        .alias("priority"),
        F.when(is_followed, "favorite").otherwise("listing").alias("origin"),
    )


def priorities_from_messages(messages: DataFrame) -> DataFrame:
    """Extract priority settings from decoded messages. The producer is trusted, so product and range are not validated."""
    return messages.where("product_id != ''").select(
        F.col("product_id").alias("external_id"),
        "priority",
        F.lit("message").alias("origin"),
        F.col("published_at").alias("set_at"),
        F.col("msg_offset").alias("serial"),
    )


def validate_priority_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each set_priority request: bad_priority, product_not_found or accepted."""
    joined = requests.fillna({"priority": 0}).join(
        get_active_products(products, "external_id"), "external_id", "left"
    )
    outcome = (
        F.when(
            ~F.col("priority").between(rules.LOWEST_PRIORITY, rules.HIGHEST_PRIORITY),
            "bad_priority",
        )
        .when(F.col("product_id").isNull(), "product_not_found")
        .otherwise("accepted")
    )
    return joined.withColumn("outcome", outcome).drop("product_id")


def priorities_from_requests(validated_requests: DataFrame) -> DataFrame:
    """Extract priority settings from accepted requests."""
    return validated_requests.where("outcome = 'accepted'").select(
        "external_id",
        "priority",
        F.lit("request").alias("origin"),
        F.col("received_at").alias("set_at"),
        F.col("request_id").alias("serial"),
    )


def to_setting_struct(settings: DataFrame) -> DataFrame:
    """Pack each priority setting into a ``setting`` struct that sorts by precedence.

    The maximum is the latest setting. A manual request overrides a message with the same timestamp.
    """
    precedence = F.struct(
        "set_at",
        (F.col("origin") == "request").alias("is_manual"),
        "serial",
        "priority",
        "origin",
    )
    return settings.select("external_id", precedence.alias("setting"))


def resolve_priorities(default_priorities: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each product's effective priority: its latest ``setting``, falling back to its default."""
    overrides = settings.where("setting IS NOT NULL").select(
        "external_id", "setting.priority", "setting.origin"
    )
    return overlaid(default_priorities, overrides, ["external_id"])


def select_next_batch(
    priorities: DataFrame, last_attempts: DataFrame, tier_name: str
) -> DataFrame:
    """Select the priority rows to crawl next in the given tier, with their ``tier`` and ``interval_minutes``.

    The high tier is crawled in full. The regular tier gets one batch per run: the products with the
    oldest last fetch attempt (``tried_at``), successful or not, so that no product is starved.
    """
    tier_products = _with_tier(priorities).where(F.col("tier") == tier_name)
    if tier_name == "high":
        return tier_products
    oldest_first = tier_products.join(last_attempts, "external_id", "left").orderBy(
        F.asc_nulls_first("tried_at"), "external_id"
    )
    return oldest_first.limit(rules.REGULAR_BATCH_SIZE).select(tier_products.columns)


def build_schedule(priorities: DataFrame, regular_batch: DataFrame) -> DataFrame:
    """Add ``tier``, ``interval_minutes`` and ``in_next_batch`` (see :func:`select_next_batch`) to each product."""
    due_products = F.broadcast(
        regular_batch.select("external_id", F.lit(True).alias("is_due"))
    )
    flagged = _with_tier(priorities).join(due_products, "external_id", "left")
    return flagged.withColumn(
        "in_next_batch", F.expr("tier = 'high' OR is_due IS TRUE")
    ).drop("is_due")


def _with_tier(priorities: DataFrame) -> DataFrame:
    return priorities.withColumn("tier", priority_tier()).withColumn(
        "interval_minutes", tier_interval_minutes(F.col("tier") == "high")
    )
