"""Find the price drops that trigger an alert and build the outbox records for them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide import rules
from shelftide.functions import json
from shelftide.functions.measures import is_price_drop
from shelftide.functions.text import alert_key
from shelftide.functions.times import interval_hours
from shelftide.operators.catalog import (
    get_followers,
    get_active_products,
    get_active_variants,
    filter_to_active_products,
)
from shelftide.operators.cooldown import apply_cooldown
from shelftide.operators.joins import fan_out, skew_join, union_all
from shelftide.operators.timeline import Timeline, count_before
from shelftide.sources.schemas import ALERTS_TOPIC, PAYLOAD_SCHEMAS
from shelftide.sources.scratch import materialize
from shelftide.sources.store import live
from shelftide.sources.topics import to_outbox_records


def cooldown_interval() -> Column:
    """Return the interval after an alert during which further alerts are suppressed."""
    return interval_hours(rules.COOLDOWN_HOURS)


def get_active_price_drops(
    price_history: DataFrame,
    products: DataFrame,
    variants: DataFrame,
    threshold: float = rules.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return price drops of at least ``threshold`` percent for active products and variants, with timestamp ``at``."""
    drops = live(price_history).where(is_price_drop(threshold))
    drops = drops.select(
        "product_id", F.col("created_at").alias("at"), *_price_drop_columns()
    )
    return filter_to_active_products(
        drops.join(get_active_variants(variants), "variant_id", "left_semi"), products
    )


def extract_product_updates(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Extract deduplicated updates (``product_id``, ``at``, ``id``) of active products from decoded messages."""
    updates = messages.select(
        "external_id",
        F.col("published_at").alias("at"),
        F.col("msg_offset").alias("id"),
    )
    return (
        updates.distinct()
        .join(get_active_products(products, "external_id"), "external_id")
        .drop("external_id")
    )


@dataclass(frozen=True)
class Inspection:
    """Product updates matched to the drops among their latest price changes. Create instances with :meth:`of`.

    A product's changes are numbered in time order, and each update records the count so far as ``seen``.
    A drop is visible to an update if it is among the last ten changes at that point. This allows an
    equi-join with at most ten rows per drop, however many updates and changes the product has.
    """

    #: Updates with a visible drop: product_id, at, update_id, seen, and the maximum discount (``deepest``).
    #: Deduplicated to the first update per product, timestamp and ``seen``, as the cooldown suppresses the rest.
    updates: DataFrame
    #: One row per drop and ``seen`` value at which it is visible, with its ``recency`` (1 is the latest change).
    #: Limited to the range of ``seen`` values between the product's first and last update.
    drops: DataFrame

    @classmethod
    def of(
        cls,
        updates: DataFrame,
        price_history: DataFrame,
        variants: DataFrame,
        threshold: float = rules.DEFAULT_THRESHOLD,
        order_by: Sequence[str] = ("at",),
    ) -> "Inspection":
        """Look up the recent price history as of each update (``product_id``, ``at``, ``id``).

        A change's timestamp is its ``created_at``. It is visible to the updates at or after it in
        ``order_by`` order. Every change counts toward the ten-change lookback, but only drops of active
        variants are returned. If ``order_by`` includes ``is_crawled``, drops with that flag are returned
        too, because their variants were just crawled.
        """
        updates = materialize(
            updates.select(
                "product_id", *order_by, "id", F.lit(True).alias("is_update")
            )
        )
        drop_struct = F.when(
            is_price_drop(threshold), F.struct(*_price_drop_columns())
        ).alias("drop")
        changes = live(price_history).withColumnRenamed("created_at", "at")
        changes = changes.select(
            "product_id", *order_by, "id", F.lit(False).alias("is_update"), drop_struct
        )
        changes = materialize(_filter_visible_changes(changes, updates, order_by))

        timeline = Timeline.of(
            union_all([changes, updates]),
            ["product_id"],
            [*order_by, "is_update", "id"],
        )
        events = timeline.add(seen=count_before(~F.col("is_update"))).rows
        events = materialize(events.where("is_update OR drop IS NOT NULL"))

        # Pre-filter to the few variants with a price drop so the outer join does not shuffle all the others.
        variants = variants.join(
            events.selectExpr("drop.variant_id AS id").distinct(), "id", "left_semi"
        )
        is_crawled = F.col("is_crawled") if "is_crawled" in order_by else F.lit(False)
        drops = (
            events.where("NOT is_update")
            .select("product_id", "seen", "drop.*", is_crawled.alias("is_crawled"))
            .join(
                get_active_variants(variants, F.lit(True).alias("is_live")),
                "variant_id",
                "left",
            )
            .where("is_live OR is_crawled")
            .drop("is_live", "is_crawled")
        )
        drops = _explode_visible_drops(drops, events.where("is_update"))
        max_discounts = drops.groupBy("product_id", "seen").agg(
            F.max("discount_percent").alias("deepest")
        )
        matched_updates = skew_join(
            events.where("is_update"), max_discounts, ["product_id", "seen"], "inner"
        )
        first_updates = matched_updates.groupBy(
            "product_id", "at", "seen", "deepest"
        ).agg(F.min("id").alias("update_id"))
        return cls(materialize(first_updates), drops)

    def at_least(self, threshold: float) -> "Inspection":
        """Return a copy filtered to a higher discount threshold."""
        qualifying_updates = self.updates.where(F.col("deepest") >= threshold)
        return Inspection(
            qualifying_updates, self.drops.where(F.col("discount_percent") >= threshold)
        )

    def fired_drops(self) -> DataFrame:
        """Return the drops visible to updates that pass their product's cooldown, with ``update_id`` and ``at``.

        Followers with the default alert all share one cooldown, so it is applied once per product,
        before the fan-out to users.
        """
        admitted = apply_cooldown(self.updates, ["product_id"], cooldown_interval())
        min_aggs = (F.min(name).alias(name) for name in ("update_id", "seen"))
        first_updates = self.updates.groupBy("product_id", "at").agg(*min_aggs)
        admitted_updates = first_updates.join(
            admitted, ["product_id", "at"], "left_semi"
        )
        return admitted_updates.join(self.drops, ["product_id", "seen"]).drop("seen")


def fan_out_to_followers(drops: DataFrame, favorites: DataFrame) -> DataFrame:
    """Return one row per drop and follower of its product. ``drops`` is read more than once."""
    matched_favorites = skew_join(
        favorites, drops.select("product_id").distinct(), "product_id", "left_semi"
    )
    return fan_out(
        drops,
        materialize(get_followers(matched_favorites).drop("followed_at")),
        ["product_id"],
    )


def build_alert_records(
    alerts: DataFrame,
    published_at_column: str,
    payload_schema: StructType = PAYLOAD_SCHEMAS[ALERTS_TOPIC],
    *extra_columns: str | Column
) -> DataFrame:
    """Serialize alerts as keyed JSON records for the notification service, omitting schema fields they lack."""
    payload = json.encode(
        *(name for name in payload_schema.names if name in alerts.columns)
    )
    return to_outbox_records(
        alerts,
        ALERTS_TOPIC,
        alert_key(),
        payload,
        F.col(published_at_column),
        *extra_columns
    )


def _filter_visible_changes(
    changes: DataFrame, updates: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Keep the changes between each product's first and last update, plus the lookback before the first."""
    sort_key = F.struct(*order_by)
    update_bounds = updates.groupBy("product_id").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    with_bounds = skew_join(changes, materialize(update_bounds), "product_id", "inner")
    # Spark applies this window limit within each task before the shuffle, so a hot product causes no skew.
    recency_window = Window.partitionBy("product_id").orderBy(
        *map(F.desc, (*order_by, "id"))
    )
    lookback = with_bounds.where(sort_key < F.col("first")).withColumn(
        "age", F.row_number().over(recency_window)
    )
    lookback = lookback.where(F.col("age") <= rules.MAX_CHANGES_INSPECTED)
    return union_all(
        [lookback, with_bounds.where(sort_key.between(F.col("first"), F.col("last")))]
    ).select(changes.columns)


def _explode_visible_drops(drops: DataFrame, updates: DataFrame) -> DataFrame:
    """Explode each drop into one row per ``seen`` value at which it is visible, within its product's update range."""
    update_bounds = updates.groupBy("product_id").agg(
        F.min("seen").alias("first"), F.max("seen").alias("last")
    )
    recency_bounds = {
        "first": F.greatest(F.col("first") - F.col("seen"), F.lit(1)),
        "last": F.least(
            F.col("last") - F.col("seen"), F.lit(rules.MAX_CHANGES_INSPECTED)
        ),
    }
    visible_drops = materialize(
        skew_join(drops, update_bounds, "product_id", "inner")
        .withColumns(recency_bounds)
        .where("first <= last")
    )
    exploded = visible_drops.select(
        *drops.columns,
        F.explode(F.expr("sequence(int(first), int(last))")).alias("recency")
    )
    return exploded.withColumn("seen", F.col("seen") + F.col("recency"))


def _price_drop_columns() -> list[Column | str]:
    discount = (-F.col("change_percent")).alias("discount_percent")
    return [
        F.col("id").alias("history_id"),
        "variant_id",
        "previous_price",
        "new_price",
        discount,
    ]
