"""Shared helpers for incremental alert jobs: per-batch product lookups and cooldown state persisted across runs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.measures import is_true
from shelftide.operators.drop_alerts import Inspection, cooldown_interval
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.personal_alerts import evaluate_personal_alerts
from shelftide.plans.crawl.ingest import PRICE_SOURCES_TABLE
from shelftide.sources.arrivals import watermark_table, on_time
from shelftide.sources.exports import has_generated_id
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live


@dataclass(frozen=True)
class Cooldowns(KeyedTable):
    """State table of each key's last firing time (``fired_at``), retained while it can still suppress an alert.

    The ``step`` tracks a watermark per product and records updates behind it as late. A cooldown that
    ended before its product's watermark can therefore be evicted without affecting any result.
    """

    step: str

    def on_time(self, store: Store, updates: DataFrame) -> DataFrame:
        """Return the updates that are not behind their product's watermark, staging the watermarks and late updates."""
        return on_time(store, self.step, updates, ["product_id"])

    def expire(self, store: Store, updates: DataFrame) -> None:
        """Stage the eviction of expired cooldowns, once per event-time day."""

        def drop_expired(cooldowns: DataFrame) -> DataFrame:
            with_watermarks = skew_join(
                cooldowns,
                watermark_table(self.step, ["product_id"]).read(store),
                "product_id",
            )
            return with_watermarks.where(
                ~is_true(
                    F.col("handled_until") > F.col("fired_at") + cooldown_interval()
                )
            )

        if not store.has(self.name):
            return
        event_date = updates.agg(F.to_date(F.max("at")).cast("string")).first()[0]
        marker_key = f"{self.name} expired on"
        if event_date and event_date != store.mark(marker_key):
            store.compact(self.name, drop_expired)
            store.set_mark(marker_key, event_date)


def lookup_batch_products(store: Store, keys: DataFrame) -> DataFrame:
    """Look up and materialize a batch's products, so that downstream joins do not shuffle the full catalog."""
    products = store.read("products", among=keys.distinct())
    return materialize(
        products.select("id", "external_id", "name", "url", "deleted_at")
    )


def read_candidate_favorites(store: Store, df: DataFrame) -> DataFrame:
    """Read a superset of the favorites for the products referenced in ``df``."""
    return store.candidates("user_favorites", df.select("product_id"))


def fire_default_alerts(
    store: Store,
    cooldowns: Cooldowns,
    updates: DataFrame,
    order_by: Sequence[str] = ("at",),
) -> DataFrame:
    """Return the price drops that trigger alerts and stage their cooldowns. ``updates`` must exclude late records."""
    eligible_updates = with_last_firing(store, cooldowns, updates).where("is_rested")
    fired = materialize(
        _inspect_price_history(
            store, eligible_updates, rules.DEFAULT_THRESHOLD, order_by
        ).fired_drops()
    )
    cooldowns.expire(store, updates)
    stage_last_firings(store, cooldowns, fired)
    return fired


def fire_personal_alerts(
    store: Store,
    cooldowns: Cooldowns,
    updates: DataFrame,
    lifetimes: DataFrame,
    order_by: Sequence[str] = ("at",),
    details: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`fire_default_alerts`, but evaluate each user's own alerts, with cooldowns per user and product."""
    inspection = _inspect_price_history(store, updates, 0.0, order_by)
    active_cooldowns = None
    if store.has(cooldowns.name):
        first_update_at = inspection.updates.agg(F.min("at")).scalar()
        active_cooldowns = store.read(
            cooldowns.name, among=inspection.updates.select("product_id").distinct()
        )
        active_cooldowns = active_cooldowns.where(
            F.col("fired_at") + cooldown_interval() >= first_update_at
        )
    fired = materialize(
        evaluate_personal_alerts(lifetimes, inspection, active_cooldowns, details)
    )
    cooldowns.expire(store, updates)
    stage_last_firings(store, cooldowns, fired)
    return fired


def with_last_firing(store: Store, cooldowns: KeyedTable, df: DataFrame) -> DataFrame:
    """Add ``fired_at`` (the product's last firing in a previous run) and ``is_rested`` (not in cooldown at ``at``)."""
    if store.has(cooldowns.name):
        df = skew_join(df, cooldowns.read(store, among=df), "product_id")
    else:
        df = df.withColumn("fired_at", F.lit(None).cast("timestamp_ntz"))
    return df.withColumn(
        "is_rested",
        F.col("fired_at").isNull()
        | (F.col("at") > F.col("fired_at") + cooldown_interval()),
    )


def stage_last_firings(store: Store, cooldowns: KeyedTable, fired: DataFrame) -> None:
    """Stage an upsert of each key's latest firing time for subsequent runs."""
    cooldowns.update(
        store, fired.groupBy(*cooldowns.key).agg(F.max("at").alias("fired_at"))
    )


def _inspect_price_history(
    store: Store, updates: DataFrame, threshold: float, order_by: Sequence[str]
) -> Inspection:
    """Inspect the full non-deleted price history of the updated products, flagging rows from this store's crawls."""
    product_ids = updates.select("product_id")
    stored_history = live(store.candidates("price_histories", product_ids))
    if "is_crawled" in order_by and store.has(PRICE_SOURCES_TABLE):
        sources = store.read(PRICE_SOURCES_TABLE, among=product_ids.distinct()).drop(
            "product_id"
        )
        # Crawled rows have store-generated ids, so join only those to avoid shuffling the imported history by id.
        generated = stored_history.where(has_generated_id())
        imported = stored_history.where(~is_true(has_generated_id()))
        history = union_all([generated.join(sources, "id", "left"), imported])
    else:
        history = stored_history.withColumn("fetch_id", F.lit(None).cast("bigint"))
    variants = store.candidates(
        "variants", stored_history.selectExpr("variant_id AS id")
    )
    return Inspection.of(
        updates,
        history.withColumn("is_crawled", F.isnotnull("fetch_id")),
        variants,
        threshold,
        order_by,
    )
