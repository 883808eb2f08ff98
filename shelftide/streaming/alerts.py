"""Streaming jobs that generate alerts from price drops."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.measures import is_price_drop, is_true
from shelftide.functions.text import alert_key
from shelftide.operators.alert_book import ALERT_KEY_COLUMNS
from shelftide.operators.catalog import get_active_products, get_product_display_fields
from shelftide.operators.cooldown import apply_cooldown
from shelftide.operators.drop_alerts import (
    build_alert_records,
    extract_product_updates,
    cooldown_interval,
    get_active_price_drops,
    fan_out_to_followers,
)
from shelftide.operators.joins import skew_join, union_all
from shelftide.plans.alerts.firing import (
    Cooldowns,
    read_candidate_favorites,
    fire_default_alerts,
    fire_personal_alerts,
    lookup_batch_products,
    stage_last_firings,
    with_last_firing,
)
from shelftide.plans.alerts.subscriptions import (
    get_alert_lifetimes,
    get_new_requests,
    stage_requests,
)
from shelftide.sources.arrivals import stage_late_rows
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.schemas import ALERTS_TOPIC, UPDATES_TOPIC
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store
from shelftide.sources.topics import get_new_rejected_messages, build_outbox_appends
from shelftide.streaming.runner import Feed, Stream, run_queries
from shelftide.streaming.state import evaluate_cooldowns

UPDATE_ALERTS = "update_alerts"
UPDATE_COOLDOWNS = Cooldowns(
    "update_alert_cooldowns", ["product_id"], f"{UPDATE_ALERTS}_updates"
)
REJECTED_UPDATES = "refused_update_messages"

CUSTOM_ALERTS = "custom_alerts"
CUSTOM_COOLDOWNS = Cooldowns(
    "custom_alert_cooldowns", ALERT_KEY_COLUMNS, f"{CUSTOM_ALERTS}_updates"
)

LIVE_DROPS = "live_drops"
DROP_ALERTS = "drop_alerts"
# Cooldowns for the few products with too many price drops to handle in streaming state.
HIGH_VOLUME_COOLDOWNS = KeyedTable("crowded_drop_cooldowns", ["product_id"])

_DROP_SCHEMA = (
    "product_id long, at timestamp_ntz, history_id long, variant_id long, "
    "previous_price double, new_price double, discount_percent double"
)


def price_drop_alert_job(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """On each product update, alert the product's followers to the drops among its ten latest price changes.

    The product then enters a 24-hour cooldown. A drop that is still among the latest ten afterwards
    triggers another alert. An update that arrives after a newer one for the same product is recorded as late.
    Returns all alerts so far; they are also appended to the alerts topic's outbox.
    """
    stream = Stream(
        Store.for_job(spark, source, target),
        UPDATE_ALERTS,
        feed,
        ordered_by=F.col("published_at"),
    )
    return stream.run(stream.decoded(UPDATES_TOPIC), _stage_update_alerts).read(
        UPDATE_ALERTS
    )


def stream_custom_alerts(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Like :func:`price_drop_alert_job`, but for the user-defined alerts and thresholds active at each update.

    Each micro-batch first applies any new logged API requests. Cooldowns are tracked per user and product.
    """
    stream = Stream(
        Store.for_job(spark, source, target),
        CUSTOM_ALERTS,
        feed,
        ordered_by=F.col("published_at"),
    )
    return stream.run(stream.decoded(UPDATES_TOPIC), _stage_custom_alerts).read(
        CUSTOM_ALERTS
    )


def stream_drop_cooldown(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed = Feed(),
    max_lateness_hours: int = 7 * 24,
) -> DataFrame:
    """Alert followers directly from the price history, at most once per drop and with a 24-hour cooldown per product.

    Unlike :func:`price_drop_alert_job`, this does not depend on update messages being published. Cooldowns
    are kept in streaming state and expire by event time. A drop is recorded as late, and triggers no alert, if an
    earlier micro-batch had a newer drop for the same product, or any drop that is ``max_lateness_hours`` newer.
    """
    store = Store.for_job(spark, source, target)
    drop_stream = Stream(store, LIVE_DROPS, feed, ordered_by=F.col("created_at"))
    alert_stream = Stream(store, DROP_ALERTS, replace(feed, batch_limit=None))
    drops_df = alert_stream.table(LIVE_DROPS, _DROP_SCHEMA)
    cooldown_results_df = evaluate_cooldowns(drops_df, max_lateness_hours).select(
        F.struct("*").alias("verdict")
    )
    run_queries(
        feed,
        drop_stream.into_store(
            drop_stream.table("price_histories").where(is_price_drop()),
            _stage_live_drops,
        ),
        alert_stream.into_store(
            union_all([drops_df, cooldown_results_df]), _stage_drop_alerts
        ),
    )
    return store.reopen().read(DROP_ALERTS)


def _stage_update_alerts(store: Store, messages: DataFrame) -> None:
    products_df = lookup_batch_products(store, messages.select("external_id"))
    updates_df = _get_on_time_updates(store, UPDATE_COOLDOWNS, messages, products_df)
    alerts_df = _build_drop_alerts(
        store, fire_default_alerts(store, UPDATE_COOLDOWNS, updates_df), products_df
    )
    alert_log_df = alerts_df.selectExpr(
        "update_id AS msg_offset",
        "history_id",
        "user_id",
        "product_id",
        "variant_id",
        "previous_price",
        "new_price",
        "discount_percent",
        "product_name",
        "product_url",
        "record_key",
        "at AS published_at",
    )
    outbox_appends = build_outbox_appends(
        store, ALERTS_TOPIC, build_alert_records(alerts_df, "at")
    )
    store.stage(
        append={
            UPDATE_ALERTS: alert_log_df,
            REJECTED_UPDATES: _get_rejected_updates(store, messages, products_df),
            **outbox_appends,
        }
    )


def _stage_custom_alerts(store: Store, messages: DataFrame) -> None:
    requests_df = materialize(get_new_requests(store, store.read("api_requests")))
    if not requests_df.isEmpty():
        stage_requests(store, requests_df)
    products_df = lookup_batch_products(store, messages.select("external_id"))
    updates_df = _get_on_time_updates(store, CUSTOM_COOLDOWNS, messages, products_df)
    lifetimes_df = get_alert_lifetimes(
        store, among=products_df.selectExpr("id AS product_id")
    )
    fired_df = fire_personal_alerts(store, CUSTOM_COOLDOWNS, updates_df, lifetimes_df)
    alert_log_df = fired_df.selectExpr(
        "update_id AS msg_offset",
        "user_id",
        "history_id",
        "product_id",
        "threshold",
        "discount_percent",
        "at AS published_at",
    )
    outbox_appends = build_outbox_appends(
        store,
        ALERTS_TOPIC,
        build_alert_records(
            fired_df.join(get_product_display_fields(products_df), "product_id"), "at"
        ),
    )
    store.stage(
        append={
            CUSTOM_ALERTS: alert_log_df,
            REJECTED_UPDATES: _get_rejected_updates(store, messages, products_df),
            **outbox_appends,
        }
    )


def _get_on_time_updates(
    store: Store, cooldowns: Cooldowns, messages: DataFrame, products_df: DataFrame
) -> DataFrame:
    return cooldowns.on_time(
        store, extract_product_updates(messages.where("reason IS NULL"), products_df)
    )


def _get_rejected_updates(
    store: Store, messages: DataFrame, products_df: DataFrame
) -> DataFrame:
    resolved_df = messages.join(
        get_active_products(products_df, "external_id"), "external_id", "left"
    )
    reason = F.coalesce(
        "reason", F.when(F.col("product_id").isNull(), "unknown_product")
    )
    return get_new_rejected_messages(
        store, REJECTED_UPDATES, resolved_df.withColumn("reason", reason)
    )


def _stage_live_drops(store: Store, history: DataFrame) -> None:
    products_df = store.read(
        "products", among=history.selectExpr("product_id AS id").distinct()
    )
    variants_df = store.read(
        "variants", among=history.selectExpr("variant_id AS id").distinct()
    )
    store.stage(
        append={LIVE_DROPS: get_active_price_drops(history, products_df, variants_df)}
    )


def _stage_drop_alerts(store: Store, batch: DataFrame) -> None:
    cooldown_results_df = batch.where("verdict IS NOT NULL").select(
        "verdict.product_id", "verdict"
    )
    drops_df = skew_join(
        batch.where("verdict IS NULL").drop("verdict"),
        cooldown_results_df,
        "product_id",
    )
    is_late = F.expr("verdict IS NULL OR (at < verdict.on_time_from) IS TRUE")
    stage_late_rows(
        store, f"{DROP_ALERTS}_changes", drops_df.where(is_late).drop("verdict")
    )

    on_time_df = drops_df.where(~is_late)
    is_high_volume = F.isnull("verdict.admitted")
    # Drops with the same timestamp fire together, even if they span a micro-batch boundary.
    fired_df = on_time_df.where(~is_high_volume).where(
        "array_contains(verdict.admitted, at) OR at = verdict.fired_at"
    )
    if not cooldown_results_df.where(is_high_volume).isEmpty():
        fired_df = fired_df.unionByName(
            _fire_high_volume_drops(store, on_time_df.where(is_high_volume))
        )
    fired_df = materialize(fired_df.drop("verdict"))
    alerts_df = _build_drop_alerts(
        store,
        fired_df,
        lookup_batch_products(store, fired_df.selectExpr("product_id AS id")),
    )
    alert_log_df = alerts_df.selectExpr(
        "history_id",
        "user_id",
        "product_id",
        "variant_id",
        "discount_percent",
        "record_key",
        "at AS alerted_at",
    )
    store.stage(
        append={
            DROP_ALERTS: alert_log_df,
            **build_outbox_appends(
                store, ALERTS_TOPIC, build_alert_records(alerts_df, "at")
            ),
        }
    )


def _fire_high_volume_drops(store: Store, drops_df: DataFrame) -> DataFrame:
    with_state_df = with_last_firing(store, HIGH_VOLUME_COOLDOWNS, drops_df)
    with_state_df = materialize(
        with_state_df.withColumn("fired_at", F.greatest("fired_at", "verdict.fired_at"))
    )
    eligible_df = with_state_df.where(
        ~is_true(F.col("at") <= F.col("fired_at") + cooldown_interval())
    )
    admitted_df = with_state_df.join(
        apply_cooldown(eligible_df, ["product_id"], cooldown_interval()),
        ["product_id", "at"],
        "left_semi",
    )
    fired_df = materialize(
        admitted_df.unionByName(with_state_df.where("at = fired_at")).select(
            drops_df.columns
        )
    )
    stage_last_firings(store, HIGH_VOLUME_COOLDOWNS, fired_df)
    return fired_df


def _build_drop_alerts(
    store: Store, drops_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    enriched_df = drops_df.join(
        get_product_display_fields(products_df), "product_id", "left"
    )
    return fan_out_to_followers(
        enriched_df, read_candidate_favorites(store, drops_df)
    ).withColumn("record_key", alert_key())
