"""Evaluate alerts with user-defined thresholds and lifetimes, which can require per-user cooldowns.

Users who never changed a product's default alert share one cooldown. Every other user gets one row
that folds over an array of the product's updates, which avoids joining every alert to every update
but requires bounded array sizes. For hot products that exceed the bounds, each alert instead looks
up its next matching update iteratively, once per firing, which is at most once a day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.measures import is_true
from shelftide.functions.times import next_microsecond
from shelftide.operators.alert_book import ALERT_ORDER_COLUMNS, ALERT_KEY_COLUMNS
from shelftide.operators.cooldown import FOLD_STEPS_PER_ROW
from shelftide.operators.drop_alerts import Inspection, cooldown_interval
from shelftide.operators.joins import fan_out, skew_join, union_all
from shelftide.operators.ranges import (
    BLOCK_COLUMNS,
    explode_point_blocks,
    explode_range_blocks,
)
from shelftide.operators.timeline import (
    Timeline,
    count_after,
    count_before,
    forward_as_of_join,
)
from shelftide.session import get_hot_key_threshold, run_concurrently
from shelftide.sources.scratch import materialize

# A product with more alerts than this is evaluated iteratively if its update count also makes it a hot key.
_MAX_ALERTS_TO_FOLD = 500
_ALERT_CONDITION_COLUMNS = ("threshold", "armed_at", "removed_at")


def evaluate_personal_alerts(
    alert_lifetimes: DataFrame,
    inspection: Inspection,
    last_firings: DataFrame | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return one row per update, alerted user and price drop that meets the firing alert's ``threshold``.

    The user's oldest matching active alert fires and starts a cooldown for all of their current and
    future alerts on that product. ``last_firings`` (user, product, ``fired_at``) holds the cooldowns
    carried over from before these updates. ``details`` holds extra columns for every ``update_id``,
    which are joined before the fan-out to a product's followers.
    """
    affected_alerts = skew_join(
        alert_lifetimes,
        inspection.updates.select("product_id").distinct(),
        "product_id",
        "left_semi",
    )
    alerts = affected_alerts.selectExpr(
        *ALERT_KEY_COLUMNS,
        *ALERT_ORDER_COLUMNS,
        "removed_at",
        "discount_percent AS threshold",
        "created_at AS armed_at"
    )
    if last_firings is not None:
        alerts = _apply_cooldown(alerts, last_firings, "armed_at")
    is_default = F.expr("armed_at IS NULL AND removed_at IS NULL") & (
        F.col("threshold") == rules.DEFAULT_THRESHOLD
    )
    custom_keys = (
        alerts.where(~is_default)
        .select(*ALERT_KEY_COLUMNS, F.lit(True).alias("is_custom"))
        .distinct()
    )
    alerts = materialize(skew_join(alerts, custom_keys, ALERT_KEY_COLUMNS))
    default_firings, custom_firings = run_concurrently(
        alerts.sparkSession,
        lambda: _fire_with_shared_cooldown(
            alerts.where("is_custom IS NULL"), inspection, details
        ),
        lambda: _join_details(
            _fire_with_per_user_cooldown(alerts.where("is_custom"), inspection), details
        ),
    )
    return default_firings.unionByName(custom_firings)


def _join_details(drops: DataFrame, details: DataFrame | None) -> DataFrame:
    return drops if details is None else skew_join(drops, details, "update_id", "inner")


def _fire_with_shared_cooldown(
    alerts: DataFrame, inspection: Inspection, details: DataFrame | None
) -> DataFrame:
    fired_drops = _join_details(
        inspection.at_least(rules.DEFAULT_THRESHOLD).fired_drops(), details
    )
    return fan_out(
        fired_drops,
        alerts.select(*ALERT_KEY_COLUMNS, "threshold").distinct(),
        ["product_id"],
    )


def _fire_with_per_user_cooldown(
    alerts: DataFrame, inspection: Inspection
) -> DataFrame:
    firing_times = _compute_firing_times(
        alerts,
        inspection.updates.groupBy("product_id", "at").agg(
            F.max("deepest").alias("deepest")
        ),
    )
    matches = skew_join(
        alerts,
        firing_times.join(inspection.updates, ["product_id", "at"]),
        ALERT_KEY_COLUMNS,
        "inner",
    )
    matches = matches.where(
        _alert_matches(F.struct(*_ALERT_CONDITION_COLUMNS), F.struct("at", "deepest"))
    )
    first_match = F.min_by(
        F.struct("update_id", "seen", "threshold"),
        F.struct("update_id", *ALERT_ORDER_COLUMNS),
    ).alias("first")
    firings = (
        matches.groupBy(*ALERT_KEY_COLUMNS, "at")
        .agg(first_match)
        .select(*ALERT_KEY_COLUMNS, "at", "first.*")
    )
    drops = skew_join(firings, inspection.drops, ["product_id", "seen"], "inner")
    return drops.where("discount_percent >= threshold").drop("seen")


def _alert_matches(alert: Column, update: Column) -> Column:
    is_active = ~is_true(alert["armed_at"] > update["at"]) & ~is_true(
        alert["removed_at"] <= update["at"]
    )
    return (update["deepest"] >= alert["threshold"]) & is_active


def _compute_firing_times(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    hot_key_threshold = get_hot_key_threshold(alerts.sparkSession)
    by_user = union_all([alerts, updates]).groupBy(*ALERT_KEY_COLUMNS)
    by_user = by_user.agg(
        F.count("threshold").alias("alerts"), F.count("deepest").alias("updates")
    )
    exceeds_step_limit = (
        F.max("alerts").cast("double") * F.sum("updates")
        > hot_key_threshold * FOLD_STEPS_PER_ROW
    )
    exceeds_size_limit = (F.sum("updates") > hot_key_threshold) & (
        F.sum("alerts") > min(_MAX_ALERTS_TO_FOLD, hot_key_threshold)
    )
    products = by_user.groupBy("product_id").agg(
        (exceeds_step_limit | exceeds_size_limit).alias("is_busy"),
        F.max("alerts").alias("alerts"),
    )
    products = materialize(products.where("alerts > 0"))

    def filter_by_product(condition: str) -> list[DataFrame]:
        product_ids = products.where(condition).select("product_id")
        return [
            skew_join(df, product_ids, "product_id", "left_semi")
            for df in (alerts, updates)
        ]

    hot_product_firings = (
        []
        if products.where("is_busy").isEmpty()
        else _firing_times_by_iteration(*filter_by_product("is_busy"))
    )
    return union_all(
        [_firing_times_by_fold(*filter_by_product("NOT is_busy")), *hot_product_firings]
    )


def _firing_times_by_fold(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    def append_firing_time(acc: Column, update: Column) -> Column:
        is_cooldown_over = ~is_true(
            update["at"] <= F.try_element_at(acc, F.lit(-1)) + cooldown_interval()
        )
        should_fire = is_cooldown_over & F.exists(
            "alerts", lambda alert: _alert_matches(alert, update)
        )
        return F.when(should_fire, F.array_append(acc, update["at"])).otherwise(acc)

    user_alerts = alerts.groupBy(*ALERT_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*_ALERT_CONDITION_COLUMNS)).alias("alerts")
    )
    sorted_updates = F.sort_array(F.collect_list(F.struct("at", "deepest"))).alias(
        "updates"
    )
    joined = fan_out(
        updates.groupBy("product_id").agg(sorted_updates), user_alerts, ["product_id"]
    )
    firing_times = F.aggregate(
        "updates", F.array().cast("array<timestamp_ntz>"), append_firing_time
    )
    return materialize(
        joined.select(*ALERT_KEY_COLUMNS, F.explode(firing_times).alias("at"))
    )


def _firing_times_by_iteration(
    alerts: DataFrame, updates: DataFrame
) -> list[DataFrame]:
    """Return one DataFrame per iteration: every user's first firing time, then their second, and so on."""
    # Rank each product's thresholds in ascending order, so the thresholds an update meets form a prefix range.
    thresholds = alerts.select("product_id", "threshold").distinct()
    thresholds_and_updates = materialize(
        union_all([thresholds, updates.withColumnRenamed("deepest", "threshold")])
    )
    is_threshold = F.col("at").isNull()
    ranked = Timeline.of(thresholds_and_updates, ["product_id"], ["threshold", "at"])
    ranked = materialize(
        ranked.add(
            below=count_before(is_threshold), above=count_after(is_threshold)
        ).rows
    )

    key = ["product_id", *BLOCK_COLUMNS]
    update_blocks = materialize(
        explode_range_blocks(
            ranked.where(~is_threshold), F.lit(0), F.col("below")
        ).select(*key, "at")
    )
    ranked_alerts = alerts.join(
        ranked.where(is_threshold).drop("at"), ["product_id", "threshold"]
    )
    pending = explode_point_blocks(
        ranked_alerts, F.col("below"), F.col("below") + 1 + F.col("above")
    )
    pending = materialize(
        pending.select(*key, "user_id", "removed_at", F.col("armed_at").alias("at"))
    )

    firing_times = []
    while not pending.isEmpty():
        with_next_update = forward_as_of_join(pending, update_blocks, key, "at", "next")
        matches = materialize(
            with_next_update.where(
                "next IS NOT NULL AND (removed_at IS NULL OR removed_at > next.at)"
            )
        )
        next_firings = matches.groupBy(*ALERT_KEY_COLUMNS).agg(
            F.min("next.at").alias("fired_at")
        )
        firing_times.append(next_firings.withColumnRenamed("fired_at", "at"))
        pending = materialize(
            _apply_cooldown(matches, next_firings, "at").select(pending.columns)
        )
    return firing_times


def _apply_cooldown(alerts: DataFrame, firings: DataFrame, time_col: str) -> DataFrame:
    """Delay each alert's earliest firing time, ``time_col``, until the user's cooldown has expired."""
    next_eligible_at = next_microsecond(F.col("fired_at") + cooldown_interval())
    return (
        skew_join(alerts, firings, ALERT_KEY_COLUMNS)
        .withColumn(time_col, F.greatest(time_col, next_eligible_at))
        .drop("fired_at")
    )
