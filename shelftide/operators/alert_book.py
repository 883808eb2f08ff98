"""Users' price alert subscriptions, and the replay of create and delete requests against them.

The alerts of one user and product form a FIFO queue: a create appends an entry and a delete removes
the oldest. The queue length is a running sum floored at zero, which equals the unbounded running
sum minus its running minimum. A whole request log can therefore be replayed in two ordered scans.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.measures import is_true
from shelftide.operators.catalog import (
    get_followers,
    get_active_products,
    get_active_users,
    get_active_variants,
)
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.timeline import Timeline, count_before, min_before, sum_before
from shelftide.sources.schemas import STATE_SCHEMAS
from shelftide.sources.scratch import materialize
from shelftide.sources.store import live

ALERT_KEY_COLUMNS = ["user_id", "product_id"]

# Alerts derived from favorites have a null created_at, so they sort before any created by a request.
ALERT_ORDER_COLUMNS = ["created_at", "origin_id"]

_ALERT_COLUMNS = [
    name for name in STATE_SCHEMAS["price_alerts"].names if name != "deleted_at"
]


def build_default_alerts(favorites: DataFrame) -> DataFrame:
    """Build the default alert for each active favorite."""
    return live(favorites).select(
        F.lit("favorite").alias("origin"),
        F.col("id").alias("origin_id"),
        *ALERT_KEY_COLUMNS,
        F.lit(rules.ANY_VARIANT).cast("bigint").alias("variant_id"),
        F.lit(rules.DEFAULT_THRESHOLD).alias("discount_percent"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )


def validate_alert_requests(
    requests: DataFrame, products: DataFrame, users: DataFrame, variants: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each create_alert request. It stays null for deletes, which depend on existing alerts."""
    joined = (
        requests.join(
            get_active_products(products, F.lit(True).alias("has_product")),
            "product_id",
            "left",
        )
        .join(get_active_users(users, F.lit(True).alias("has_user")), "user_id", "left")
        .join(
            get_active_variants(variants, F.lit(True).alias("has_variant")),
            "variant_id",
            "left",
        )
    )
    outcome = (
        F.when(F.col("route") == "delete_alert", None)
        .when(~is_true(F.col("discount_percent") > 0), "bad_discount")
        .when(F.col("has_product").isNull(), "product_not_found")
        .when(F.col("has_user").isNull(), "user_not_found")
        .when(
            (F.col("variant_id") > 0) & F.col("has_variant").isNull(),
            "variant_not_found",
        )
        .otherwise("created")
    )
    return joined.select(*requests.columns, outcome.alias("outcome"))


@dataclass(frozen=True)
class AlertBook:
    """Alert state after applying a request log. Create instances with :meth:`replay`."""

    _untouched: DataFrame
    _entries: DataFrame

    @classmethod
    def replay(cls, alerts: DataFrame, validated_requests: DataFrame) -> "AlertBook":
        """Apply requests to existing alerts in the order they were received."""
        requests = materialize(
            validated_requests.withColumnsRenamed(
                {"request_id": "origin_id", "received_at": "created_at"}
            )
            .fillna({"variant_id": rules.ANY_VARIANT})
            .withColumns({"origin": F.lit("request"), "is_request": F.lit(True)})
            .withColumn(
                "step",
                F.expr(
                    "CASE WHEN outcome IS NULL THEN -1 WHEN outcome = 'created' THEN 1 ELSE 0 END"
                ),
            )
            .drop("route")
        )
        affected_keys = requests.select(*ALERT_KEY_COLUMNS).distinct()
        initial_alerts = skew_join(
            alerts, affected_keys, ALERT_KEY_COLUMNS, "left_semi"
        ).withColumns({"step": F.lit(1), "is_request": F.lit(False)})
        balance = F.col("balance_before") + F.col("step")
        with_balances = (
            Timeline.of(
                union_all([materialize(initial_alerts), requests]),
                ALERT_KEY_COLUMNS,
                ["is_request", *ALERT_ORDER_COLUMNS],
            )
            .add(
                balance_before=sum_before("step"),
                opened_before=count_before(F.col("step") == 1),
            )
            .add(lowest_before=min_before(balance))
            .rows
        )
        running_min = F.least("lowest_before", F.lit(0))
        outcome = F.coalesce(
            "outcome",
            F.when(balance < running_min, "alert_not_found").when(
                F.col("step") < 0, "deleted"
            ),
        )
        entries = with_balances.withColumns(
            {
                "outcome": outcome,
                "alerts_after": balance - F.least(running_min, balance),
            }
        )
        unaffected_alerts = skew_join(
            alerts, affected_keys, ALERT_KEY_COLUMNS, "left_anti"
        )
        return cls(
            unaffected_alerts,
            materialize(entries.drop("balance_before", "lowest_before")),
        )

    def outcomes(self) -> DataFrame:
        """Return each request with its ``outcome`` and the resulting alert count for its user and product."""
        return self._entries.where("is_request").select(
            F.col("origin_id").alias("request_id"),
            F.col("created_at").alias("received_at"),
            *ALERT_KEY_COLUMNS,
            "variant_id",
            "discount_percent",
            "outcome",
            "alerts_after",
        )

    def lifetimes(self) -> DataFrame:
        """Return all active and deleted alerts, with the deletion time in ``removed_at`` (null if still active)."""
        # FIFO order: the nth successful delete removes the nth alert created.
        deletions = self._entries.where("outcome = 'deleted'").select(
            *ALERT_KEY_COLUMNS,
            (F.col("opened_before") - F.col("alerts_after") - 1).alias("opened_before"),
            F.col("created_at").alias("removed_at"),
        )
        created_alerts = self._entries.where("step = 1").join(
            deletions, [*ALERT_KEY_COLUMNS, "opened_before"], "left"
        )
        return union_all(
            [created_alerts.select(*_ALERT_COLUMNS, "removed_at"), self._untouched]
        )

    def remaining(self) -> DataFrame:
        """Return the alerts that are still active after the last request."""
        return self.lifetimes().where("removed_at IS NULL").drop("removed_at")

    def implied_favorites(self, favorites: DataFrame) -> DataFrame:
        """Return the first accepted request per user and product with no active favorite, as an alert implies one."""
        first_request = F.min(F.struct("received_at", "request_id")).alias("first")
        first_requests = (
            self.outcomes()
            .where("outcome = 'created'")
            .groupBy(*ALERT_KEY_COLUMNS)
            .agg(first_request)
        )
        return first_requests.select(*ALERT_KEY_COLUMNS, "first.*").join(
            get_followers(favorites), ALERT_KEY_COLUMNS, "left_anti"
        )
