"""Maintain the price alerts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.operators.alert_book import (
    ALERT_KEY_COLUMNS,
    AlertBook,
    validate_alert_requests,
    build_default_alerts,
)
from shelftide.operators.catalog import get_active_products
from shelftide.operators.joins import union_all
from shelftide.operators.merge import assign_surrogate_ids
from shelftide.plans.crawl.scheduling import priorities_in_force
from shelftide.session import run_concurrently
from shelftide.sources.exports import has_generated_id
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.requests import select_route_requests
from shelftide.sources.schemas import STATE_SCHEMAS
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live, no_rows

# One row per applied request. Also used to deduplicate requests so that none is applied twice.
OUTCOMES_TABLE = "alert_request_outcomes"
REJECTED_REQUESTS_TABLE = "refused_alert_requests"
PRICE_ALERTS = KeyedTable("price_alerts", ["origin", "origin_id"])

ALERT_ROUTES = ("create_alert", "delete_alert")

_FAVORITES_IMPORT_MARKER = "price alerts follow favorites as of"


def restart_state_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the alerts and crawl priorities from favorites for service startup.

    User and operator overrides in this store are preserved: custom thresholds, deletions and
    priorities. Returns each favorite's default alert with the priority it assigns to its product.
    """
    store = Store.for_job(spark, source, target)
    store.commit(
        replace={
            PRICE_ALERTS.name: _read_all_alerts(store),
            "crawl_priorities": priorities_in_force(store),
        }
    )
    priorities = get_active_products(
        store.read("products"),
        "external_id",
        F.lit(rules.FAVORITE_PRIORITY).alias("priority"),
    )
    return (
        build_default_alerts(store.read("user_favorites"))
        .join(priorities, "product_id", "left")
        .withColumnRenamed("origin_id", "favorite_id")
        .select(
            "favorite_id",
            "user_id",
            "product_id",
            "variant_id",
            "discount_percent",
            "external_id",
            "priority",
        )
    )


def alert_request_job(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply unprocessed requests to create and delete alerts.

    Returns the outcome of every request applied so far.
    """
    store = Store.for_job(spark, source, target)
    stage_requests(
        store, materialize(get_new_requests(store, store.read("api_requests")))
    )
    store.commit()
    return store.read(OUTCOMES_TABLE).select(
        "request_id", "outcome", "favorite_added", "alerts_after"
    )


def user_price_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return the active alerts on non-deleted products after applying all logged requests."""
    store = Store(spark, source)
    product_names = get_active_products(
        store.read("products"), F.col("name").alias("product_name")
    )
    return (
        _replay_requests(store, get_new_requests(store, store.read("api_requests")))
        .remaining()
        .join(product_names, "product_id")
        .select(
            "origin",
            "origin_id",
            "user_id",
            "product_id",
            "product_name",
            "variant_id",
            "discount_percent",
        )
    )


def get_new_requests(store: Store, request_log: DataFrame) -> DataFrame:
    """Return the logged create and delete alert requests that the store has neither applied nor erased."""
    return store.unseen(
        store.without_erased(select_route_requests(request_log, *ALERT_ROUTES)),
        OUTCOMES_TABLE,
        ["request_id"],
    )


def stage_requests(store: Store, requests: DataFrame) -> None:
    """Apply requests from :func:`get_new_requests` and stage the resulting alerts, favorites and outcomes.

    Only alerts for the requests' users and products are read and upserted. The table is fully refreshed
    on the first run and after an export changes the favorites, since it includes their default alerts.
    """
    is_current = store.mark(_FAVORITES_IMPORT_MARKER) == store.imports("user_favorites")
    alert_keys = requests.select(*ALERT_KEY_COLUMNS).distinct()
    alert_book = _replay_requests(store, requests, alert_keys if is_current else None)
    new_favorites = alert_book.implied_favorites(
        store.candidates("user_favorites", alert_keys)
    )
    new_favorites = materialize(
        assign_surrogate_ids(
            new_favorites, store.highest_id("user_favorites"), ["request_id"]
        )
    )
    outcomes = (
        alert_book.outcomes()
        .join(
            new_favorites.select("request_id", F.lit(True).alias("favorite_added")),
            "request_id",
            "left",
        )
        .fillna({"favorite_added": False})
    )
    rejected = (
        alert_book.outcomes()
        .where("outcome NOT IN ('created', 'deleted')")
        .withColumnRenamed("outcome", "reason")
    )
    favorites = new_favorites.withColumns(
        dict.fromkeys(("created_at", "updated_at"), F.col("received_at"))
    )
    appends = {
        "user_favorites": favorites,
        OUTCOMES_TABLE: outcomes,
        REJECTED_REQUESTS_TABLE: rejected,
    }
    alerts = alert_book.lifetimes().withColumnRenamed("removed_at", "deleted_at")
    if is_current:
        run_concurrently(
            store.spark,
            lambda: store.stage(append=appends),
            lambda: PRICE_ALERTS.update(store, alerts),
        )
    else:
        store.set_mark(_FAVORITES_IMPORT_MARKER, store.imports("user_favorites"))
        store.stage(
            append=appends,
            replace={
                PRICE_ALERTS.name: alerts.unionByName(_read_deleted_alerts(store))
            },
        )


def get_alert_lifetimes(
    store: Store, pending: DataFrame | None = None, among: DataFrame | None = None
) -> DataFrame:
    """Return all current and past alerts with creation and removal times, after applied and ``pending`` requests.

    ``among`` filters the result to the given ``product_id`` or ``user_id`` values.
    """
    if pending is None:
        return _read_all_alerts(store, among).withColumnRenamed(
            "deleted_at", "removed_at"
        )
    deleted_alerts = _read_deleted_alerts(store, among).withColumnRenamed(
        "deleted_at", "removed_at"
    )
    return (
        _replay_requests(store, pending, among).lifetimes().unionByName(deleted_alerts)
    )


def _read_deleted_alerts(store: Store, among: DataFrame | None = None) -> DataFrame:
    if not store.has(OUTCOMES_TABLE):
        return no_rows(store.spark, STATE_SCHEMAS[PRICE_ALERTS.name])
    return store.read(PRICE_ALERTS.name, among=among).where("deleted_at IS NOT NULL")


def _read_all_alerts(store: Store, among: DataFrame | None = None) -> DataFrame:
    """Read the alerts after the applied requests. Default alerts are derived from favorites on read to stay in sync."""
    favorites = store.read("user_favorites", among=among)
    if not store.has(OUTCOMES_TABLE):
        return union_all([build_default_alerts(favorites), _read_deleted_alerts(store)])
    overrides = store.read(PRICE_ALERTS.name, among=among).where(
        "origin = 'request' OR deleted_at IS NOT NULL"
    )
    # A favorite added by a request gets no default alert, since the request already created an alert.
    defaults = build_default_alerts(favorites.where(~has_generated_id())).join(
        overrides, list(PRICE_ALERTS.key), "left_anti"
    )
    return union_all([overrides, defaults])


def _replay_requests(
    store: Store, requests: DataFrame, among: DataFrame | None = None
) -> AlertBook:
    entities = "product", "user", "variant"
    lookup_tables = (
        store.candidates(f"{entity}s", requests.selectExpr(f"{entity}_id AS id"))
        for entity in entities
    )
    return AlertBook.replay(
        live(_read_all_alerts(store, among)).drop("deleted_at"),
        validate_alert_requests(requests, *lookup_tables),
    )
