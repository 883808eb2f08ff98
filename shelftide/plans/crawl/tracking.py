"""Stateful change detection across runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.operators.changes import VARIANT_KEY_COLUMNS, detect_changes
from shelftide.operators.joins import skew_join
from shelftide.session import run_concurrently
from shelftide.sources.arrivals import stage_late_rows
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.responses import CRAWL_ORDER
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

# The latest price and stock covered by each variant's history; ``seen`` identifies the source response.
RECORDED_OBSERVATIONS = KeyedTable("recorded_sightings", VARIANT_KEY_COLUMNS)


def lookup_catalog_rows(
    store: Store, product_ids: DataFrame, variant_ids: DataFrame
) -> list[DataFrame]:
    """Look up stored products and variants by external id, and materialize them for reuse in later steps."""

    def lookup_rows(table: str, external_ids: DataFrame) -> DataFrame:
        return materialize(
            store.read(
                table, tracked=True, among=external_ids.toDF("external_id").distinct()
            )
        )

    return run_concurrently(
        store.spark,
        partial(lookup_rows, "products", product_ids),
        partial(lookup_rows, "variants", variant_ids),
    )


def prepare_change_detection(
    store: Store,
    name: str,
    last_recorded: DataFrame,
    observations: DataFrame,
    states: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the observations newer than ``last_recorded`` and the baseline states to compare them against.

    Out-of-order observations are staged as late rows, since applying them would revert a variant to stale values.
    """
    joined = skew_join(
        observations,
        last_recorded.select(*VARIANT_KEY_COLUMNS, "seen"),
        VARIANT_KEY_COLUMNS,
    )
    order_key = F.struct(*CRAWL_ORDER)
    stage_late_rows(
        store, name, joined.where(order_key < F.col("seen")).drop("seen").distinct()
    )
    return joined.where(F.col("seen").isNull() | (order_key > F.col("seen"))).drop(
        "seen"
    ), _overlay_observations(states, last_recorded)


def track_variants(
    store: Store, observations: DataFrame, states: DataFrame
) -> DataFrame:
    """Return changes against recorded observations, falling back to ``states``, and record the latest per variant."""
    if store.has(RECORDED_OBSERVATIONS.name):
        last_recorded = materialize(
            RECORDED_OBSERVATIONS.read(store, among=observations)
        )
        observations, states = prepare_change_detection(
            store, RECORDED_OBSERVATIONS.name, last_recorded, observations, states
        )

    state = F.expr(
        "struct(struct(fetched_at, fetch_id) AS seen, new_price AS price, new_stock AS stock)"
    )
    latest = (
        observations.groupBy(*VARIANT_KEY_COLUMNS)
        .agg(F.max(state).alias("last"))
        .select(*VARIANT_KEY_COLUMNS, "last.*")
    )
    variant_changes, _ = run_concurrently(
        store.spark,
        lambda: materialize(detect_changes(observations, states)),
        lambda: RECORDED_OBSERVATIONS.update(store, latest),
    )
    return variant_changes


def stage_history_baseline(
    store: Store, variants: DataFrame, states: DataFrame
) -> None:
    """Stage ``states`` as the baseline for unrecorded variants before they are overwritten without writing history."""
    unrecorded = store.unseen(
        variants.select(*VARIANT_KEY_COLUMNS),
        RECORDED_OBSERVATIONS.name,
        VARIANT_KEY_COLUMNS,
    )
    null_seen = (
        F.lit(None)
        .cast("struct<fetched_at:timestamp_ntz, fetch_id:bigint>")
        .alias("seen")
    )
    RECORDED_OBSERVATIONS.update(
        store,
        unrecorded.join(states, list(VARIANT_KEY_COLUMNS), "left").select(
            *VARIANT_KEY_COLUMNS, null_seen, "price", "stock"
        ),
    )


def _overlay_observations(
    stored_states: DataFrame, last_recorded: DataFrame
) -> DataFrame:
    """Override stored prices and stock with the last recorded values. Deletion status comes only from the store."""
    joined = stored_states.join(
        last_recorded.select(
            *VARIANT_KEY_COLUMNS, F.struct("price", "stock").alias("known")
        ),
        list(VARIANT_KEY_COLUMNS),
        "full",
    )
    return joined.withColumns(
        {
            name: F.expr(f"IF(known IS NULL, {name}, known.{name})")
            for name in ("price", "stock")
        }
    )
