"""Compute crawl priorities and the next batch of products for each tier."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.times import timestamp_lit
from shelftide.operators import normalize, priorities
from shelftide.operators.joins import union_all
from shelftide.session import run_concurrently
from shelftide.sources import responses, topics
from shelftide.sources.arrivals import get_incremental_rows
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.requests import select_route_requests
from shelftide.sources.schemas import GENERATED_ID_RANGE, PRIORITIES_TOPIC
from shelftide.sources.scratch import materialize, materialize_all
from shelftide.sources.store import Store, Tables

# Per-product state from the logs: the latest priority ``setting``, listing time and fetch attempt time.
CRAWL_FACTS = KeyedTable("crawl_facts", ["external_id"])
PRIORITIES = KeyedTable("crawl_priorities", ["external_id"])
REJECTED_MESSAGES_TABLE = "refused_priority_messages"
REJECTED_REQUESTS_TABLE = "refused_priority_requests"
REJECTED_LISTINGS_TABLE = "refused_listings"

# Product facts from a log's new rows, plus the related table appends. None if there are no new rows.
_FactUpdates = tuple[DataFrame, Tables] | None

_FACT_COLUMNS = ("setting", "listed_at", "tried_at")
_LOG_TIME_COLUMNS = {"crawl_responses": "fetched_at", "api_requests": "received_at"}
# The entity tables that default priorities are derived from.
_PRIORITY_SOURCE_TABLES = ("products", "user_favorites")


def batch_table_name(tier: str) -> str:
    """Return the name of the table that holds a tier's next batch for the fetcher."""
    return f"next_{tier}_batch"


def crawl_priority_schedule(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tiers: Sequence[str] = tuple(rules.TIER_INTERVAL_MINUTES),
) -> DataFrame:
    """Compute every product's crawl priority and write the next batch for the given tiers.

    Run every 5 minutes for the high tier and every 15 for the regular tier. Only new log rows are
    decoded; earlier state is persisted in the store. Returns the priority list with each entry's origin.
    """
    store = Store.for_job(spark, source, target)
    stage_schedule(store, tiers)
    store.commit()
    return get_current_schedule(store, tiers)


def priority_request_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate ``set_priority`` requests and flag the latest accepted request for each product."""
    store = Store(spark, source)
    requests = select_route_requests(store.read("api_requests"), "set_priority")
    validated = materialize(
        priorities.validate_priority_requests(requests, store.read("products"))
    )
    latest_request_id = F.max_by(
        "request_id", F.struct("received_at", "request_id")
    ).alias("request_id")
    latest_accepted = (
        validated.where("outcome = 'accepted'")
        .groupBy(F.col("external_id").alias("ruled_product"))
        .agg(latest_request_id)
    )
    return validated.join(latest_accepted, "request_id", "left").select(
        "request_id",
        "external_id",
        "priority",
        "outcome",
        F.col("ruled_product").isNotNull().alias("is_last"),
    )


def stage_schedule(
    store: Store, tiers: Sequence[str], until: datetime | None = None
) -> None:
    """Stage changed priorities and the batches for ``tiers``, reading the logs up to ``until`` if given."""
    if unknown := set(tiers) - set(rules.TIER_INTERVAL_MINUTES):
        raise ValueError(
            f"Unknown tiers {sorted(unknown)}; choose from {list(rules.TIER_INTERVAL_MINUTES)}"
        )
    _stage_priorities(store, _stage_facts(store, until))
    store.stage(
        replace={
            batch_table_name(tier): _compute_next_batch(store, tier) for tier in tiers
        }
    )


def get_current_schedule(
    store: Store, refreshed_tiers: Sequence[str] = ()
) -> DataFrame:
    """Return the stored priority list, with each product's tier and whether it is in that tier's next batch.

    Batches for ``refreshed_tiers`` have just been written, so they are read instead of recomputed.
    """
    batch = (
        store.read(batch_table_name("regular"))
        if "regular" in refreshed_tiers
        else _compute_next_batch(store, "regular")
    )
    return priorities.build_schedule(PRIORITIES.read(store), batch)


def priorities_in_force(
    store: Store, external_ids: DataFrame | None = None
) -> DataFrame:
    """Derive priorities from favorites and the logs processed so far, optionally limited to ``external_ids``."""
    products = store.read("products", among=external_ids).select(
        "id", "external_id", "deleted_at"
    )
    facts = (
        CRAWL_FACTS.read(store, external_ids) if store.has(CRAWL_FACTS.name) else None
    )
    if external_ids is not None and facts is not None:
        # Both are reused several times; materialize so each lookup runs once.
        products, facts = materialize_all(products, facts)
    favorites = store.read(
        "user_favorites",
        among=None if external_ids is None else products.selectExpr("id AS product_id"),
    )
    listed = PRIORITIES.read(store, external_ids).where("origin = 'listing'")
    if facts is None:
        return priorities.derive_default_priorities(products, favorites, listed)
    listed = union_all([listed, facts.where("listed_at IS NOT NULL")])
    return priorities.resolve_priorities(
        priorities.derive_default_priorities(products, favorites, listed), facts
    )


def read_log_until(store: Store, table: str, until: datetime | None) -> DataFrame:
    """Read a log or queue up to and including ``until``, or in full if ``until`` is None."""
    log = store.read(table)
    return (
        log.where(
            F.col(_LOG_TIME_COLUMNS.get(table, "published_at")) <= timestamp_lit(until)
        )
        if until
        else log
    )


def _compute_next_batch(store: Store, tier: str) -> DataFrame:
    last_attempts = CRAWL_FACTS.read(store).select("external_id", "tried_at")
    return priorities.select_next_batch(PRIORITIES.read(store), last_attempts, tier)


def _stage_priorities(store: Store, fact_updates: DataFrame | None) -> None:
    """Recompute all priorities on the first run or after an import; otherwise update only affected products."""
    imports = [store.imports(table) for table in _PRIORITY_SOURCE_TABLES]
    products, favorites = (
        _read_new_inserts(store, table, "id") for table in _PRIORITY_SOURCE_TABLES
    )
    if store.mark("priorities follow imports") != imports:
        store.set_mark("priorities follow imports", imports)
        store.stage(replace={PRIORITIES.name: priorities_in_force(store)})
        return
    followed = favorites and store.read(
        "products", among=favorites.selectExpr("product_id AS id").distinct()
    )
    id_dfs = [
        rows.select("external_id")
        for rows in (fact_updates, products, followed)
        if rows
    ]
    if id_dfs and not (affected_ids := materialize(union_all(id_dfs))).isEmpty():
        PRIORITIES.update(store, priorities_in_force(store, affected_ids))


def _read_new_inserts(store: Store, table: str, id_col: str) -> DataFrame | None:
    """Read rows with generated ids above the scheduler's high-water mark and advance it. Return None if none are new."""
    watermark_key = f"scheduling has seen {table} up to"
    max_id = store.highest_id(table)
    last_seen_id = store.mark(watermark_key, GENERATED_ID_RANGE.start)
    store.set_mark(watermark_key, max_id)
    return (
        store.read(table).where(F.col(id_col).between(last_seen_id + 1, max_id))
        if max_id > last_seen_id
        else None
    )


def _stage_facts(store: Store, until: datetime | None) -> DataFrame | None:
    """Stage fact updates from new log rows, and return the products that were listed or had a priority set.

    Logs with no new rows are skipped: nothing is decoded or written for them.
    """
    readers = (
        partial(read, store, until)
        for read in (
            _fact_updates_from_fetches,
            _fact_updates_from_messages,
            _fact_updates_from_requests,
        )
    )
    results = list(
        filter(
            None,
            [
                *run_concurrently(store.spark, *readers),
                _fact_updates_from_analysis(store),
            ],
        )
    )
    if not results:
        return None
    updates = union_all(facts for facts, _ in results).where("external_id IS NOT NULL")
    run_concurrently(
        store.spark,
        lambda: CRAWL_FACTS.fold(
            store, updates, *(F.max(name).alias(name) for name in _FACT_COLUMNS)
        ),
        lambda: store.stage(
            append={
                name: rows for _, tables in results for name, rows in tables.items()
            }
        ),
    )
    return (
        updates.where("tried_at IS NULL") if "tried_at" in updates.columns else updates
    )


def _fact_updates_from_fetches(store: Store, until: datetime | None) -> _FactUpdates:
    fetches, checkpoint = get_incremental_rows(
        store,
        "scheduled_fetches",
        read_log_until(store, "crawl_responses", until),
        "fetch_id",
    )
    if not checkpoint:
        return None
    listings = responses.materialize_decoded(
        responses.decode_responses(fetches, "listing")
    )
    listed = responses.filter_accepted(listings).withColumn(
        "external_id", F.explode(normalize.listed_product_ids())
    )
    attempts = fetches.where("kind = 'product'").selectExpr(
        "target_id AS external_id", "fetched_at AS tried_at"
    )
    rejected = responses.filter_newly_rejected(store, REJECTED_LISTINGS_TABLE, listings)
    facts = union_all(
        [listed.selectExpr("external_id", "fetched_at AS listed_at"), attempts]
    )
    return facts, {REJECTED_LISTINGS_TABLE: rejected, **checkpoint}


def _fact_updates_from_messages(store: Store, until: datetime | None) -> _FactUpdates:
    log = read_log_until(store, "topic_messages", until).where(
        F.col("topic") == PRIORITIES_TOPIC
    )
    messages, checkpoint = get_incremental_rows(
        store, "priority_messages", log, "msg_offset"
    )
    if not checkpoint:
        return None
    messages = materialize(topics.decode_messages(messages, PRIORITIES_TOPIC))
    facts = priorities.to_setting_struct(
        priorities.priorities_from_messages(messages.where("reason IS NULL"))
    )
    return facts, {
        REJECTED_MESSAGES_TABLE: topics.get_new_rejected_messages(
            store, REJECTED_MESSAGES_TABLE, messages
        ),
        **checkpoint,
    }


def _fact_updates_from_requests(store: Store, until: datetime | None) -> _FactUpdates:
    log = read_log_until(store, "api_requests", until).where("route = 'set_priority'")
    requests, checkpoint = get_incremental_rows(
        store, "priority_requests", log, "request_id"
    )
    if not checkpoint:
        return None
    requests = select_route_requests(requests, "set_priority")
    products = store.candidates("products", requests.select("external_id"))
    validated = materialize(priorities.validate_priority_requests(requests, products))
    facts = priorities.to_setting_struct(priorities.priorities_from_requests(validated))
    return facts, {
        REJECTED_REQUESTS_TABLE: validated.where("outcome != 'accepted'"),
        **checkpoint,
    }


def _fact_updates_from_analysis(store: Store) -> _FactUpdates:
    """Read priorities published by this store's analysis job so they apply immediately, bypassing the broker."""
    published = _read_new_inserts(store, PRIORITIES_TOPIC, "msg_offset")
    if published is None:
        return None
    local_messages = topics.get_valid_messages(
        published.withColumn("msg_offset", F.lit(None).cast("bigint")), PRIORITIES_TOPIC
    )
    return (
        priorities.to_setting_struct(
            priorities.priorities_from_messages(local_messages).withColumn(
                "origin", F.lit("analysis")
            )
        ),
        {},
    )
