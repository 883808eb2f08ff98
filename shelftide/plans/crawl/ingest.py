"""The crawler's main job: ingest product responses, record changes and publish update events."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions import json
from shelftide.operators import changes, normalize
from shelftide.operators.catalog import (
    get_deleted_product_ids,
    exclude_deleted_products,
)
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.merge import assign_surrogate_ids
from shelftide.plans.crawl import upserts
from shelftide.plans.crawl.tracking import lookup_catalog_rows, track_variants
from shelftide.session import run_concurrently
from shelftide.sources.arrivals import find_unprocessed_rows
from shelftide.sources.responses import (
    CRAWL_ORDER,
    filter_accepted,
    decode_responses,
    materialize_decoded,
    filter_newly_rejected,
)
from shelftide.sources.schemas import LINK_SCHEMAS, UPDATES_TOPIC
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, Tables
from shelftide.sources.topics import build_outbox_appends, to_outbox_records

# One row per processed product response. Also makes ingestion idempotent.
OUTCOMES_TABLE = "crawl_outcomes"
# Lineage: maps each price history row (id) written by this job to its source response (fetch_id).
PRICE_SOURCES_TABLE = "price_history_sources"
QUARANTINE_TABLE = "refused_product_responses"
# The actual delta for each stock history row (id) whose change_quantity is null due to integer overflow.
OVERSIZED_STOCK_CHANGES_TABLE = "oversized_stock_changes"


def product_crawl_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the product responses that have not been processed yet.

    Returns the outcome of every response processed so far, with its price and stock change counts.
    A saved response is *inserted* or *updated*. The others are quarantined as *http_error*,
    *malformed*, *missing_id* or *deleted_product*. A late-arriving document adds any new data, but
    never overwrites newer values or counts changes for a variant that has a newer observation.
    """
    store = Store.for_job(spark, source, target)
    ingest(store, store.read("crawl_responses"))
    return store.read(OUTCOMES_TABLE).select(
        "fetch_id", "external_id", "outcome", "price_changes", "stock_changes"
    )


def product_update_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return update records for all valid documents without ingesting them, e.g. to backfill a topic."""
    store = Store.for_job(spark, source, target)
    docs = normalize.documents(store.read("crawl_responses"))
    docs = materialize(
        exclude_deleted_products(
            _select_update_events(docs), store.read("products"), "id"
        )
    )
    store.commit(
        append=build_outbox_appends(
            store,
            UPDATES_TOPIC,
            store.unseen(_build_update_records(docs), UPDATES_TOPIC, ["payload"]),
        )
    )
    return docs.select(
        "fetch_id",
        F.col("id").alias("record_key"),
        *_update_fields(),
        _update_payload().alias("payload"),
    )


def is_saved() -> Column:
    """Return a predicate matching outcome rows whose document was inserted or updated."""
    return F.col("outcome").isin("inserted", "updated")


def ingest(store: Store, responses: DataFrame, commit: bool = True) -> None:
    """Ingest new product responses in crawl order, writing entities, links, histories and events in one commit.

    Reads only the stored rows that the responses reference. If ``commit`` is false, writes are only staged.
    """
    responses = find_unprocessed_rows(
        store, OUTCOMES_TABLE, responses.where("kind = 'product'"), "fetch_id"
    )
    if responses is None:
        return
    decoded = materialize_decoded(decode_responses(responses, "product"))
    accepted = filter_accepted(decoded)
    products, variants = lookup_catalog_rows(
        store, accepted.select("id"), upserts.extract_variant_ids(accepted)
    )
    decoded, quarantine_candidates = _reject_deleted_products(
        decoded, products, responses
    )
    docs = filter_accepted(decoded)
    variant_changes, attribute_usages, variant_ids, *_ = run_concurrently(
        store.spark,
        lambda: _stage_outcomes(store, decoded, products, variants),
        lambda: _stage_attributes(store, docs),
        lambda: _stage_catalog(store, docs, products, variants),
        lambda: upserts.stage_upsert(store, "brands", normalize.extract_brands(docs)),
        lambda: upserts.stage_upsert(store, "sellers", normalize.extract_sellers(docs)),
        lambda: store.stage(
            append=build_outbox_appends(
                store,
                UPDATES_TOPIC,
                _build_update_records(_select_update_events(docs), "fetch_id"),
            )
        ),
        lambda: store.stage(
            append={
                QUARANTINE_TABLE: filter_newly_rejected(
                    store, QUARANTINE_TABLE, quarantine_candidates
                )
            }
        ),
    )
    # Links and histories reference the surrogate ids assigned to the entities above.
    run_concurrently(
        store.spark,
        lambda: _stage_links(
            store, docs, attribute_usages, variant_ids.where("is_own")
        ),
        lambda: store.stage(
            append=_build_history_rows(store, variant_changes, variant_ids)
        ),
    )
    if commit:
        store.commit()


def _reject_deleted_products(
    decoded: DataFrame, products: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reject responses for soft-deleted products. Return the decoded rows and quarantine candidates with raw bodies."""
    deleted_ids = materialize(
        get_deleted_product_ids(products, "id").withColumn("is_deleted", F.lit(True))
    )
    if deleted_ids.isEmpty():
        return decoded, decoded
    reason = F.coalesce("reason", F.when(F.col("is_deleted"), "deleted_product"))
    # Materialize: every output table derives from these rows and would otherwise recompute the join.
    validated = materialize(
        skew_join(decoded, deleted_ids, "id")
        .withColumn("reason", reason)
        .drop("is_deleted")
    )
    # Materialize so Spark knows this side is small and can avoid shuffling the response bodies.
    rejected = materialize(
        validated.where("reason = 'deleted_product'").select("fetch_id", "reason")
    )
    return validated, union_all(
        [decoded, materialize(skew_join(responses, rejected, "fetch_id", "inner"))]
    )


def _stage_catalog(
    store: Store, docs: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Stage products, variants and media. Return each listed variant's ids and ``is_own`` ownership flag."""
    upserts.stage_products(store, docs, products)

    def stage_variants() -> DataFrame:
        ownership = upserts.resolve_variant_ownership(store, docs, variants)
        upserts.stage_variants(store, ownership, variants)
        return ownership

    ownership, *_ = run_concurrently(
        store.spark,
        stage_variants,
        lambda: upserts.stage_children(store, "images", normalize.extract_images(docs)),
        lambda: upserts.stage_children(store, "videos", normalize.extract_videos(docs)),
    )
    staged_ids = (
        store.last_written("variants")
        .groupBy("external_id")
        .agg(F.min("id").alias("id"))
    )
    return ownership.join(staged_ids, "external_id", "left").selectExpr(
        *changes.VARIANT_KEY_COLUMNS,
        "product_id",
        "coalesce(id, known_id) AS variant_id",
        "NOT is_refused AS is_own",
    )


def _stage_attributes(store: Store, docs: DataFrame) -> DataFrame:
    """Stage upserts for attributes and their values, and return the attribute usages."""
    usages = materialize(normalize.extract_attribute_usages(docs))
    run_concurrently(
        store.spark,
        lambda: upserts.stage_upsert(store, "attributes", normalize.attributes(usages)),
        lambda: upserts.stage_upsert(
            store, "attribute_values", normalize.extract_attribute_values(usages)
        ),
    )
    return usages


def _stage_outcomes(
    store: Store, decoded: DataFrame, products: DataFrame, variants: DataFrame
) -> DataFrame:
    """Stage each response's outcome relative to the pre-run catalog, and return the detected variant changes."""
    observations = normalize.extract_variant_observations(filter_accepted(decoded))
    variant_changes = track_variants(
        store, observations, changes.get_stored_states(products, variants)
    )
    change_counts = variant_changes.groupBy("fetch_id").agg(
        F.expr("count_if(previous_price != new_price) AS price_changes"),
        F.expr("count_if(previous_stock != new_stock) AS stock_changes"),
    )
    external_id = F.expr(
        "IF(reason IN ('http_error', 'malformed', 'missing_id'), NULL, id) AS external_id"
    )
    responses = decoded.select(
        *CRAWL_ORDER, external_id, "name", "url", "reason"
    ).distinct()
    first_fetch_id = F.min_by("fetch_id", F.struct(*CRAWL_ORDER)).alias("fetch_id")
    first_fetches = (
        filter_accepted(decoded)
        .groupBy(F.col("id").alias("external_id"))
        .agg(first_fetch_id)
    )
    inserts = first_fetches.join(products, "external_id", "left_anti").selectExpr(
        "fetch_id", "'inserted' AS insertion"
    )
    outcomes = (
        responses.join(inserts, "fetch_id", "left")
        .join(change_counts, "fetch_id", "left")
        .withColumn("outcome", F.coalesce("reason", "insertion", F.lit("updated")))
        .fillna({"price_changes": 0, "stock_changes": 0})
    )
    store.stage(append={OUTCOMES_TABLE: outcomes.drop("reason", "insertion")})
    return variant_changes


def _stage_links(
    store: Store, docs: DataFrame, attribute_usages: DataFrame, variant_ids: DataFrame
) -> None:
    """Stage new links. Link tables are append-only: omitting a link from a document does not delete it."""
    usages = attribute_usages.withColumnsRenamed(
        {
            "attribute_id": "attribute_external_id",
            "value_key": "attribute_value_external_id",
        }
    )
    attribute_ids = upserts.select_id_mapping(
        store.last_written("attributes"), "attribute"
    )
    value_ids = upserts.select_id_mapping(
        store.last_written("attribute_values"), "attribute_value"
    )
    product_usages = upserts.with_product_ids(
        store, usages.where("variant_external_id IS NULL")
    )
    product_usages = product_usages.join(attribute_ids, "attribute_external_id")
    attribute_value_pairs = usages.select(
        "attribute_external_id", "attribute_value_external_id"
    ).distinct()
    variant_usages = usages.join(variant_ids, list(changes.VARIANT_KEY_COLUMNS)).select(
        "variant_id", "attribute_value_external_id"
    )
    relations = normalize.extract_relations(docs).where("target IS NOT NULL")
    relations = relations.selectExpr(
        "source AS product_external_id", "target AS related_external_id"
    )
    links = {
        "product_attributes": product_usages.select(
            "product_id", "attribute_id"
        ).distinct(),
        "product_attribute_values": product_usages.withColumnRenamed(
            "attribute_value", "value"
        ),
        "attribute_value_links": attribute_value_pairs.join(
            value_ids, "attribute_value_external_id"
        ).join(attribute_ids, "attribute_external_id"),
        "variant_attribute_values": variant_usages.distinct().join(
            value_ids, "attribute_value_external_id"
        ),
        "product_relations": upserts.with_product_ids(store, relations),
    }
    parent_ids = {
        "product_id": upserts.select_id_mapping(
            store.last_written("products"), "product"
        ),
        "variant_id": upserts.select_id_mapping(
            store.last_written("variants"), "variant"
        ),
        "attribute_value_id": value_ids,
    }

    def stage_new_links(table: str, rows: DataFrame) -> None:
        if store.has(table):
            foreign_key = next(
                column for column in parent_ids if column in LINK_SCHEMAS[table].names
            )
            rows = rows.join(
                store.read(table, among=parent_ids[foreign_key].select(foreign_key)),
                LINK_SCHEMAS[table].names,
                "left_anti",
            )
        store.stage(append={table: rows})

    run_concurrently(
        store.spark, *(partial(stage_new_links, *link) for link in links.items())
    )


def _build_history_rows(
    store: Store, variant_changes: DataFrame, variant_ids: DataFrame
) -> Tables:
    # Consumers sort a product's history by timestamp and id, so ids must break timestamp ties in crawl order.
    variant_changes = assign_surrogate_ids(
        variant_changes,
        0,
        ["product_external_id", "changed_at"],
        ["fetch_id", "position"],
    )
    timestamps = dict.fromkeys(("created_at", "updated_at"), F.col("changed_at"))
    variant_changes = materialize(
        variant_changes.join(variant_ids, list(changes.VARIANT_KEY_COLUMNS)).drop(
            *changes.VARIANT_KEY_COLUMNS
        )
    ).withColumns(timestamps)

    def offset_ids(table: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn("id", F.col("id") + store.highest_id(table))

    prices = offset_ids("price_histories", changes.price_changes(variant_changes))
    stocks = offset_ids("stock_histories", changes.get_stock_changes(variant_changes))
    int_quantity = F.col("change_quantity").try_cast("int")
    oversized = stocks.where(int_quantity.isNull()).selectExpr(
        "id", "change_quantity", "'beyond_int' AS reason"
    )
    return {
        "price_histories": prices,
        "stock_histories": stocks.withColumn("change_quantity", int_quantity),
        PRICE_SOURCES_TABLE: prices.select("id", "fetch_id", "product_id"),
        OVERSIZED_STOCK_CHANGES_TABLE: oversized,
    }


def _select_update_events(docs: DataFrame) -> DataFrame:
    return docs.select("id", "name", "isInStock", *CRAWL_ORDER).distinct()


def _update_fields() -> list[Column]:
    return [
        F.col("name"),
        F.col("isInStock").alias("is_active"),
        F.col("fetched_at").alias("last_updated"),
    ]


def _update_payload() -> Column:
    return json.encode(F.col("id").alias("external_id"), *_update_fields())


def _build_update_records(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return to_outbox_records(
        docs,
        UPDATES_TOPIC,
        F.col("id"),
        _update_payload(),
        F.col("fetched_at"),
        *extra_cols,
    )
