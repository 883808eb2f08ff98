"""Migrate database exports into a self-contained store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators.joins import union_all
from shelftide.session import run_concurrently
from shelftide.sources.exports import validate_keys, has_generated_id
from shelftide.sources.schemas import (
    ENTITY_SCHEMAS,
    EXPORTED_SCHEMAS,
    GENERATED_ID_RANGE,
    UNIQUE_COLUMNS,
)
from shelftide.sources.store import Store, no_rows


def store_migration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy each missing entity table from the export into the store's layout, or create it empty.

    Columns missing from the export are set to null. If any id, external id or email is null or
    duplicated, nothing is written. Returns each entity table's row counts and maximum id, read from the store.
    """
    store = Store.for_job(spark, source, target)
    _copy_missing_entities(store, list(ENTITY_SCHEMAS), UNIQUE_COLUMNS)
    return union_all(
        store.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("deleted_at").isNull()).alias("live_rows"),
            F.max("id").alias("max_id"),
        )
        for name in ENTITY_SCHEMAS
    )


def export_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert a full or partial export into a store by id, making its entity tables independent of any export.

    An exported row replaces the stored version unless a job updated it more recently. Rows missing
    from the export are retained, and rows added by jobs use a reserved id range. Null or duplicate
    ids are rejected, and the merge is idempotent. Returns each table's size, along with counts of
    exported rows ``inserted`` and ``replaced``, rows ``kept`` from earlier exports and rows
    ``added`` by jobs.
    """
    store = Store.for_job(spark, source, target)
    export = Store(spark, source)
    _copy_missing_entities(store, list(EXPORTED_SCHEMAS), ["id"])

    def summarize_merge(name: str) -> DataFrame:
        exported = (
            export.read(name)
            if export.has(name)
            else no_rows(spark, EXPORTED_SCHEMAS[name])
        )
        joined = store.read(name).join(
            exported.selectExpr("id", "true AS is_given"), "id", "left"
        )
        inserted, replaced = (
            export.origin(name)
            and store.merge_receipt(name)
            or (F.count("is_given"), 0)
        )
        return joined.agg(
            F.lit(name).alias("table_name"),
            F.lit(inserted).cast("bigint").alias("inserted"),
            F.lit(replaced).cast("bigint").alias("replaced"),
            F.count_if(F.isnull("is_given") & ~has_generated_id()).alias("kept"),
            F.count_if(has_generated_id()).alias("added"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.isnull("deleted_at")).alias("live_rows"),
        )

    return union_all(map(summarize_merge, EXPORTED_SCHEMAS))


def _copy_missing_entities(
    store: Store, entities: Sequence[str], unique_columns: Sequence[str]
) -> None:
    """Copy into the store the entity tables that are missing or still read from an export."""
    tables_to_copy = [
        name
        for name in entities
        if not store.has(name) or store.origin(name) in store.folders(name)
    ]
    if tables_to_copy:
        validate_keys(
            {
                name: store.read(name).where(_is_from_export(store, name))
                for name in tables_to_copy
            },
            unique_columns,
        )
        run_concurrently(
            store.spark, *(partial(store.compact, name) for name in tables_to_copy)
        )
        store.commit()


def _is_from_export(store: Store, name: str) -> Column:
    return F.col("id").isNull() | ~F.col("id").between(
        GENERATED_ID_RANGE.start + 1, store.highest_id(name)
    )
