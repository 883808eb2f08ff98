"""Single-entity upsert jobs from the crawl log into a store, and their shared staging steps.

Each job is a function of the full log, so reruns are idempotent. They do not record history;
use :func:`~shelftide.plans.crawl.ingest.product_crawl_ingest` for that, either before or after these jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelftide.operators import normalize
from shelftide.operators.catalog import get_deleted_product_ids
from shelftide.operators.changes import VARIANT_KEY_COLUMNS, get_stored_states
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.merge import (
    upsert_rows,
    with_untouched_rows,
    assign_surrogate_ids,
)
from shelftide.plans.crawl.tracking import stage_history_baseline
from shelftide.sources.scratch import materialize, materialize_all
from shelftide.sources.store import Store

REJECTED_VARIANTS_TABLE = "refused_variants"


def product_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert products from their latest documents. Returns every product with its upsert outcome."""
    store = Store.for_job(spark, source, target)
    merged = with_untouched_rows(
        store.read("products"),
        materialize(stage_products(store, _load_valid_documents(store))),
    )
    store.commit()
    return _with_external_id(merged, store, "categories", "category").select(
        "external_id",
        "stored_id",
        "outcome",
        "name",
        "description",
        "url",
        "is_active",
        "category_external_id",
        "brand_external_id",
        "seller_external_id",
        "rating",
        "rating_count",
        "favorite_count",
        "comment_count",
        "created_at",
        "last_updated",
    )


def variant_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert variants and their products. Returns every stored or crawled variant that has a product.

    Variants no longer listed in the documents are left unchanged, since they may reappear. A variant
    whose id belongs to another product is marked ``refused`` and quarantined to keep external ids unique.
    """
    store = Store.for_job(spark, source, target)
    docs = _load_valid_documents(store, "variants")
    stored = store.read("variants")
    states = get_stored_states(store.read("products"), stored)
    stage_products(store, docs)
    matched_variants = materialize(
        store.read("variants", tracked=True, among=extract_variant_ids(docs).distinct())
    )
    resolved_variants = resolve_variant_ownership(store, docs, matched_variants)
    stage_history_baseline(store, resolved_variants, states)
    upserted = materialize(stage_variants(store, resolved_variants, matched_variants))
    store.commit()
    merged = _with_external_id(
        with_untouched_rows(stored, upserted), store, "products", "product"
    )
    # An orphaned soft-deleted variant stays orphaned, but is reported under the product that listed it.
    merged = merged.withColumn(
        "product_external_id",
        F.coalesce("product_external_id", "incoming.product_external_id"),
    )
    rejected = resolved_variants.where("is_refused").withColumn(
        "outcome", F.lit("refused")
    )
    return union_all(
        [merged.where("product_external_id IS NOT NULL"), rejected]
    ).select(
        "product_external_id",
        F.col("external_id").alias("variant_external_id"),
        "stored_id",
        "outcome",
        "price",
        "original_price",
        "discount_rate",
        "stock_count",
        "is_active",
        "available",
        "max_months",
        "bank_options",
    )


def image_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert images and their products. Returns every image with its upsert outcome."""
    store = Store.for_job(spark, source, target)
    docs = _load_valid_documents(store, "images")
    stored = store.read("images")
    stage_products(store, docs)
    merged = with_untouched_rows(
        stored,
        materialize(stage_children(store, "images", normalize.extract_images(docs))),
    )
    store.commit()
    return _with_external_id(merged, store, "products", "product").select(
        "external_id", "stored_id", "outcome", "product_external_id", "url", "is_main"
    )


def select_id_mapping(entities: DataFrame, prefix: str) -> DataFrame:
    """Select ``id`` and ``external_id`` as ``{prefix}_id`` and ``{prefix}_external_id``."""
    return entities.select(
        F.col("id").alias(f"{prefix}_id"),
        F.col("external_id").alias(f"{prefix}_external_id"),
    )


def stage_upsert(
    store: Store, table: str, incoming: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Stage an upsert of ``incoming``, writing only the affected rows. Returns those rows with their outcome.

    If ``stored`` is not provided, the existing rows are looked up by external id.
    """
    # The incoming rows are reused, and knowing their small size lets Spark avoid shuffling the stored rows.
    incoming = materialize(incoming) if store.has(table) else incoming
    if stored is None:
        stored = store.read(table, tracked=True, among=incoming.select("external_id"))
    upserted = upsert_rows(stored, incoming, ["external_id"], store.highest_id(table))
    store.stage(change={table: upserted})
    return upserted


def stage_products(
    store: Store, docs: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Stage the products in ``docs`` and stubs for unknown categories. Returns the products with their outcome."""
    stubs = normalize.category_stubs(docs, store.read("categories")).drop("last_seen")
    store.stage(
        append={
            "categories": assign_surrogate_ids(
                stubs, store.highest_id("categories"), ["external_id"]
            )
        }
    )
    products = normalize.extract_products(docs).join(
        select_id_mapping(store.read("categories"), "category"),
        "category_external_id",
        "left",
    )
    return stage_upsert(store, "products", products, stored)


def stage_children(store: Store, table: str, incoming: DataFrame) -> DataFrame:
    """Run :func:`stage_upsert` for child rows of the most recently staged products."""
    return stage_upsert(store, table, with_product_ids(store, incoming))


def with_product_ids(store: Store, df: DataFrame) -> DataFrame:
    """Add ``product_id`` by joining to the most recently staged products on external id.

    If a later export duplicates a product already inserted by a crawl, the exported product takes precedence.
    """
    products = store.last_written("products").groupBy(
        F.col("external_id").alias("product_external_id")
    )
    return df.join(products.agg(F.min("id").alias("product_id")), "product_external_id")


def extract_variant_ids(docs: DataFrame) -> DataFrame:
    """Return the ``external_id`` of every variant in each document."""
    return docs.select(F.explode("variants.id").alias("external_id"))


def resolve_variant_ownership(
    store: Store, docs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the latest record per staged product and variant, flagging ownership conflicts as ``is_refused``.

    A variant id is owned by its existing product in ``stored``, falling back to the product that
    listed it first. ``known_id`` is the id of the stored variant, regardless of its owner.
    """
    incoming = with_product_ids(store, normalize.extract_variants(docs)).withColumn(
        "variant_external_id", F.col("external_id")
    )
    # Products are bucketed by external id, so limit lookups by id to the few owners that were not just staged.
    staged_products = store.last_written("products")
    unstaged_owner_ids = (
        stored.selectExpr("product_id AS id")
        .distinct()
        .join(staged_products, "id", "left_anti")
    )
    products = staged_products.unionByName(
        store.read("products", among=unstaged_owner_ids)
    )
    stored_owners = stored.join(
        products.selectExpr("id AS product_id", "external_id AS stored_owner"),
        "product_id",
        "left",
    )
    incoming, stored_owners = materialize_all(
        incoming, stored_owners.select("external_id", "id", "stored_owner")
    )
    owner = F.coalesce(
        F.min("stored_owner"), F.min_by("product_external_id", "first_seen")
    ).alias("owner")
    owners = (
        union_all([stored_owners, incoming])
        .groupBy("external_id")
        .agg(owner, F.min("id").alias("known_id"))
    )
    resolved_variants = skew_join(incoming, owners, "external_id").withColumn(
        "is_refused", F.expr("product_external_id != owner")
    )
    return materialize(resolved_variants.drop("owner", "first_seen"))


def stage_variants(
    store: Store, resolved_variants: DataFrame, stored: DataFrame
) -> DataFrame:
    """Stage the variants accepted by :func:`resolve_variant_ownership` and quarantine the rest.

    Returns the accepted variants with their outcome.
    """
    upserted = upsert_rows(
        stored,
        resolved_variants.where("NOT is_refused"),
        ["external_id"],
        store.highest_id("variants"),
    )
    rejected = resolved_variants.where("is_refused").selectExpr(
        *VARIANT_KEY_COLUMNS, "last_seen.*", "'belongs_to_other_product' AS reason"
    )
    rejected = store.unseen(rejected, REJECTED_VARIANTS_TABLE, VARIANT_KEY_COLUMNS)
    store.stage(
        change={"variants": upserted}, append={REJECTED_VARIANTS_TABLE: rejected}
    )
    return upserted


def _load_valid_documents(store: Store, *array_columns: str) -> DataFrame:
    docs = normalize.documents(store.read("crawl_responses"))
    unused_columns = [
        field.name
        for field in docs.schema
        if isinstance(field.dataType, ArrayType) and field.name not in array_columns
    ]
    # Materialize the deleted ids so Spark knows they are small and avoids shuffling the documents.
    deleted_ids = materialize(get_deleted_product_ids(store.read("products"), "id"))
    return materialize(docs.drop(*unused_columns).join(deleted_ids, "id", "left_anti"))


def _with_external_id(
    merged: DataFrame, store: Store, parent_table: str, prefix: str
) -> DataFrame:
    """Fill in the parent's external id for rows outside the upsert, which only have its surrogate id."""
    column = f"{prefix}_external_id"
    id_mapping = select_id_mapping(store.read(parent_table), prefix).withColumnRenamed(
        column, "_stored"
    )
    return merged.join(id_mapping, f"{prefix}_id", "left").withColumn(
        column, F.coalesce(column, "_stored")
    )
