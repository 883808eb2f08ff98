"""Normalize the marketplace's nested JSON into flat entity rows.

A *document* is a successful product response that parses and has a product id. Functions that
return an entity produce one row per external id with its latest values. ``created_at`` and
``updated_at`` are its first and last fetch times, and ``last_seen`` identifies the latest response
that contained it. Results do not depend on duplicate rows or input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.functions.text import attribute_value_key
from shelftide.operators.catalog import get_active_products
from shelftide.sources.responses import CRAWL_ORDER, decode_valid_responses

_ITEM_ORDER = (*CRAWL_ORDER, "position")


def documents(responses: DataFrame) -> DataFrame:
    """Return the valid product documents in a crawl log."""
    return decode_valid_responses(responses, "product")


def product_fields() -> list[Column]:
    """Return the expressions that map document fields to product columns."""
    return [
        F.col("name"),
        F.col("description"),
        F.col("url"),
        F.col("isInStock").alias("is_active"),
        F.col("categoryId").alias("category_external_id"),
        F.col("brandId").alias("brand_external_id"),
        F.col("sellerId").alias("seller_external_id"),
        F.col("rating"),
        F.col("ratingCount").alias("rating_count"),
        F.col("favoriteCount").alias("favorite_count"),
        F.col("commentCount").alias("comment_count"),
    ]


def extract_products(docs: DataFrame) -> DataFrame:
    """Return the latest record for each product."""
    latest = _latest_per_key(docs, [F.col("id").alias("external_id")], product_fields())
    return latest.withColumn("last_updated", F.col("updated_at"))


def extract_brands(docs: DataFrame) -> DataFrame:
    """Return the latest record for each brand, with the number of products that ever referenced it."""
    fields = F.col("brandName").alias("name"), F.col("brandLogoUrl").alias("logo_url")
    return _extract_referenced_entities(docs, "brandId", *fields)


def extract_sellers(docs: DataFrame) -> DataFrame:
    """Return the latest record for each seller, with the number of products that ever referenced it."""
    return _extract_referenced_entities(
        docs,
        "sellerId",
        F.col("sellerName").alias("name"),
        F.col("sellerRating").alias("rating"),
        F.col("positiveRatio").alias("positive_ratio"),
    )


def category_stubs(docs: DataFrame, categories: DataFrame) -> DataFrame:
    """Return level-0 placeholder rows for referenced categories that are missing from the category table."""
    referenced = _extract_referenced_entities(
        docs, "categoryId", F.col("categoryName").alias("name")
    )
    return referenced.withColumn("level", F.lit(0)).join(
        categories, "external_id", "left_anti"
    )


def extract_categories(category_lists: DataFrame) -> DataFrame:
    """Return the latest record for each category. Category lists have no descriptions, so that column is empty."""
    fields = [
        "item.name",
        "item.level",
        F.col("item.parentId").cast("string").alias("parent_external_id"),
    ]
    key = F.col("item.id").cast("string").alias("external_id")
    latest = _latest_per_key(
        _explode_items(category_lists, "categories"), [key], fields, _ITEM_ORDER
    )
    return latest.withColumns({"description": F.lit(""), "is_active": F.lit(True)})


def listed_product_ids() -> Column:
    """Return the distinct, non-empty product ids of a category listing."""
    return F.array_remove(F.array_distinct("products.id"), "")


def extract_images(docs: DataFrame) -> DataFrame:
    """Return the latest record for each image, assigned to the product that listed it most recently."""
    return _extract_media(
        docs, "images", "item.url", F.col("item.isMain").alias("is_main")
    )


def extract_videos(docs: DataFrame) -> DataFrame:
    """Return the latest record for each video, assigned to the product that listed it most recently."""
    return _extract_media(docs, "videos", "item.url")


def extract_variants(docs: DataFrame) -> DataFrame:
    """Return the latest record per product and variant, with the response it was ``first_seen`` in."""
    fields = [
        "item.price",
        F.col("item.originalPrice").alias("original_price"),
        F.col("item.discountRate").alias("discount_rate"),
        F.col("item.stockCount").alias("stock_count"),
        F.col("item.isInStock").alias("is_active"),
        F.col("installmentCount").alias("max_months"),
    ]
    key = [
        F.col("id").alias("product_external_id"),
        F.col("item.id").alias("external_id"),
    ]
    first_seen = F.min(F.struct(*CRAWL_ORDER)).alias("first_seen")
    latest = _latest_per_key(
        _explode_items(docs, "variants").where("item.id != ''"),
        key,
        fields,
        _ITEM_ORDER,
        [first_seen],
    )
    return latest.withColumns(
        {"available": F.col("max_months") > 0, "bank_options": F.lit(0)}
    )


def extract_variant_observations(docs: DataFrame) -> DataFrame:
    """Return the price and stock of each variant in each document."""
    entries = _explode_items(
        docs.withColumn("entries", _variant_entries("price", "stockCount")), "entries"
    )
    return entries.where("item.id != ''").select(
        F.col("id").alias("product_external_id"),
        F.col("item.id").alias("variant_external_id"),
        *CRAWL_ORDER,
        "position",
        F.col("item.price").alias("new_price"),
        F.col("item.stockCount").alias("new_stock"),
    )


def extract_attribute_usages(docs: DataFrame) -> DataFrame:
    """Return one row per product, variant and attribute value. The variant is null for product-level attributes.

    ``naming`` holds the attribute name from the latest usage. Its maximum over any set of rows gives
    the preferred name: product-level names take precedence over variant-level ones, then newer over older.
    """
    product_entry = F.struct(F.lit(None).cast("string").alias("id"), "attributes")
    entries = _explode_items(
        docs.withColumn(
            "entries", F.concat(F.array(product_entry), _variant_entries("attributes"))
        ),
        "entries",
    )
    attribute_owners = entries.where("position = 0 OR item.id != ''").select(
        F.col("id").alias("product_external_id"),
        F.col("item.id").alias("variant_external_id"),
        "item.attributes",
        *CRAWL_ORDER,
    )
    name_precedence = F.struct(
        F.col("variant_external_id").isNull().alias("is_own"), *_ITEM_ORDER, "item.name"
    )
    return (
        _explode_items(attribute_owners, "attributes")
        .where("item.id != ''")
        .groupBy(
            "product_external_id",
            "variant_external_id",
            F.col("item.id").alias("attribute_id"),
            F.col("item.value").alias("attribute_value"),
        )
        .agg(F.max(name_precedence).alias("naming"), *_audit_timestamps())
        .withColumn(
            "value_key",
            attribute_value_key(F.col("attribute_id"), F.col("attribute_value")),
        )
    )


def attributes(usages: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_attribute_usages` by attribute. Only product-level usages set ``last_seen``."""
    last_seen = F.expr(
        "max(IF(naming.is_own, struct(naming.fetched_at, naming.fetch_id), NULL)) AS last_seen"
    )
    return usages.groupBy(F.col("attribute_id").alias("external_id")).agg(
        F.max("naming")["name"].alias("name"),
        last_seen,
        *_audit_timestamps("created_at", "updated_at"),
    )


def extract_attribute_values(usages: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_attribute_usages` by attribute value."""
    last_seen = F.expr("max(struct(naming.fetched_at, naming.fetch_id)) AS last_seen")
    return usages.groupBy(F.col("value_key").alias("external_id")).agg(
        F.max("attribute_value").alias("value"),
        last_seen,
        *_audit_timestamps("created_at", "updated_at"),
    )


def extract_relations(docs: DataFrame) -> DataFrame:
    """Return one row per product (``source``) and related product (``target``), with the time it was last seen.

    Self-references are excluded. Every product also gets a row with a null target, so products
    without relations still appear.
    """
    related_ids = F.array_except("relatedProductIds", F.array(F.lit(""), "id"))
    edges = docs.select(
        "id",
        "fetched_at",
        F.explode(F.array_append(related_ids, F.lit(None))).alias("target"),
    )
    return edges.groupBy(F.col("id").alias("source"), "target").agg(
        F.max("fetched_at").alias("last_seen_at")
    )


def resolve_related_products(docs: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Resolve :func:`extract_relations` to the ``product_id`` and ``related_product_id`` of active stored products."""
    sources = get_active_products(stored_products, F.col("external_id").alias("source"))
    targets = sources.toDF("related_product_id", "target")
    return (
        extract_relations(docs)
        .join(sources, "source")
        .join(targets, "target")
        .drop("source", "target")
    )


def _explode_items(df: DataFrame, array_col: str) -> DataFrame:
    # A non-outer explode makes Spark evaluate the array a second time to check whether it is empty.
    return df.select(
        "*", F.posexplode_outer(array_col).alias("position", "item")
    ).where("position IS NOT NULL")


def _variant_entries(*fields: str) -> Column:
    """Return each variant's ``id`` and given fields. Duplicate ids are set to '', except for the last occurrence."""

    def mask_duplicate_ids(sorted_ids: Column) -> Column:
        def mask_if_duplicate(entry: Column, i: Column) -> Column:
            is_duplicate = entry.id == F.get(sorted_ids, i + 1).id
            return F.struct(
                entry.position, F.when(is_duplicate, "").otherwise(entry.id).alias("id")
            )

        return F.transform(sorted_ids, mask_if_duplicate)

    ids = F.col("variants.id")
    sorted_ids = F.sort_array(
        F.transform(
            ids,
            lambda variant_id, i: F.struct(variant_id.alias("id"), i.alias("position")),
        )
    )
    # Pass the sorted array as a lambda argument so it is sorted once rather than on every access.
    masked_ids = F.sort_array(F.transform(F.array(sorted_ids), mask_duplicate_ids)[0])[
        "id"
    ]
    # Lambdas are interpreted rather than code-generated, so only run them on documents with duplicate ids.
    deduplicated_ids = F.when(
        F.size(F.array_distinct(ids)) < F.size(ids), masked_ids
    ).otherwise(ids)
    return F.arrays_zip(
        deduplicated_ids.alias("id"),
        *(F.col(f"variants.{field}").alias(field) for field in fields),
    )


def _extract_media(docs: DataFrame, array_col: str, *fields: str | Column) -> DataFrame:
    product_external_id = F.col("id").alias("product_external_id")
    media = _explode_items(docs, array_col).where("item.id != ''")
    return _latest_per_key(
        media,
        [F.col("item.id").alias("external_id")],
        [product_external_id, *fields],
        _ITEM_ORDER,
    )


def _extract_referenced_entities(
    docs: DataFrame, id_field: str, *fields: Column
) -> DataFrame:
    product_count = F.count_distinct("id").alias("product_count")
    docs_with_id = docs.where(F.col(id_field) != "")
    latest = _latest_per_key(
        docs_with_id,
        [F.col(id_field).alias("external_id")],
        fields,
        also=[product_count],
    )
    return latest.withColumn("is_active", F.lit(True))


def _latest_per_key(
    df: DataFrame,
    key: Sequence[Column],
    fields: Sequence[str | Column],
    order_by: Sequence[str] = CRAWL_ORDER,
    also: Sequence[Column] = (),
) -> DataFrame:
    latest = F.max_by(
        F.struct(*fields, F.struct(*CRAWL_ORDER).alias("last_seen")),
        F.struct(*order_by),
    ).alias("_last")
    return (
        df.groupBy(*key)
        .agg(latest, *_audit_timestamps(), *also)
        .select("*", "_last.*")
        .drop("_last")
    )


def _audit_timestamps(
    created_col: str = "fetched_at", updated_col: str = "fetched_at"
) -> list[Column]:
    return [
        F.min(created_col).alias("created_at"),
        F.max(updated_col).alias("updated_at"),
    ]
