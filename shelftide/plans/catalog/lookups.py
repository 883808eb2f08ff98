"""Product detail lookups by external id against the ingested catalog tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators.joins import skew_join
from shelftide.plans.crawl.ingest import ingest
from shelftide.sources.requests import select_route_requests
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live

_PRODUCT_COLUMNS = "name description url is_active rating rating_count favorite_count comment_count last_updated".split()
_VARIANT_COLUMNS = "price original_price discount_rate stock_count is_active available max_months bank_options".split()


def product_lookup(
    spark: SparkSession, source: str, external_ids: Sequence[str] = ()
) -> DataFrame:
    """Return a denormalized record for each live product in ``external_ids``.

    The id filter is pushed down to the scans of the product and child tables. On a compacted store, every
    scan is pruned to the buckets or row groups that can contain a match. The store is not modified.
    """
    store = Store(spark, source)
    products = materialize(
        store.live("products").where(F.col("external_id").isin(*external_ids))
    )
    product_ids = [row.id for row in products.select("id").take(len(external_ids))]
    return _build_product_details(
        store, products, F.col("product_id").isin(product_ids)
    )


def product_lookup_job(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest new product responses, then resolve every logged product request against the updated tables.

    Requests that match no live product keep their ids and have null product details.
    """
    store = Store.for_job(spark, source, target)
    ingest(store, store.read("crawl_responses"))
    requests = materialize(
        select_route_requests(store.read("api_requests"), "get_product").select(
            "request_id", "external_id"
        )
    )
    requested = store.live("products").join(
        requests.select("external_id").distinct(), "external_id", "left_semi"
    )
    details = _build_product_details(store, materialize(requested), F.lit(True))
    results = skew_join(
        requests, details.withColumn("is_found", F.lit(True)), "external_id"
    ).fillna({"is_found": False})
    return results.select("request_id", "external_id", "is_found", *details.columns[1:])


def _build_product_details(
    store: Store, products: DataFrame, product_filter: Column
) -> DataFrame:
    """Denormalize ``products``, filtering and aggregating each child table before joining to avoid fan-out."""
    products = products.withColumnRenamed("id", "product_id")

    def filter_to_products(df: DataFrame) -> DataFrame:
        return df.where(product_filter).join(products, "product_id", "left_semi")

    def read_dimension(
        table: str, entity: str, join_key: str, *fields: str
    ) -> DataFrame:
        df = _read_live_candidates(
            store, table, products, f"{entity}_{join_key} AS {join_key}"
        )
        return df.select(
            F.col(join_key).alias(f"{entity}_{join_key}"),
            F.struct("external_id", *fields).alias(entity),
        )

    relations = filter_to_products(store.read("product_relations"))
    related = _read_live_candidates(
        store, "products", relations, "related_external_id AS external_id"
    )
    related = related.selectExpr("external_id AS related_external_id")
    array_specs = {
        "images": (
            filter_to_products(store.live("images")),
            F.struct("external_id", "url", "is_main"),
        ),
        "videos": (
            filter_to_products(store.live("videos")),
            F.struct("external_id", "url"),
        ),
        "variants": (
            _with_value_keys(store, filter_to_products(store.live("variants"))),
            F.struct(
                "external_id", *_VARIANT_COLUMNS, _coalesce_empty_array("value_keys")
            ),
        ),
        "attributes": (
            _resolve_attributes(
                store, filter_to_products(store.read("product_attribute_values"))
            ),
            F.struct("external_id", "name", "attribute_values"),
        ),
        "related_ids": (
            relations.join(related, "related_external_id", "left_semi"),
            F.col("related_external_id"),
        ),
    }
    details = products.join(
        read_dimension("categories", "category", "id", "name", "level", "is_active"),
        "category_id",
        "left",
    )
    brands = read_dimension(
        "brands", "brand", "external_id", "name", "logo_url", "is_active"
    )
    sellers = read_dimension(
        "sellers",
        "seller",
        "external_id",
        "name",
        "rating",
        "positive_ratio",
        "is_active",
    )
    details = skew_join(
        skew_join(details, brands, "brand_external_id"), sellers, "seller_external_id"
    )
    for name, (child_df, element) in array_specs.items():
        details = details.join(
            child_df.groupBy("product_id").agg(_collect_sorted(element, name)),
            "product_id",
            "left",
        )
    return details.select(
        "external_id",
        *_PRODUCT_COLUMNS,
        "category",
        "brand",
        "seller",
        *map(_coalesce_empty_array, array_specs),
    )


def _with_value_keys(store: Store, variants: DataFrame) -> DataFrame:
    variants = variants.withColumnRenamed("id", "variant_id")
    links = store.read("variant_attribute_values", among=variants.select("variant_id"))
    values = _read_live_candidates(
        store, "attribute_values", links, "attribute_value_id AS id"
    )
    values = values.selectExpr("id AS attribute_value_id", "external_id AS value_key")
    keys_by_variant = skew_join(links, values, "attribute_value_id", "inner").groupBy(
        "variant_id"
    )
    return variants.join(
        keys_by_variant.agg(_collect_sorted(F.col("value_key"), "value_keys")),
        "variant_id",
        "left",
    )


def _resolve_attributes(store: Store, links: DataFrame) -> DataFrame:
    values = links.groupBy("product_id", "attribute_id").agg(
        _collect_sorted(F.col("value"), "attribute_values")
    )
    attributes = _read_live_candidates(store, "attributes", links, "attribute_id AS id")
    return skew_join(
        values,
        attributes.withColumnRenamed("id", "attribute_id"),
        "attribute_id",
        "inner",
    )


def _read_live_candidates(
    store: Store, table: str, referencing_df: DataFrame, key: str
) -> DataFrame:
    return live(store.candidates(table, referencing_df.selectExpr(key)))


def _collect_sorted(element: Column, alias: str) -> Column:
    return F.sort_array(F.collect_list(element)).alias(alias)


def _coalesce_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array()).alias(column)
