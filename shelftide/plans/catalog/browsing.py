"""Catalog browsing queries. Logged API requests are resolved in a single batch against the stored state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.measures import is_true
from shelftide.operators import normalize, paging
from shelftide.operators.catalog import (
    get_followers,
    get_active_products,
    get_active_users,
)
from shelftide.operators.joins import filter_by_ids, skew_join, union_all
from shelftide.sources.requests import select_route_requests
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live


def category_directory(spark: SparkSession, source: str) -> DataFrame:
    """Return each live category with its parent name and child ids."""
    categories = Store(spark, source).live("categories")
    parents = categories.select(
        F.col("id").alias("parent_id"), F.col("name").alias("parent_name")
    )
    children = categories.where("parent_id IS NOT NULL").selectExpr(
        "id AS child", "parent_id AS id"
    )
    children = children.groupBy("id").agg(
        F.sort_array(F.collect_list("child")).alias("child_ids")
    )
    return (
        categories.join(parents, "parent_id", "left")
        .join(children, "id", "left")
        .select(
            F.col("id").alias("category_id"),
            "external_id",
            "name",
            "level",
            "is_active",
            "parent_name",
            _coalesce_empty_array("child_ids"),
        )
    )


def catalog_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each category or product lookup request by external id."""
    store = Store(spark, source)
    tables = {"get_category": "categories", "get_product": "products"}
    entities = union_all(
        store.live(table).select(
            F.lit(route).alias("route"),
            "external_id",
            F.col("id").alias("entity_id"),
            "name",
        )
        for route, table in tables.items()
    )
    results = select_route_requests(store.read("api_requests"), *tables).join(
        entities, ["route", "external_id"], "left"
    )
    return results.select(
        "request_id",
        "route",
        F.col("entity_id").isNotNull().alias("is_found"),
        "entity_id",
        "name",
    )


def product_list_pages(spark: SparkSession, source: str) -> DataFrame:
    """Return a page of products for each list request, filtered by category, brand or active flag and ordered by id."""
    store = Store(spark, source)
    return paginate_product_lists(
        select_route_requests(store.read("api_requests"), "list_products"),
        store.read("products"),
    )


def paginate_product_lists(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Compute :func:`product_list_pages` for the given requests."""
    # The ``selection`` struct holds one value per filter, with null as a wildcard.
    filter_columns = ["category_id", "brand_external_id", "is_active"]
    filter_values = [
        F.col("category_id"),
        F.nullif("brand_param", F.lit("")),
        F.nullif("active_param", F.lit("")) == "true",
    ]
    requests = requests.select(
        "request_id",
        F.struct(
            *(value.alias(name) for name, value in zip(filter_columns, filter_values))
        ).alias("selection"),
        paging.page_number().alias("page_no"),
        paging.page_size().alias("page_size"),
    )
    requests = requests.withColumn(
        "skipped", paging.page_offset(F.col("page_no"), F.col("page_size"))
    )

    # Explode each product into its matching selections (at most eight), so optional filters become an equi-join.
    products = live(products).select("id", *filter_columns)
    for name in filter_columns:
        products = products.withColumn(
            name, F.explode(F.array_distinct(F.array(F.lit(None), name)))
        )
    items = products.select("id", F.struct(*filter_columns).alias("selection"))

    pages = paging.paginate(requests, items, ["selection"], ["id"])
    return pages.select(
        "request_id", "page_no", "page_size", "total", F.col("ids").alias("product_ids")
    )


def product_detail(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize each live product into one nested record for serving or indexing.

    Child rows are aggregated into arrays before joining to avoid fan-out. Brands, sellers,
    videos and attributes come from the crawl log because an export has no tables for them.
    """
    store = Store(spark, source)
    docs = normalize.documents(store.read("crawl_responses"))
    docs = materialize(
        docs.drop("description", "images", "variants", "relatedProductIds")
    )

    def aggregate_child_rows(table: str, *fields: str) -> DataFrame:
        return (
            store.live(table)
            .groupBy("product_id")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(table))
        )

    def aggregate_nested_ids(array_column: str, alias: str) -> DataFrame:
        exploded = docs.select(
            F.col("id").alias("external_id"),
            F.explode(f"{array_column}.id").alias("item"),
        )
        distinct_ids = exploded.where("item != ''").distinct()
        return distinct_ids.groupBy("external_id").agg(
            F.sort_array(F.collect_list("item")).alias(alias)
        )

    def build_name_lookup(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            F.col("external_id").alias(f"{prefix}_external_id"),
            F.col("name").alias(f"{prefix}_name"),
        )

    categories = store.live("categories").select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )
    products = (
        store.live("products")
        .withColumnRenamed("id", "product_id")
        .join(categories, "category_id", "left")
    )
    products = skew_join(
        products,
        build_name_lookup(normalize.extract_brands(docs), "brand"),
        "brand_external_id",
    )
    products = skew_join(
        products,
        build_name_lookup(normalize.extract_sellers(docs), "seller"),
        "seller_external_id",
    )
    return (
        products.join(
            aggregate_nested_ids("videos", "video_ids"), "external_id", "left"
        )
        .join(
            aggregate_nested_ids("attributes", "attribute_ids"), "external_id", "left"
        )
        .join(
            aggregate_child_rows("images", "id", "url", "is_main"), "product_id", "left"
        )
        .join(
            aggregate_child_rows(
                "variants", "id", "external_id", "price", "stock_count"
            ),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "external_id",
            "name",
            "category_name",
            "brand_name",
            "seller_name",
            *map(
                _coalesce_empty_array,
                ("images", "variants", "video_ids", "attribute_ids"),
            ),
        )
    )


def user_favorite_products(
    spark: SparkSession, source: str, product_ids: Sequence[int] = ()
) -> DataFrame:
    """Return each user's favorites with lowest price and in-stock flag, optionally filtered by ``product_ids``."""
    store = Store(spark, source)
    variant_stats = (
        filter_by_ids(store.live("variants"), "product_id", product_ids)
        .groupBy("product_id")
        .agg(
            F.min(F.when(F.col("price") > 0, F.col("price"))).alias("lowest_price"),
            F.max("stock_count").alias("most_stock"),
        )
    )
    products = get_active_products(
        filter_by_ids(store.read("products"), "id", product_ids), "external_id", "name"
    )
    products = products.join(variant_stats, "product_id", "left")
    favorites = filter_by_ids(store.read("user_favorites"), "product_id", product_ids)
    followers = get_followers(favorites).join(
        get_active_users(store.read("users")), "user_id", "left_semi"
    )
    return skew_join(followers, products, "product_id", "inner").select(
        "user_id",
        "product_id",
        F.col("followed_at").alias("favorited_at"),
        "external_id",
        "name",
        "lowest_price",
        is_true(F.col("most_stock") > 0).alias("in_stock"),
    )


def _coalesce_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array()).alias(column)
