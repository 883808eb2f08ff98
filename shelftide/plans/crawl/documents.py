"""Reports that flatten the crawled product documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators import normalize
from shelftide.operators.joins import skew_join
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the product documents from a source's crawl log."""
    return normalize.documents(Store(spark, source).read("crawl_responses"))


def product_document_decode(spark: SparkSession, source: str) -> DataFrame:
    """Decode each product document into one typed row, with its raw image, video and variant counts."""
    rows = read_documents(spark, source).select(
        "fetch_id",
        F.col("id").alias("external_id"),
        *normalize.product_fields(),
        F.size("images").alias("image_count"),
        F.size("videos").alias("video_count"),
        F.size("variants").alias("variant_count"),
        F.col("fetched_at").alias("last_updated"),
    )
    return rows.distinct()


def brand_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record for each brand, with the number of products ever seen under it."""
    return normalize.extract_brands(read_documents(spark, source)).select(
        "external_id",
        "name",
        "logo_url",
        "is_active",
        F.col("updated_at").alias("last_seen_at"),
        "product_count",
    )


def seller_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return each seller's latest name and ratings, with the number of products they have offered."""
    last_seen_at = F.col("updated_at").alias("last_seen_at")
    return normalize.extract_sellers(read_documents(spark, source)).select(
        "external_id",
        "name",
        "rating",
        "positive_ratio",
        "is_active",
        last_seen_at,
        "product_count",
    )


def category_stubs(spark: SparkSession, source: str) -> DataFrame:
    """Return placeholder rows for missing categories that crawled products reference."""
    stubs = normalize.category_stubs(
        read_documents(spark, source), Store(spark, source).read("categories")
    )
    return stubs.select(
        "external_id",
        "name",
        "level",
        "is_active",
        F.col("created_at").alias("first_seen_at"),
        "product_count",
    )


def product_videos(spark: SparkSession, source: str) -> DataFrame:
    """Return every crawled video with its most recent product and URL."""
    return normalize.extract_videos(read_documents(spark, source)).select(
        "external_id",
        "product_external_id",
        "url",
        F.col("updated_at").alias("last_seen_at"),
    )


def attribute_value_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return each attribute value with its key, product and variant usage flags, and distinct product count."""
    usages = normalize.extract_attribute_usages(read_documents(spark, source))
    return usages.groupBy("attribute_id", "attribute_value", "value_key").agg(
        F.max(F.col("variant_external_id").isNull()).alias("on_product"),
        F.max(F.col("variant_external_id").isNotNull()).alias("on_variant"),
        F.count_distinct("product_external_id").alias("product_count"),
    )


def product_attribute_links(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per product and product-level attribute, with its latest name and all observed values."""
    usages = normalize.extract_attribute_usages(read_documents(spark, source)).where(
        "variant_external_id IS NULL"
    )
    links = materialize(
        usages.groupBy("product_external_id", "attribute_id").agg(
            F.max("naming").alias("naming"),
            F.sort_array(F.collect_list("attribute_value")).alias("attribute_values"),
        )
    )
    latest_names = links.groupBy("attribute_id").agg(
        F.max("naming")["name"].alias("attribute_name")
    )
    return skew_join(links, latest_names, "attribute_id").select(
        "product_external_id", "attribute_id", "attribute_name", "attribute_values"
    )


def variant_attribute_links(spark: SparkSession, source: str) -> DataFrame:
    """Return each variant's observed attribute values, flagging those also observed on its parent product."""
    usages = normalize.extract_attribute_usages(read_documents(spark, source))
    usages = materialize(
        usages.select(
            "product_external_id", "variant_external_id", "value_key"
        ).distinct()
    )
    product_values = usages.where("variant_external_id IS NULL").select(
        "product_external_id", "value_key", F.lit(True).alias("own")
    )
    links = usages.where("variant_external_id IS NOT NULL").join(
        product_values, ["product_external_id", "value_key"], "left"
    )
    return links.select(
        *usages.columns, F.col("own").isNotNull().alias("shared_with_product")
    )
