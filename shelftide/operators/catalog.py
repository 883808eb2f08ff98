"""Catalog lookup views shared by many jobs. A row is active if it has not been soft-deleted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.operators.joins import skew_join
from shelftide.sources.store import live


def get_active_products(products: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``product_id`` and the given columns from active products."""
    return live(products).select(F.col("id").alias("product_id"), *columns)


def get_product_display_fields(products: DataFrame) -> DataFrame:
    """Return active products with the fields shown in notifications: ``product_name`` and ``product_url``."""
    return get_active_products(
        products, F.col("name").alias("product_name"), F.col("url").alias("product_url")
    )


def get_active_variants(variants: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``variant_id`` and the given columns from active variants."""
    return live(variants).select(F.col("id").alias("variant_id"), *columns)


def get_active_users(users: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``user_id`` and the given columns from active users."""
    return live(users).select(F.col("id").alias("user_id"), *columns)


def get_deleted_product_ids(products: DataFrame, id_column: str) -> DataFrame:
    """Return the external ids of soft-deleted products as ``id_column``. Crawls must not restore these products."""
    return products.where("deleted_at IS NOT NULL").select(
        F.col("external_id").alias(id_column)
    )


def exclude_deleted_products(
    df: DataFrame, products: DataFrame, id_column: str
) -> DataFrame:
    """Drop rows whose ``id_column`` is the external id of a soft-deleted product."""
    return skew_join(
        df, get_deleted_product_ids(products, id_column), id_column, "left_anti"
    )


def filter_to_active_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose ``product_id`` matches an active product."""
    return skew_join(df, get_active_products(products), "product_id", "left_semi")


def get_followers(favorites: DataFrame) -> DataFrame:
    """Deduplicate active favorites by product and user, keeping the earliest creation time as ``followed_at``."""
    return (
        live(favorites)
        .groupBy("product_id", "user_id")
        .agg(F.min("created_at").alias("followed_at"))
    )


def get_followed_products(favorites: DataFrame) -> DataFrame:
    """Return each distinct ``product_id`` that has an active favorite, with an ``is_followed`` flag."""
    return (
        live(favorites)
        .select("product_id")
        .distinct()
        .withColumn("is_followed", F.lit(True))
    )


def get_cover_images(images: DataFrame) -> DataFrame:
    """Return one ``image_url`` per product: its oldest main image, falling back to its oldest image."""
    sort_key = F.struct(~F.col("is_main").eqNullSafe(True), "id")
    return (
        live(images)
        .groupBy("product_id")
        .agg(F.min_by("url", sort_key).alias("image_url"))
    )
