"""Category hierarchy reports. Stored levels are not trusted, and the hierarchy may contain orphans or cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators import hierarchy
from shelftide.operators.catalog import get_active_products
from shelftide.operators.joins import union_all
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store


def category_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return each live category's path from its root, or the reason it has none (missing parent or cycle)."""
    categories = Store(spark, source).live("categories")
    paths = hierarchy.walk_to_roots(categories).join(
        categories.select("id", "level"), "id"
    )
    rooted_columns = {
        "root_id": F.col("top_id"),
        "depth": F.size("names"),
        "full_path": F.array_join("names", " > "),
        "level_matches": F.col("level") == F.size("names"),
    }
    return paths.select(
        F.col("id").alias("category_id"),
        F.col("state").alias("chain_state"),
        *(
            F.when(F.col("state") == "rooted", value).alias(name)
            for name, value in rooted_columns.items()
        ),
    )


def category_subtree_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up product, follower and price change metrics over each live category and its descendants."""
    store = Store(spark, source)
    ancestors = materialize(
        hierarchy.get_ancestors(store.live("categories")).withColumnRenamed(
            "id", "category_id"
        )
    )
    products = get_active_products(store.read("products"), "category_id")

    # Pre-aggregate per category before fanning out to its ancestors.
    changes = store.live("price_histories").groupBy("product_id")
    changes = changes.agg(
        F.count("change_percent").alias("changes"),
        F.sum("change_percent").alias("percents"),
    )
    subtotals = (
        products.join(changes, "product_id", "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("products"),
            F.sum("changes").alias("changes"),
            F.sum("percents").alias("percents"),
        )
    )
    category_users = (
        store.live("user_favorites")
        .join(products, "product_id")
        .select("category_id", "user_id")
        .distinct()
    )
    followers = (
        category_users.join(ancestors, "category_id")
        .select("ancestor_id", "user_id")
        .distinct()
    )

    combined = union_all(
        [
            ancestors.join(subtotals, "category_id", "left").withColumnRenamed(
                "category_id", "member"
            ),
            followers,
        ]
    )
    totals = combined.groupBy(F.col("ancestor_id").alias("category_id")).agg(
        F.count("member").alias("category_count"),
        F.sum("products").alias("product_count"),
        F.count("user_id").alias("followers"),
        F.sum("changes").alias("price_changes"),
        F.try_divide(F.sum("percents"), F.sum("changes")).alias("avg_change"),
    )
    return totals.fillna({"product_count": 0, "price_changes": 0})
