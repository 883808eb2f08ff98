"""Product recommendations based on user favorites.

Each product belongs to three nested groups (the ``shelf`` column): the catalog, its category, and
its neighborhood (``circle``), the products in that category co-favorited with the same more popular
anchor product. The model weights each group by the user's favorites in it, and products within a
group by popularity. Only a group's top-ranked products can be recommended, so the exact top N is
computed at a cost that scales with the number of favorites rather than users times products.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftide.operators.catalog import get_followers, get_active_products
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.timeline import Timeline, count_before
from shelftide.plans.learning.results import commit_with_metrics, stage_results
from shelftide.sources.scratch import materialize, materialize_all
from shelftide.sources.store import Store

RECOMMENDATIONS_TABLE = "favorite_recommendations"

# For users with at least this many favorites, hold out the latest one for evaluation.
_MIN_FAVORITES_FOR_HOLDOUT = 3
# Each favorite adds this weight to its neighborhood and 1 to its category. The catalog has a fixed weight of 1.
_NEIGHBORHOOD_WEIGHT = 0.3
_RANKS_PER_CHUNK = 1000

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def favorite_recommendations(
    spark: SparkSession, source: str, target: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend the top ``count`` products, ranked by score, for each user with at least one favorite."""
    store = Store.for_job(spark, source, target)
    pairs = _pairs_with_holdout(store)
    candidates = materialize(_score_candidates(pairs.where("NOT is_held_out"), count))
    top_candidates = _top_n_per_user(candidates, "score", count).select(
        "user_id", "place", "product_id", "score"
    )
    recommendations = stage_results(store, RECOMMENDATIONS_TABLE, top_candidates)

    popularity_baseline = _top_n_per_user(candidates, "followers", count)
    metrics = (
        pairs.where("is_held_out")
        .join(
            recommendations.select(*_USER_PRODUCT_KEY, "score"),
            _USER_PRODUCT_KEY,
            "left",
        )
        .join(
            popularity_baseline.select(*_USER_PRODUCT_KEY, "followers"),
            _USER_PRODUCT_KEY,
            "left",
        )
        .agg(
            F.count("*").alias("held_out"),
            F.try_divide(F.count("score"), F.count("*")).alias("hit_rate"),
            F.try_divide(F.count("followers"), F.count("*")).alias(
                "hit_rate_of_most_popular"
            ),
        )
    )
    commit_with_metrics(store, RECOMMENDATIONS_TABLE, metrics)
    return recommendations


def _pairs_with_holdout(store: Store) -> DataFrame:
    products = get_active_products(
        store.read("products"),
        _group_key("category", F.col("category_id")).alias("category"),
    )
    pairs = materialize(
        get_followers(store.read("user_favorites")).join(products, "product_id")
    )
    latest_favorite = F.max_by("product_id", F.struct("followed_at", "product_id"))
    holdout = pairs.groupBy("user_id").agg(
        F.when(F.count("*") >= _MIN_FAVORITES_FOR_HOLDOUT, latest_favorite).alias(
            "held_out"
        )
    )
    is_held_out = F.col("product_id").eqNullSafe(F.col("held_out")).alias("is_held_out")
    return materialize(
        skew_join(pairs, holdout, "user_id").select(
            *_USER_PRODUCT_KEY, "category", is_held_out
        )
    )


def _assign_product_groups(training: DataFrame) -> DataFrame:
    """Return one row per product and group (``shelf``), with its follower count and parent group (``outer``)."""
    popularity = training.groupBy("product_id").agg(F.count("*").alias("followers"))
    anchors = skew_join(training, popularity, "product_id").groupBy(
        "user_id", "category"
    )
    anchors = anchors.agg(F.max(F.struct("followers", "product_id")).alias("anchor"))
    neighborhood = _group_key("circle", F.max("anchor")["product_id"]).alias("circle")
    products = skew_join(training, anchors, ["user_id", "category"]).groupBy(
        "product_id", "category"
    )
    products = materialize(products.agg(F.count("*").alias("followers"), neighborhood))
    groups = F.array(_group_key("catalog", F.lit(None)), "category", "circle")
    product_groups = products.select("*", F.posexplode(groups).alias("depth", "shelf"))
    return product_groups.select(
        "product_id",
        "followers",
        "shelf",
        F.get(groups, F.col("depth") - 1).alias("outer"),
    )


def _score_candidates(training: DataFrame, top_n: int) -> DataFrame:
    """Score the most popular products in each of a user's groups, excluding existing favorites.

    Returns at least ``top_n`` candidates per user and group, where available.
    """
    product_groups = _assign_product_groups(training)
    group_totals = product_groups.groupBy("shelf").agg(
        F.sum("followers").alias("all_followers")
    )
    favorite_counts = skew_join(training, product_groups, "product_id").groupBy(
        "user_id", "shelf", "outer"
    )
    favorite_counts = favorite_counts.agg(F.count("*").alias("owned"))
    group_weight = (
        F.when(F.col("shelf.kind") == "catalog", 1.0)
        .when(F.col("shelf.kind") == "circle", F.col("owned") * _NEIGHBORHOOD_WEIGHT)
        .otherwise(F.col("owned"))
    )
    by_popularity = Timeline.of(
        product_groups.withColumn("lack", -F.col("followers")),
        ["shelf"],
        ["lack", "product_id"],
    )
    ranked, affinities = materialize_all(
        by_popularity.add(rank=count_before()).rows,
        skew_join(favorite_counts, group_totals, "shelf").withColumn(
            "pull", group_weight / F.col("all_followers")
        ),
    )
    candidate_ranks = _explode_top_ranks(
        _add_parent_affinities(affinities), F.col("owned") + top_n
    )
    candidates = skew_join(candidate_ranks, ranked, ["shelf", "rank"], "inner").groupBy(
        *_USER_PRODUCT_KEY
    )
    scored = candidates.agg(
        F.max("followers").alias("followers"), F.expr("max(followers * pull) AS score")
    )
    return scored.join(training, _USER_PRODUCT_KEY, "left_anti")


def _add_parent_affinities(affinities: DataFrame) -> DataFrame:
    """Accumulate affinity (``pull``) down the hierarchy, since a group's products also belong to its ancestors."""
    levels = [affinities.where("shelf.kind = 'catalog'")]
    for kind in ("category", "circle"):
        parents = levels[-1].select(
            "user_id", F.col("shelf").alias("outer"), F.col("pull").alias("outer_pull")
        )
        children = skew_join(
            affinities.where(F.col("shelf.kind") == kind), parents, ["user_id", "outer"]
        )
        levels.append(children.withColumn("pull", F.col("pull") + F.col("outer_pull")))
    return union_all(levels)


def _group_key(kind: str, group_id: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), group_id.cast("bigint").alias("number"))


def _explode_top_ranks(affinities: DataFrame, num_ranks: Column) -> DataFrame:
    """Explode each user-group row into its top ranks. Ranges are chunked and rebalanced first to avoid skew."""
    chunk_starts = F.explode(
        F.sequence(F.lit(0), num_ranks - 1, F.lit(_RANKS_PER_CHUNK))
    )
    chunks = affinities.withColumn("start", chunk_starts).hint("rebalance")
    ranks = F.sequence(
        "start", F.least(F.col("start") + _RANKS_PER_CHUNK, num_ranks) - 1
    )
    return chunks.select("user_id", "shelf", "pull", F.explode(ranks).alias("rank"))


def _top_n_per_user(candidates: DataFrame, score_column: str, top_n: int) -> DataFrame:
    # Spark applies the limit within each task before the shuffle, so users with many candidates do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc(score_column), "product_id")
    )
    return candidates.withColumn("place", rank).where(F.col("place") <= top_n)
