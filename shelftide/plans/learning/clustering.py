"""K-means clustering of products by pricing behavior."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.measures import is_price_drop
from shelftide.plans.learning.results import commit_with_metrics, stage_results
from shelftide.session import run_concurrently
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

CLUSTERS_TABLE = "pricing_clusters"
FEATURES = ("rise_share", "drop_share", "mean_move")

_MIN_CHANGES = 5
# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def pricing_behavior_clusters(
    spark: SparkSession, source: str, target: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster products with enough history by share of price rises, share of drops and mean absolute change.

    All three features are in [0, 1], since each price change is capped at 100%.
    """
    store = Store.for_job(spark, source, target)
    change = F.col("change_percent")
    price_stats = (
        store.live("price_histories")
        .where(change.isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("changes"),
            F.avg((change > 0).cast("int")).alias("rise_share"),
            F.avg(is_price_drop().cast("int")).alias("drop_share"),
            (F.avg(F.least(F.abs(change), F.lit(100))) / 100).alias("mean_move"),
        )
    )
    features_df = materialize(price_stats.where(F.col("changes") >= _MIN_CHANGES))
    clustered = _assign_clusters(features_df, clusters).select(
        "product_id", *FEATURES, "cluster_id"
    )
    products = stage_results(store, CLUSTERS_TABLE, clustered)
    means = (F.avg(feature).alias(feature) for feature in FEATURES)
    commit_with_metrics(
        store,
        CLUSTERS_TABLE,
        products.groupBy("cluster_id").agg(F.count("*").alias("products"), *means),
    )
    return products


def _assign_clusters(features_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster_id``, numbered in sorted centroid order so that ids are comparable across runs."""
    if features_df.select(*FEATURES).distinct().limit(2).count() < 2:
        # Spark's k-means requires at least two distinct points.
        return features_df.withColumn("cluster_id", F.lit(0))
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed).fit, features_df) for seed in _SEEDS
    )
    best_model = min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centers = [tuple(center) for center in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centers).index(center) for center in centers])
    return best_model.transform(features_df).withColumn(
        "cluster_id", F.get(cluster_ids, "prediction")
    )
