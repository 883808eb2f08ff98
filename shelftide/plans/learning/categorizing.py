"""Category classification from product names and descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators.catalog import get_active_products
from shelftide.operators.joins import skew_join
from shelftide.plans.learning.results import commit_with_metrics, stage_results
from shelftide.sources.store import Store

PROPOSALS_TABLE = "category_proposals"

# Hold out every fifth product for evaluation.
_HOLDOUT_MODULUS = 5
# Pseudocount added to each token's total frequency so that rare tokens are not overweighted.
_SMOOTHING = 1.0


def category_classifier(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict categories for uncategorized products and for the holdout set.

    Each token votes for its most frequent category, weighted by its squared purity (the smoothed
    share of its occurrences in that category). The model is a table with one row per token, so
    neither the vocabulary nor the categories have to fit in memory. Products with no known tokens
    fall back to the most common category.
    """
    store = Store.for_job(spark, source, target)
    products = get_active_products(
        store.read("products"), "category_id", "name", "description"
    )
    is_training = F.col("category_id").isNotNull() & (
        F.col("product_id") % _HOLDOUT_MODULUS != 0
    )
    training = products.where(is_training)
    to_predict = products.where(~is_training)

    token_counts = (
        _words(training)
        .groupBy("word", "category_id")
        .agg(F.count("*").alias("products"))
    )
    purity = F.max("products") / (F.sum("products") + _SMOOTHING)
    top_category = _argmax("category_id", "products").alias("choice")
    token_weights = token_counts.groupBy("word").agg(
        top_category, (purity**2).alias("weight")
    )
    # Decimal sums are order-independent, so identical texts always get the same category.
    category_scores = (
        skew_join(_words(to_predict), token_weights, "word", "inner")
        .groupBy("product_id", "choice")
        .agg(F.sum(F.col("weight").cast("decimal(8,7)")).alias("votes"))
    )
    best_categories = category_scores.groupBy("product_id").agg(
        _argmax("choice", "votes").alias("choice")
    )

    most_common = (
        training.groupBy("category_id")
        .count()
        .agg(_argmax("category_id", "count"))
        .scalar()
    )
    predicted_category = F.coalesce("choice", most_common).alias(
        "predicted_category_id"
    )
    predictions = to_predict.join(best_categories, "product_id", "left").select(
        "product_id", "category_id", predicted_category
    )
    predictions = stage_results(store, PROPOSALS_TABLE, predictions)

    holdout = predictions.where("category_id IS NOT NULL").withColumn(
        "most_common", most_common
    )
    metrics = holdout.agg(
        F.count("*").alias("held_out"),
        F.expr("avg(int(category_id = predicted_category_id)) AS accuracy"),
        F.expr("avg(int(category_id = most_common)) AS accuracy_of_most_common"),
    )
    commit_with_metrics(store, PROPOSALS_TABLE, metrics)
    return predictions


def _words(products: DataFrame) -> DataFrame:
    """Return each product's distinct tokens, prefixed by field so name and description yield separate features."""
    texts = products.unpivot(
        ["product_id", "category_id"], ["name", "description"], "field", "text"
    )
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    exploded = texts.select(
        "product_id", "category_id", "field", F.explode(tokens).alias("word")
    )
    return exploded.select(
        "product_id", "category_id", F.concat_ws(":", "field", "word").alias("word")
    )


def _argmax(category_column: str, score_column: str) -> Column:
    return F.max_by(category_column, F.struct(score_column, -F.col(category_column)))
