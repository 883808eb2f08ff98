"""Per-product forecasts for the weeks following a cutoff time (``cut``).

Models train on historical snapshots, taken early enough that their labels are known before the
cutoff. Data after the cutoff is used only for evaluation.

Features are daily rates over a product's full recorded history. Most products change so rarely
that shorter windows are mostly noise.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.measures import is_price_drop, units_sold
from shelftide.functions.times import interval_days, timestamp_lit, seconds_between
from shelftide.plans.learning.results import commit_with_metrics, stage_results
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

DROP_FORECASTS_TABLE = "price_drop_forecasts"
DEMAND_FORECASTS_TABLE = "stock_demand_forecasts"

# The default cutoffs leave exactly one horizon through the default end date, so forecasts can be evaluated.
DROP_CUTOFF = datetime(2025, 6, 24)
DEMAND_CUTOFF = datetime(2025, 6, 3)

# Smooth each rate with a prior of 0.5 events per two weeks to avoid extreme values for new products.
_PRIOR_AMOUNT, _PRIOR_DAYS = 0.5, 14
_REGULARIZATION = 0.001
_SECONDS_PER_DAY = 24 * 3600


def price_drop_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cut: datetime = DROP_CUTOFF,
) -> DataFrame:
    """Predict each product's probability of an alert-worthy price drop in the week after the cutoff.

    Fits a logistic regression on the rates of large and small price increases and decreases.
    Returns the probability alongside the actual outcome.
    """
    store = Store.for_job(spark, source, target)
    change = F.col("change_percent")
    is_large_increase = change >= rules.DEFAULT_THRESHOLD
    event_conditions = {
        "drops": is_price_drop(),
        "jumps": is_large_increase,
        "small_cuts": (change < 0) & ~is_price_drop(),
        "small_raises": (change > 0) & ~is_large_increase,
        "changes": F.lit(True),
    }
    measures = {
        name: condition.cast("int") for name, condition in event_conditions.items()
    }
    snapshots = _build_feature_snapshots(
        store,
        "price_histories",
        measures,
        "drops",
        cut,
        horizon_weeks=1,
        weeks_earlier=range(1, 6),
    )

    label = (F.col("coming") > 0).alias("dropped")
    predictions = _fit_and_predict(snapshots, "binomial", label)
    probability = F.col("prediction").alias("probability")
    forecasts = stage_results(
        store,
        DROP_FORECASTS_TABLE,
        predictions.select("product_id", probability, label),
    )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", metricName="areaUnderROC"
    )
    roc_auc = evaluator.evaluate(
        forecasts.withColumn("label", F.col("dropped").cast("double"))
    )
    metrics = forecasts.agg(
        F.count("*").alias("products"), F.lit(roc_auc).alias("roc_area")
    )
    commit_with_metrics(store, DROP_FORECASTS_TABLE, metrics)
    return forecasts


def stock_demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cut: datetime = DEMAND_CUTOFF,
) -> DataFrame:
    """Return predicted and actual units sold per product in the four weeks after the cutoff.

    Fits a linear regression on sales and restock rates, log-transformed so that bestsellers
    do not dominate the fit.
    """
    store = Store.for_job(spark, source, target)
    measures = {
        "units_sold": units_sold(),
        "sales": (F.col("change_quantity") < 0).cast("int"),
        "restocks": (F.col("change_quantity") > 0).cast("int"),
    }
    snapshots = _build_feature_snapshots(
        store,
        "stock_histories",
        measures,
        "units_sold",
        cut,
        horizon_weeks=4,
        weeks_earlier=[4],
    )

    predictions = _fit_and_predict(snapshots, "gaussian", F.log1p("coming"))
    predicted_units = F.expm1(F.greatest("prediction", F.lit(0.0))).alias(
        "predicted_units"
    )
    forecasts = predictions.select(
        "product_id", predicted_units, F.col("coming").alias("actual_units")
    )
    forecasts = stage_results(store, DEMAND_FORECASTS_TABLE, forecasts)

    metrics = forecasts.agg(
        F.count("*").alias("products"),
        F.sqrt(
            F.avg((F.log1p("predicted_units") - F.log1p("actual_units")) ** 2)
        ).alias("log_error"),
        F.stddev_pop(F.log1p("actual_units")).alias("log_error_of_best_constant"),
    )
    commit_with_metrics(store, DEMAND_FORECASTS_TABLE, metrics)
    return forecasts


def _build_feature_snapshots(
    store: Store,
    history_table: str,
    measures: Mapping[str, Column],
    target_measure: str,
    cutoff: datetime,
    horizon_weeks: int,
    weeks_earlier: Sequence[int],
) -> DataFrame:
    """Build point-in-time rate features per product at the cutoff and at each ``weeks_earlier`` offset.

    The ``coming`` column is the sum of ``target_measure`` over the horizon following each snapshot.
    """
    week = F.floor(
        seconds_between(timestamp_lit(cutoff), F.col("created_at"))
        / (7 * _SECONDS_PER_DAY)
    )
    # Weeks before the earliest snapshot can share one bucket, since only their total is needed.
    weekly_totals = materialize(
        store.live(history_table)
        .where(
            F.col("created_at")
            < timestamp_lit(cutoff) + interval_days(7 * horizon_weeks)
        )
        .groupBy(
            "product_id", F.greatest(week, F.lit(-max(weeks_earlier) - 1)).alias("week")
        )
        .agg(
            F.min("created_at").alias("first_at"),
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
        )
    )

    def sum_over_weeks(name: str, week_predicate: str) -> Column:
        return F.expr(
            f"sum({name}) FILTER (WHERE week + weeks_earlier {week_predicate})"
        )

    key_columns = ["product_id", "weeks_earlier"]
    snapshot_offset = F.explode(F.lit([0, *weeks_earlier]))
    past_totals = (sum_over_weeks(name, "< 0").alias(name) for name in measures)
    horizon_total = sum_over_weeks(
        target_measure, f"BETWEEN 0 AND {horizon_weeks - 1}"
    ).alias("coming")
    snapshot_totals = (
        weekly_totals.withColumn("weeks_earlier", snapshot_offset)
        .groupBy(*key_columns)
        .agg(horizon_total, *past_totals)
    )

    snapshot_time = timestamp_lit(cutoff) - interval_days(7 * F.col("weeks_earlier"))
    products = (
        store.read("products")
        .withColumnRenamed("id", "product_id")
        .withColumn("weeks_earlier", snapshot_offset)
    )
    recorded_since = F.greatest(
        "created_at", weekly_totals.where("week < 0").agg(F.min("first_at")).scalar()
    )
    recorded_days = F.greatest(
        seconds_between(recorded_since, snapshot_time) / _SECONDS_PER_DAY, F.lit(0)
    )
    log_rates = (
        F.log((F.col(name) + _PRIOR_AMOUNT) / (F.col("recorded_days") + _PRIOR_DAYS))
        for name in measures
    )
    return materialize(
        products.where(F.col("created_at") < snapshot_time)
        .withColumn("recorded_days", recorded_days)
        .join(snapshot_totals, key_columns, "left")
        .fillna(0, ["coming", *measures])
        .select(
            *key_columns, "deleted_at", F.array(*log_rates).alias("features"), "coming"
        )
    )


def _fit_and_predict(snapshots: DataFrame, family: str, label: Column) -> DataFrame:
    """Fit a GLM on the historical snapshots and add a ``prediction`` to the cutoff snapshot of non-deleted products."""
    training = snapshots.where("weeks_earlier > 0")
    training = training.select(
        array_to_vector("features").alias("features"),
        label.cast("double").alias("label"),
    )
    to_predict = snapshots.where("weeks_earlier = 0 AND deleted_at IS NULL")
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return to_predict.withColumn("prediction", F.lit(min_label or 0.0))

    model = GeneralizedLinearRegression(family=family, regParam=_REGULARIZATION).fit(
        training
    )
    # Coefficients vary slightly with row order, so round them to make forecasts reproducible.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    score = sum(
        (weight * F.col("features")[index] for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    return to_predict.withColumn(
        "prediction", 1 / (1 + F.exp(-score)) if family == "binomial" else score
    )
