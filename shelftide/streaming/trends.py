"""Streaming aggregates over the price and stock histories. Late rows are aggregated by their event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.measures import trend_aggregates
from shelftide.functions.times import to_zoned_timestamp, interval_seconds, to_utc_ntz
from shelftide.operators.joins import union_all
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.schemas import MEASURE_COLUMNS
from shelftide.sources.store import Store
from shelftide.streaming.runner import Feed, Stream

DAILY_TRENDS = "daily_trends"
ANOMALY_WINDOWS = KeyedTable("anomaly_windows", ["finding", "window_end", "product_id"])


def stream_daily_trends(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain a table of daily price and stock trends. The streaming state holds two rows per day."""
    stream = Stream(Store.for_job(spark, source, target), DAILY_TRENDS, feed)
    by_day = _read_change_stream(stream).groupBy(
        "measure", F.to_date("created_at").alias("change_date")
    )

    def replace_table(store: Store, trends: DataFrame) -> None:
        store.stage(replace={DAILY_TRENDS: trends})

    trends = by_day.agg(*trend_aggregates("value"))
    return stream.run(trends, replace_table, "complete").read(DAILY_TRENDS)


def stream_anomaly_windows(
    spark: SparkSession, source: str, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Count each product's sudden drops and restocks, and track the most extreme, in 24-hour windows sliding hourly.

    The windows are kept in the result table rather than in streaming state, so they never have
    to be closed and arbitrarily late rows are still counted.
    """
    stream = Stream(Store.for_job(spark, source, target), ANOMALY_WINDOWS.name, feed)
    is_price = F.col("measure") == "price"
    value = F.col("value")
    finding = F.when(
        is_price & (value < rules.SUDDEN_DROP_PERCENT), "sudden_drop"
    ).when(~is_price & (value > rules.SUDDEN_RESTOCK_UNITS), "sudden_restock")
    # Spark's windows are [start, end); shifting the event time back one microsecond makes them (start, end].
    event_time = to_zoned_timestamp(F.col("created_at") - interval_seconds(0.000001))
    anomalies = _read_change_stream(stream).where(finding.isNotNull())
    anomalies = anomalies.select(
        finding.alias("finding"), "product_id", "value", event_time.alias("event_time")
    )
    return ANOMALY_WINDOWS.read(stream.run(anomalies, _update_anomaly_windows))


def _update_anomaly_windows(store: Store, anomalies: DataFrame) -> None:
    windowed = anomalies.withColumn(
        "window", F.window("event_time", f"{rules.RECENT_HOURS} hours", "1 hour")
    )
    windowed = windowed.withColumn("window_end", to_utc_ntz(F.col("window.end")))
    partial_aggregates = windowed.selectExpr(
        *ANOMALY_WINDOWS.key, "1L AS anomaly_count", "value AS extreme"
    )
    aggregates = F.sum("anomaly_count").alias("anomaly_count"), F.max_by(
        "extreme", F.abs("extreme")
    ).alias("extreme")
    ANOMALY_WINDOWS.fold(store, partial_aggregates, *aggregates)


def _read_change_stream(stream: Stream) -> DataFrame:
    return union_all(
        stream.table(f"{measure}_histories").select(
            F.lit(measure).alias("measure"),
            "product_id",
            "created_at",
            F.col(column).cast("double").alias("value"),
        )
        for measure, column in MEASURE_COLUMNS.items()
    )
