"""Finalize daily history aggregates exactly once and record late rows separately as corrections.

Spark's watermark only advances between micro-batches and silently drops late rows. A first query
therefore classifies each row at its exact position in arrival order: it records late rows as
corrections and pre-aggregates the rest by day. These partial aggregates are never late. They feed a
watermarked window in append mode, which writes each day to the closed days folder when it closes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftide.functions.measures import is_true, trend_aggregates
from shelftide.functions.times import to_epoch_micros, interval_seconds
from shelftide.monitoring import observe_metrics
from shelftide.operators.joins import skew_join, union_all
from shelftide.session import create_single_partition_session
from shelftide.sources.schemas import MEASURE_COLUMNS, TABLE_SCHEMAS
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store
from shelftide.streaming.runner import Feed, Query, Stream, run_queries

# Store subfolder with the final aggregates of closed days, one folder per measure.
CLOSED_DAYS = "closed_days"
# Each batch's partial aggregates for open days, and the days that the batch closed.
DAY_LEDGER = "day_ledger"
# Rows that advanced a measure's watermark: each is the ``closer`` of the days up to its ``change_date``.
DAY_CLOSERS = "day_closers"

_DAY_KEY = ["measure", "change_date"]
_COUNTS = ("increases", "decreases", "no_change", "total_changes")
_COUNT_COLUMNS_DDL = ", ".join(f"{name} long" for name in _COUNTS)
_CLOSED_DAY_SCHEMA = f"measure string, change_date date, closed_by_id long, avg_change double, {_COUNT_COLUMNS_DDL}"
_LEDGER_ENTRY_SCHEMA = f"measure string, change_date date, closed_by_id long, total double, latest timestamp_ntz, {_COUNT_COLUMNS_DDL}"
# Spark's initial watermark is the Unix epoch. Counting event time from before year 1 keeps every row ahead of it.
_EVENT_TIME_SHIFT_MICROS = 720_000 * 86_400 * 10**6


def corrections_table(measure: str) -> str:
    """Return the name of the table for history rows that arrived after their day was closed."""
    return f"{measure}_corrections"


def stream_day_closing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed = Feed(),
    wait_minutes: int = 60,
) -> DataFrame:
    """Publish each day's price and stock trend once, when event time reaches ``wait_minutes`` past the end of the day.

    Arrival order is defined by row id. Returns aggregates per measure, day and ``status``: *published* for
    on-time rows of closed days, *correction* for late rows, and *open* for days not yet closed.
    ``wait_minutes`` cannot be changed after the stream's first run.
    """
    store = Store.for_job(spark, source, target)
    if (
        wait_minutes < 0
        or store.mark(f"{DAY_LEDGER} wait", wait_minutes) != wait_minutes
    ):
        raise ValueError("The wait can be neither negative nor changed.")
    ledger_stream = Stream(store, DAY_LEDGER, feed, ordered_by=F.col("id"))
    rows = union_all(
        _with_measure_columns(ledger_stream.table(f"{measure}_histories"), measure)
        for measure in MEASURE_COLUMNS
    )
    publishers = (
        _build_closed_days_query(store, measure, wait_minutes)
        for measure in MEASURE_COLUMNS
    )
    run_queries(
        feed,
        ledger_stream.into_store(rows, partial(_stage_ledger_entries, wait_minutes)),
        *publishers,
    )
    return _summarize_all_days(store.reopen())


def _with_measure_columns(history: DataFrame, measure: str) -> DataFrame:
    value = F.col(MEASURE_COLUMNS[measure]).cast("double")
    return history.withColumns(
        {
            "measure": F.lit(measure),
            "change_date": F.to_date("created_at"),
            "value": value,
        }
    )


def _stage_ledger_entries(wait_minutes: int, store: Store, rows: DataFrame) -> None:
    closes_through = F.date_sub(
        F.to_date(F.col("created_at") - interval_seconds(60 * wait_minutes)), 1
    ).alias("closes")
    first_arrivals = rows.groupBy(*_DAY_KEY, closes_through).agg(
        F.min("id").alias("id")
    )
    if store.has(DAY_CLOSERS):
        watermarks = (
            store.read(DAY_CLOSERS)
            .groupBy("measure")
            .agg(F.max("change_date").alias("closed_until"))
        )
        stored_open_days = [
            store.read(DAY_LEDGER)
            .groupBy(*_DAY_KEY)
            .agg(*_daily_aggregates())
            .where("closed_by_id IS NULL")
        ]
        first_arrivals = materialize(first_arrivals.join(watermarks, "measure", "left"))
    else:
        first_arrivals = materialize(
            first_arrivals.withColumn("closed_until", F.lit(None).cast("date"))
        )
        stored_open_days = []

    # A closing row from an earlier batch takes precedence, even if a later batch contains a lower id.
    closing_rows = first_arrivals.where("(closes <= closed_until) IS NOT TRUE")
    closing_rows = closing_rows.selectExpr(
        "measure", "closes AS change_date", "struct(closed_until, id) AS closer"
    )
    open_days = union_all(
        [
            first_arrivals.where("(change_date <= closed_until) IS NOT TRUE"),
            *stored_open_days,
        ]
    ).select(*_DAY_KEY)
    open_days = materialize(
        _with_closed_by_id(open_days.distinct(), closing_rows).withColumn(
            "was_open", F.lit(True)
        )
    )

    joined = skew_join(rows, open_days, _DAY_KEY)
    is_late = F.col("was_open").isNull() | is_true(F.col("id") > F.col("closed_by_id"))
    aggregates = (
        F.sum("value").alias("total"),
        F.max("created_at").alias("latest"),
        *trend_aggregates("value")[1:],
    )
    newly_closed_days = open_days.where("closed_by_id IS NOT NULL").withColumn(
        "latest", F.to_timestamp_ntz("change_date")
    )
    entries = union_all(
        [
            joined.where(~is_late).groupBy(*_DAY_KEY).agg(*aggregates),
            newly_closed_days.drop("was_open"),
        ]
    )
    appends = {DAY_LEDGER: entries.repartition(1), DAY_CLOSERS: closing_rows}
    for measure in MEASURE_COLUMNS:
        late_rows = joined.where(is_late & (F.col("measure") == measure)).select(
            TABLE_SCHEMAS[f"{measure}_histories"].names
        )
        appends[corrections_table(measure)] = observe_metrics(
            late_rows, late=F.count("*")
        )
    store.stage(append=appends)
    store.set_mark(f"{DAY_LEDGER} wait", wait_minutes)


def _with_closed_by_id(days: DataFrame, closing_rows: DataFrame) -> DataFrame:
    """Add ``closed_by_id`` to each day, or null if it is still open. Both inputs have only a few rows per day."""
    first_closer = F.min("closer").over(
        Window.partitionBy("measure").orderBy(F.desc("change_date"))
    )
    combined = union_all([days, closing_rows]).withColumn(
        "closed_by_id", first_closer["id"]
    )
    return combined.where("closer IS NULL").drop("closer")


def _daily_aggregates() -> list[Column]:
    value_count = F.sum(F.col("increases") + F.col("decreases") + F.col("no_change"))
    avg_change = F.try_divide(F.sum("total"), value_count).alias("avg_change")
    return [
        F.max("closed_by_id").alias("closed_by_id"),
        avg_change,
        *(F.sum(name).alias(name) for name in _COUNTS),
    ]


def _build_closed_days_query(store: Store, measure: str, wait_minutes: int) -> Query:
    """Build a separate closed days query for a measure, as a query has only one watermark. State is one row per open day."""
    stream = Stream(
        Store(create_single_partition_session(store.spark), store.folder.uri),
        f"closed_{measure}_days",
    )
    entries = stream.table(DAY_LEDGER, _LEDGER_ENTRY_SCHEMA).where(
        F.col("measure") == measure
    )
    timestamped = entries.withColumn(
        "event_time",
        F.timestamp_micros(to_epoch_micros(F.col("latest")) + _EVENT_TIME_SHIFT_MICROS),
    )
    watermarked = timestamped.withWatermark("event_time", f"{wait_minutes} minutes")
    by_day = watermarked.groupBy(F.window("event_time", "1 day"), *_DAY_KEY)
    closed_days = (
        by_day.agg(*_daily_aggregates()).where("total_changes > 0").drop("window")
    )
    return stream.into_folder(
        closed_days, store.folder.path(f"{CLOSED_DAYS}/{measure}")
    )


def _summarize_all_days(store: Store) -> DataFrame:
    paths = (
        store.folder.path(f"{CLOSED_DAYS}/{measure}") for measure in MEASURE_COLUMNS
    )
    published = union_all(
        store.spark.read.schema(_CLOSED_DAY_SCHEMA).parquet(path) for path in paths
    )
    ledger_totals = (
        store.read(DAY_LEDGER)
        .groupBy(*_DAY_KEY)
        .agg(*_daily_aggregates())
        .where("total_changes > 0")
    )
    on_time = published.unionByName(
        ledger_totals.join(published, _DAY_KEY, "left_anti")
    )
    late_rows = union_all(
        _with_measure_columns(store.read(corrections_table(measure)), measure)
        for measure in MEASURE_COLUMNS
    )
    corrections = _with_closed_by_id(
        late_rows.groupBy(*_DAY_KEY).agg(*trend_aggregates("value")),
        store.read(DAY_CLOSERS),
    )
    status = F.expr("IF(closed_by_id IS NULL, 'open', 'published')")
    days = on_time.withColumn("status", status).unionByName(
        corrections.withColumn("status", F.lit("correction"))
    )
    return days.select(*_DAY_KEY, "status", "closed_by_id", "avg_change", *_COUNTS)
