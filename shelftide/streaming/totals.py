"""Incremental hourly analysis: averages cover the full history, but the cost scales with the new data.

A stream merges each change exactly once into one row of running totals per product. The analysis reads
those totals and the daily partitions covering the last 24 hours. A product is recomputed from the history
instead if it has a change after the analysis time, or if an import rewrote one of its rows, which streams
cannot see. The averages therefore match a full scan of the data available when the stream ran.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.times import as_utc, last_hours_range, timestamp_lit
from shelftide.operators.joins import union_all
from shelftide.plans.analysis.findings import (
    analyze,
    read_findings_at,
    with_movement_flags,
)
from shelftide.plans.crawl.cycle import claim_analysis
from shelftide.session import run_concurrently
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store
from shelftide.streaming.runner import Feed, Stream

PRODUCT_TOTALS = "product_totals"

_AGG_FUNCTIONS = {
    "total": F.sum,
    "changes": F.sum,
    "last_at": F.max,
    "checksum": F.bit_xor,
}


@dataclass(frozen=True)
class RunningTotals:
    """Per-product aggregates of a history's ``value``: its ``total``, non-null count (``changes``) and ``last_at``."""

    measure: str
    value: str

    @property
    def history(self) -> str:
        """The name of the history table being aggregated."""
        return f"{self.measure}_histories"

    @property
    def table(self) -> KeyedTable:
        """The table of running totals over all rows the stream has processed."""
        return KeyedTable(f"{self.measure}_totals", ["product_id"])

    @property
    def restated(self) -> str:
        """The name of the table listing products whose history no longer matches what the stream processed."""
        return f"restated_{self.measure}_totals"

    def terms(self, changes: DataFrame) -> DataFrame:
        """Convert each change to a single-row partial aggregate."""
        return changes.selectExpr(
            "product_id",
            f"double({self.value}) AS total",
            f"bigint({self.value} IS NOT NULL) AS changes",
            "created_at AS last_at",
            f"xxhash64(id, created_at, {self.value}) AS checksum",
        )

    def verify(self, store: Store) -> bool:
        """Stage the restated products if there were imports since the last check. Return whether there were any."""
        marker = f"{self.restated} after"
        imports = store.imports(self.history)
        if store.mark(marker) == imports:
            return False
        combined = self.terms(store.read(self.history)).unionByName(
            self.table.read(store)
        )
        # Rows that are identical on both sides cancel out in the XOR checksum.
        store.stage(
            replace={
                self.restated: _aggregate_by_product(combined)
                .where("checksum != 0")
                .select("product_id")
            }
        )
        store.set_mark(marker, imports)
        return True

    def means(self, store: Store, as_of: datetime) -> DataFrame:
        """Return each product's average change up to ``as_of``."""
        totals = self.table.read(store)
        changed_later = totals.where(F.col("last_at") > timestamp_lit(as_of)).select(
            "product_id"
        )
        to_recompute = materialize(
            changed_later.union(store.read(self.restated)).distinct()
        )
        if not to_recompute.isEmpty():
            changes = store.read(self.history, among=to_recompute).where(
                F.col("created_at") <= timestamp_lit(as_of)
            )
            totals = totals.join(to_recompute, "product_id", "left_anti").unionByName(
                _aggregate_by_product(self.terms(changes))
            )
        return totals.select(
            "product_id",
            F.try_divide("total", "changes").alias(f"avg_{self.measure}_change"),
        )

    def recent(self, store: Store, as_of: datetime, aggregate: Column) -> DataFrame:
        """Aggregate each product's changes over the ``RECENT_HOURS`` up to ``as_of``."""
        return (
            store.during(self.history, *last_hours_range(rules.RECENT_HOURS, as_of))
            .groupBy("product_id")
            .agg(aggregate)
        )


PRICES = RunningTotals("price", "change_percent")
STOCKS = RunningTotals("stock", "change_quantity")


def stream_trend_flags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed = Feed(),
    as_of: datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Update each product's running totals as changes arrive, in any order, and flag its movements at ``as_of``.

    Returns the same rows as ``product_trend_flags``, which scans both history tables instead.
    """
    return with_movement_flags(
        measured_products(
            _catch_up_totals(Store.for_job(spark, source, target), feed), as_of
        )
    )


def stream_hourly_analysis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Merge new changes into the running totals and use them to run the same analysis as ``hourly_analysis_job``.

    ``scheduled_crawl_feedback`` then skips its own analysis for that hour. Returns the findings at ``as_of``.
    """
    store = _catch_up_totals(Store.for_job(spark, source, target), Feed())
    claim_analysis(store, as_utc(as_of))
    analyze(store, as_of, measured_products)
    return read_findings_at(store, as_of)


def measured_products(store: Store, as_of: datetime) -> DataFrame:
    """Return every product with the metrics that findings are based on. The store's totals must be up to date."""
    products = store.read("products").selectExpr(
        "id AS product_id", "external_id", "is_active", "favorite_count"
    )
    for metrics in (
        *run_concurrently(
            store.spark,
            *(partial(totals.means, store, as_of) for totals in (PRICES, STOCKS)),
        ),
        PRICES.recent(store, as_of, F.min(PRICES.value).alias("steepest_recent_drop")),
        STOCKS.recent(
            store, as_of, F.max(STOCKS.value).alias("largest_recent_restock")
        ),
    ):
        products = products.join(metrics, "product_id", "left")
    return products


def _catch_up_totals(store: Store, feed: Feed) -> Store:
    stream = Stream(store, PRODUCT_TOTALS, feed)
    partial_aggregates = (
        totals.terms(stream.table(totals.history)).withColumn(
            "measure", F.lit(totals.measure)
        )
        for totals in (PRICES, STOCKS)
    )
    store = stream.run(union_all(partial_aggregates), _stage_totals)
    if any(
        run_concurrently(
            store.spark, partial(PRICES.verify, store), partial(STOCKS.verify, store)
        )
    ):
        store.commit()
    return store


def _stage_totals(store: Store, batch: DataFrame) -> None:
    def merge_totals(totals: RunningTotals) -> None:
        totals.table.fold(
            store, batch.where(F.col("measure") == totals.measure), *_total_aggregates()
        )

    run_concurrently(
        store.spark, partial(merge_totals, PRICES), partial(merge_totals, STOCKS)
    )


def _total_aggregates() -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in _AGG_FUNCTIONS.items()]


def _aggregate_by_product(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy("product_id").agg(*_total_aggregates())
