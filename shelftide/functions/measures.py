"""Metrics for price and stock changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftide import rules


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change from ``before`` to ``after``, or 0 if ``before`` is 0 (no previous price)."""
    return F.when(before == 0, 0.0).otherwise((after - before) / before * 100)


def is_price_drop(threshold: float | Column = rules.DEFAULT_THRESHOLD) -> Column:
    """Return whether the price dropped by at least ``threshold`` percent."""
    return F.col("change_percent") <= -threshold


def units_sold() -> Column:
    """Return the decrease in stock quantity, or 0 for restocks and null quantities."""
    return F.greatest(-F.col("change_quantity").cast("bigint"), F.lit(0))


def trend_aggregates(column: str) -> list[Column]:
    """Return aggregate expressions for the mean change, the counts by direction, and the total count."""
    change = F.col(column)
    return [
        F.avg(change).alias("avg_change"),
        F.count_if(change > 0).alias("increases"),
        F.count_if(change < 0).alias("decreases"),
        F.count_if(change == 0).alias("no_change"),
        F.count("*").alias("total_changes"),
    ]


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))
