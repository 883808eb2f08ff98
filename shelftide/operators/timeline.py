"""Skew-tolerant window functions per key (previous value, next value, running sum).

A regular window sorts all rows of a key in a single task. A :class:`Timeline` first takes a small
sample to detect hot keys, which have too many rows for one task. These are range-partitioned into
*slices* at sampled cut points, and the window runs per slice. Each slice needs only one carry-over
value per column from the preceding slices, computed by aggregating the hot keys alone. Other keys
are not split, so the rows are shuffled once, as with a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelftide.session import get_hot_key_threshold, get_shuffle_partitions
from shelftide.sources.scratch import materialize

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

# The hot key's id (null for keys that are not split) and the slice index within that key.
_SLICE_KEY = ["_hot_key", "_slice"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding, or following, rows with the same key, excluding the current row."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate ``value`` over a window from the partition's start (or end) up to, but excluding, the current row."""
        direction = F.desc if self.looks_ahead else F.asc
        window: WindowSpec = Window.partitionBy(*partition_by).orderBy(
            *map(direction, order_by)
        )
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return an expression that aggregates a whole slice without requiring sorted input."""
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))


def last_before(value: str | Column) -> RunningAggregate:
    """Return the last non-null value among the preceding rows."""
    return RunningAggregate(_to_column(value), _last_non_null, F.coalesce)


def first_after(value: str | Column) -> RunningAggregate:
    """Return the first non-null value among the following rows."""
    return RunningAggregate(
        _to_column(value), _last_non_null, F.coalesce, looks_ahead=True
    )


def sum_before(value: str | Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(_to_column(value), F.sum, _null_safe_add)


def sum_after(value: str | Column) -> RunningAggregate:
    """Return the sum over the following rows, or 0 if there are none."""
    return RunningAggregate(_to_column(value), F.sum, _null_safe_add, looks_ahead=True)


def min_before(value: str | Column) -> RunningAggregate:
    """Return the minimum over the preceding rows."""
    return RunningAggregate(_to_column(value), F.min, F.least)


def max_before(value: str | Column) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(_to_column(value), F.max, F.greatest)


def count_before(condition: str | Column | None = None) -> RunningAggregate:
    """Count the preceding rows, optionally only those that match ``condition``."""
    return sum_before(
        F.lit(1) if condition is None else _to_column(condition).cast("int")
    )


def count_after(condition: str | Column | None = None) -> RunningAggregate:
    """Count the following rows, optionally only those that match ``condition``."""
    return replace(count_before(condition), looks_ahead=True)


@dataclass(frozen=True)
class Timeline:
    """A DataFrame partitioned by key and ordered within each key. Create one with :meth:`of`."""

    _rows: DataFrame
    _key: Sequence[str]
    _order: Sequence[str]
    _is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Order rows by the ``order_by`` columns, ascending with nulls first, within each ``key``.

        ``df`` is sampled here and read again later, so pass a table scan or a materialized result.
        Rows with equal key and sort values always land in the same slice, so deduplicate first.
        """
        rows_per_slice, max_slices = _plan_slices(df, key)
        if max_slices < 2:
            return cls(df, key, order_by, False)
        # Safe to broadcast: there are fewer cut points than slices, and the shuffle partition count bounds those.
        cut_points = F.broadcast(_cut_points(df, key, order_by, rows_per_slice))
        sliced = (
            df.withColumn("_key", F.struct(*key))
            .join(cut_points, "_key", "left")
            .withColumn("_slice", F.lit(0))
        )
        # Binary search for each row's slice index: the number of cut points at or before it.
        for bit in range(max_slices.bit_length(), -1, -1):
            is_at_or_after_cut = F.get(
                "_cuts", F.col("_slice") + (2**bit - 1)
            ) <= F.struct(*order_by)
            sliced = sliced.withColumn(
                "_slice",
                F.col("_slice") + F.when(is_at_or_after_cut, 2**bit).otherwise(0),
            )
        return cls(sliced.select(*df.columns, *_SLICE_KEY), key, order_by, True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._rows.drop(*_SLICE_KEY)

    def where(self, condition: str | Column) -> "Timeline":
        """Filter the rows. Subsequent aggregates only include the rows that match."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per running aggregate. Chained calls can reference these columns and reuse the shuffle."""
        partition_by = [*self._key, *_SLICE_KEY] if self._is_sliced else self._key
        df = self._rows.withColumns(
            {
                name: agg.over(agg.value, partition_by, self._order)
                for name, agg in aggregates.items()
            }
        )
        carry_values = {name: F.lit(None) for name in aggregates}
        if self._is_sliced:
            # Safe to broadcast: one row per slice, again bounded by the shuffle partition count.
            df = df.join(F.broadcast(self._carry(aggregates)), _SLICE_KEY, "left")
            carry_values = {name: F.col("_carry")[name] for name in aggregates}
        df = df.withColumns(
            {
                name: agg.combine(F.col(name), carry_values[name])
                for name, agg in aggregates.items()
            }
        )
        return replace(self, _rows=df.drop("_carry"))

    def _carry(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, compute each aggregate over the preceding (or following) slices."""
        partial_aggregates = (
            self._rows.where("_hot_key IS NOT NULL")
            .groupBy(*_SLICE_KEY)
            .agg(
                *(
                    agg.summary(self._order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_cols = [
            agg.over(F.col(name), ["_hot_key"], ["_slice"]).alias(name)
            for name, agg in aggregates.items()
        ]
        return materialize(
            partial_aggregates.select(
                *_SLICE_KEY, F.struct(*carry_cols).alias("_carry")
            )
        )


def forward_as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each probe to the first event with the same key at or after the probe's timestamp.

    Both sides need the ``key`` columns and ``time_col``. The event is added as the struct ``output_col``,
    or null if none matches. The other event columns break timestamp ties, and events must be distinct.
    """
    payload_cols = [
        column for column in events.columns if column not in (*key, time_col)
    ]
    # Order among probes with the same timestamp is irrelevant; a hash tiebreaker lets them be split across slices.
    tagged_probes = probes.withColumns(
        {"_is_event": F.lit(False), "_tie": F.xxhash64(*probes.columns)}
    )
    tagged_events = events.select(
        *key,
        time_col,
        F.lit(True).alias("_is_event"),
        F.struct(time_col, *payload_cols).alias("_event")
    )
    combined = tagged_probes.unionByName(tagged_events, allowMissingColumns=True)
    timeline = Timeline.of(
        combined, key, [time_col, "_is_event", "_tie", "_event"]
    ).add(**{output_col: first_after("_event")})
    return timeline.rows.where("NOT _is_event").select(*probes.columns, output_col)


def _plan_slices(df: DataFrame, key: Sequence[str]) -> tuple[float, int]:
    """Return the target number of rows per slice and the estimated slice count of the largest key."""
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_SLICE / get_hot_key_threshold(spark))
    key_sizes = (
        df.sample(fraction, seed=1)
        .groupBy(*key)
        .agg((F.count("*") / fraction).alias("rows"))
    )
    total_rows, max_key_rows = (
        size or 0 for size in key_sizes.agg(F.sum("rows"), F.max("rows")).first()
    )
    rows_per_slice = max(
        get_hot_key_threshold(spark),
        total_rows / (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    return rows_per_slice, int(max_key_rows / rows_per_slice)


def _cut_points(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], rows_per_slice: float
) -> DataFrame:
    """Return the sorted slice boundaries of each key estimated to fill at least two slices."""
    samples_per_slice = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    sample = df.sample(samples_per_slice / rows_per_slice, seed=1).groupBy(
        F.struct(*key).alias("_key")
    )
    points = sample.agg(
        F.sort_array(F.collect_list(F.struct(*order_by))).alias("points")
    )
    return materialize(
        points.where(F.size("points") >= 2 * samples_per_slice).select(
            "_key",
            F.monotonically_increasing_id().alias("_hot_key"),
            F.filter(
                "points",
                lambda _, index: (index > 0) & (index % samples_per_slice == 0),
            ).alias("_cuts"),
        )
    )


def _to_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
