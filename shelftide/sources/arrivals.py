"""Deduplicate rows across incremental runs and detect late-arriving events.

Processed ids are stored and compared as bitmaps, with 64 consecutive ids per row. Bitmaps are merged map-side,
so a log with dense ids costs a small fraction of a join on all ids, and ids can still arrive in any order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.monitoring import observe_metrics
from shelftide.operators.joins import skew_join, union_all
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, Tables

# Reason code for late rows.
BEHIND_WATERMARK = "later_rows_were_handled"

_BLOCK_SHIFT = 6
_BLOCK_MASK = (1 << _BLOCK_SHIFT) - 1


def late_table_name(step_name: str) -> str:
    """Return the name of the table that stores a step's late rows."""
    return f"late_{step_name}"


def watermark_table(step_name: str, key: Sequence[str]) -> KeyedTable:
    """Return the table that stores a step's per-key watermark, ``handled_until``."""
    return KeyedTable(f"{step_name}_clocks", list(key) or ["line"])


def stage_late_rows(store: Store, step_name: str, late_rows: DataFrame) -> None:
    """Stage rows to be appended to a step's late-row table."""
    store.stage(
        append={
            late_table_name(step_name): observe_metrics(
                late_rows.withColumn("reason", F.lit(BEHIND_WATERMARK)),
                late=F.count("*"),
            )
        }
    )


def find_unprocessed_rows(
    store: Store, table: str, log: DataFrame, id_column: str
) -> DataFrame | None:
    """Return the log rows whose id is not in the table, or None if the table contains them all."""
    if not store.has(table):
        return log
    processed = store.read(table).where(
        F.col(id_column).between(*_min_max_bounds(log, F.col(id_column)))
    )
    return _filter_by_bitmap(
        log,
        id_column,
        _find_new_id_bitmaps(log, id_column, _to_bitmap(processed, id_column)),
    )


def get_incremental_rows(
    store: Store, step_name: str, log: DataFrame, id_column: str
) -> tuple[DataFrame, Tables]:
    """Return the log rows a step has not processed, and the id bitmaps to append to mark them as processed.

    After the step's first run, there is nothing to append unless there are new rows.
    """
    table = f"handled_{step_name}"
    if not store.has(table):
        return log, {
            table: _to_bitmap(log, id_column)
            .groupBy("id_block")
            .agg(F.bit_or("id_bits").alias("id_bits"))
        }
    new_bitmaps = _find_new_id_bitmaps(
        log,
        id_column,
        store.read(table).where(
            F.col("id_block").between(*_min_max_bounds(log, _block_index(id_column)))
        ),
    )
    new_rows = _filter_by_bitmap(log, id_column, new_bitmaps)
    return (log.limit(0), {}) if new_rows is None else (new_rows, {table: new_bitmaps})


def on_time(
    store: Store, step_name: str, events: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the new events whose event time ``at`` is not behind the step's watermark, and advance the watermark.

    The step keeps one watermark per key. Events older than their key's watermark would be processed
    out of order, so they are routed to the late-row table (see :func:`late_table_name`).
    """
    watermarks = watermark_table(step_name, key)
    on_time_events = materialize(events if key else events.withColumn("line", F.lit(0)))
    if store.has(watermarks.name):
        with_watermarks = materialize(
            skew_join(
                on_time_events,
                watermarks.read(store, among=on_time_events),
                watermarks.key,
            )
        )
        stage_late_rows(
            store,
            step_name,
            with_watermarks.where("at < handled_until").select(events.columns),
        )
        on_time_events = with_watermarks.where("(at < handled_until) IS NOT TRUE")
    watermarks.update(
        store,
        on_time_events.groupBy(*watermarks.key).agg(F.max("at").alias("handled_until")),
    )
    return on_time_events.select(events.columns)


def _block_index(id_column: str) -> Column:
    return F.shiftright(id_column, _BLOCK_SHIFT)


def _bit_mask(id_column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({id_column} & {_BLOCK_MASK}))")


def _to_bitmap(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        _block_index(id_column).alias("id_block"), _bit_mask(id_column).alias("id_bits")
    )


def _min_max_bounds(log: DataFrame, column: Column) -> list[Column]:
    """Return the min and max as scalar subqueries, to avoid scanning old ids when the source has only recent rows."""
    return [log.agg(agg_func(column)).scalar() for agg_func in (F.min, F.max)]


def _find_new_id_bitmaps(
    log: DataFrame, id_column: str, processed_bitmaps: DataFrame
) -> DataFrame:
    """Return bitmaps of the log's unprocessed ids, one row per non-empty block."""
    combined = union_all(
        [
            _to_bitmap(log, id_column),
            processed_bitmaps.withColumnRenamed("id_bits", "handled"),
        ]
    )
    new_bits = F.expr("bit_or(id_bits) & ~coalesce(bit_or(handled), 0) AS id_bits")
    return materialize(combined.groupBy("id_block").agg(new_bits).where("id_bits != 0"))


def _filter_by_bitmap(
    log: DataFrame, id_column: str, bitmaps: DataFrame
) -> DataFrame | None:
    """Return the rows whose id bit is set, or None if ``bitmaps`` is empty. An id range filter prunes the scan."""
    min_block, max_block = bitmaps.agg(F.min("id_block"), F.max("id_block")).first()
    if min_block is None:
        return None
    candidates = log.where(
        F.col(id_column).between(
            min_block << _BLOCK_SHIFT, max_block << _BLOCK_SHIFT | _BLOCK_MASK
        )
    )
    is_set = (_block_index(id_column) == F.col("id_block")) & (
        _bit_mask(id_column).bitwiseAND(F.col("id_bits")) != 0
    )
    return candidates.join(bitmaps, is_set, "left_semi")
