"""Upserts and surrogate id generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftide.operators.timeline import Timeline, count_before
from shelftide.session import get_shuffle_partitions
from shelftide.sources.schemas import GENERATED_ID_RANGE
from shelftide.sources.store import overlaid

_ID_BUCKETS_PER_PARTITION = 4


def assign_surrogate_ids(
    df: DataFrame, base_id: int, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Assign each row an ``id`` from the block above ``base_id``. Within a ``key``, ids follow ``order_by``.

    ``key`` and ``order_by`` together must uniquely identify a row. Rows are hashed into buckets that
    are numbered independently and interleaved in the id space. This leaves gaps, but avoids a global
    sort and is deterministic across task retries. With ``order_by``, the input is read more than once.
    """
    num_buckets = _ID_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(num_buckets)))
    if order_by:
        # Keys need not be unique in this case, so a hot key can skew its bucket.
        numbered = (
            Timeline.of(bucketed, ["_lane"], [*key, *order_by])
            .add(_turn=count_before())
            .rows
        )
    else:
        numbered = bucketed.withColumn(
            "_turn", F.row_number().over(Window.partitionBy("_lane").orderBy(*key)) - 1
        )
    id_offset = F.expr(f"bigint(_turn) * {num_buckets} + _lane + 1")
    new_id = F.when(
        id_offset <= GENERATED_ID_RANGE.step, id_offset + base_id
    ).otherwise(F.raise_error("Too many new rows for one run."))
    return numbered.withColumn("id", new_id).drop("_lane", "_turn")


def upsert_rows(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], max_id: int
) -> DataFrame:
    """Upsert incoming rows, one per key, into an entity table, and return only the matched and inserted rows.

    An active row keeps its id and is updated with every incoming column except ``created_at``, unless
    its ``last_seen`` is newer than the incoming one. Soft-deleted rows are never restored, and unmatched
    keys are inserted. Each row gets an ``outcome`` (updated, kept or inserted). Matched rows also get
    their existing id as ``stored_id`` and the incoming values as an ``incoming`` struct.
    """
    key = list(key)
    value_columns = [column for column in incoming.columns if column not in key]
    matched = existing.join(
        incoming.select(*key, F.struct(*value_columns).alias("incoming")), key
    )

    def choose_value(new_expr: str, old_expr: str) -> Column:
        freshness_condition = "last_seen IS NULL OR last_seen <= incoming.last_seen"
        return F.expr(
            f"IF(deleted_at IS NULL AND ({freshness_condition}), {new_expr}, {old_expr})"
        )

    assignments = {
        name: choose_value(
            f"incoming.{name}", name if name in existing.columns else "NULL"
        )
        for name in value_columns
    }
    assignments["created_at"] = F.coalesce("created_at", "incoming.created_at")
    assignments |= {
        "stored_id": F.col("id"),
        "outcome": choose_value("'updated'", "'kept'"),
    }
    merged = matched.withColumns(assignments)
    inserted = assign_surrogate_ids(
        incoming.join(existing.select(*key), key, "left_anti"), max_id, key
    )
    return merged.unionByName(
        inserted.withColumn("outcome", F.lit("inserted")), allowMissingColumns=True
    )


def with_untouched_rows(existing: DataFrame, upserted: DataFrame) -> DataFrame:
    """Return the full table after an upsert: the :func:`upsert_rows` output plus all other rows with outcome kept."""
    return overlaid(
        existing.withColumns({"stored_id": F.col("id"), "outcome": F.lit("kept")}),
        upserted,
    )
