"""Integrity checks for constraints that file-based storage does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators.catalog import get_active_variants
from shelftide.operators.joins import union_all
from shelftide.operators.timeline import Timeline, count_after, last_before
from shelftide.sources.schemas import FOREIGN_KEYS
from shelftide.sources.store import Store


def history_chain_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return price and stock history rows that break the continuity of a variant's history.

    The ``problem`` is *incomplete* (a value is null), *repeat* (duplicates the previous change), *gap*
    (the old value differs from the previous row's new value) or *stale_variant* (the latest change
    does not match the variant's current value).
    """
    store = Store(spark, source)
    changes = union_all(
        store.live(f"{measure}_histories").select(
            F.lit(measure).alias("measure"),
            F.col("id").alias("history_id"),
            "variant_id",
            "created_at",
            F.col(f"previous_{measure}").cast("double").alias("old"),
            F.col(f"new_{measure}").cast("double").alias("new"),
        )
        for measure in ("price", "stock")
    )
    is_complete = F.col("old").isNotNull() & F.col("new").isNotNull()
    timeline = Timeline.of(
        changes.where(is_complete),
        ["measure", "variant_id"],
        ["created_at", "history_id"],
    )
    with_previous = timeline.add(
        before=last_before(F.struct("old", "new")), later=count_after()
    ).rows
    continuity_error = F.expr(
        "CASE WHEN before = struct(old, new) THEN 'repeat' WHEN before.new != old THEN 'gap' END"
    )
    candidates = with_previous.withColumn("link", continuity_error).where(
        "link IS NOT NULL OR later = 0"
    )

    variants = get_active_variants(
        store.read("variants"), F.struct("price", "stock_count").alias("variant")
    )
    current_value = "IF(measure = 'price', variant.price, variant.stock_count)"
    is_stale = (
        f"later = 0 AND variant IS NOT NULL AND {current_value} IS DISTINCT FROM new"
    )
    problems = F.array_compact(
        F.array("link", F.when(F.expr(is_stale), "stale_variant"))
    )
    violations = candidates.join(variants, "variant_id", "left").withColumn(
        "problem", F.explode(problems)
    )
    incomplete = changes.where(~is_complete).withColumn("problem", F.lit("incomplete"))
    return union_all([violations, incomplete]).select(
        "measure", "history_id", "problem", "variant_id"
    )


def store_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """For each foreign key, count the live rows with a null, missing or soft-deleted reference."""
    store = Store(spark, source)
    relations = {
        f"{table}.{column}": (table, column, target)
        for table, column, target in FOREIGN_KEYS
    }
    references = union_all(
        store.live(table).selectExpr(
            f"'{name}' AS relation", f"'{target}' AS target", f"{column} AS id"
        )
        for name, (table, column, target) in relations.items()
    )
    targets = union_all(
        store.read(target).select(
            F.lit(target).alias("target"),
            "id",
            F.col("deleted_at").isNull().alias("is_live"),
        )
        for target in sorted({target for _, _, target in FOREIGN_KEYS})
    )
    reference_counts = references.groupBy("relation", "target", "id").agg(
        F.count("*").alias("rows")
    )
    joined = reference_counts.join(targets, ["target", "id"], "left")
    conditions = {
        "live_rows": "true",
        "null_refs": "id IS NULL",
        "missing_refs": "id IS NOT NULL AND is_live IS NULL",
        "deleted_refs": "NOT is_live",
    }
    # Add zero-count rows so that foreign keys of empty tables are still reported.
    zero_counts = spark.range(1).select(
        F.explode(F.lit(list(relations))).alias("relation"), F.lit(0).alias("rows")
    )
    counts = (
        F.expr(f"sum(IF({condition}, rows, 0))").alias(name)
        for name, condition in conditions.items()
    )
    return union_all([joined, zero_counts]).groupBy("relation").agg(*counts)
