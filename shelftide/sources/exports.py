"""Validate the tables of a database export and detect changes against previously stored versions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.functions.measures import is_true
from shelftide.operators.joins import union_all
from shelftide.sources.schemas import GENERATED_ID_RANGE, UNIQUE_COLUMNS


class KeyConstraintError(ValueError):
    """Raised when a key column contains null, duplicate or reserved values."""


def has_generated_id() -> Column:
    """Return whether a row's ``id`` was generated by a job rather than by the database."""
    return F.col("id").between(GENERATED_ID_RANGE.start, GENERATED_ID_RANGE.stop)


def validate_keys(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = UNIQUE_COLUMNS
) -> None:
    """Raise :class:`KeyConstraintError` if these columns contain nulls, duplicates or ids reserved for jobs."""
    key_values = union_all(
        df.select(
            F.lit(f"{name}.{column}").alias("key"),
            F.col(column).cast("string").alias("value"),
            (has_generated_id() & F.lit(column == "id")).alias("is_reserved"),
        )
        for name, df in tables.items()
        for column in columns
        if column in df.columns
    )
    value_counts = key_values.groupBy("key", "value", "is_reserved").agg(
        F.count("*").alias("rows")
    )
    invalid_keys = value_counts.where("rows > 1 OR value IS NULL OR is_reserved")
    # Collects at most one row per key column.
    violations = (
        invalid_keys.groupBy("key")
        .agg(F.sum("rows"), F.min("value"))
        .orderBy("key")
        .collect()
    )
    if violations:
        details = (
            f"{key} in {row_count} rows (such as {example!r})"
            for key, row_count, example in violations
        )
        raise KeyConstraintError(
            f"Missing, repeated or reserved keys: {', '.join(details)}"
        )


def compare_versions(
    stored: DataFrame, exported: DataFrame, wins_ties: bool
) -> DataFrame:
    """Flag each exported row with ``is_known`` (its id is already stored) and ``is_news`` (it should be upserted).

    ``is_news`` is false if the stored row is identical or was modified more recently, for example by a crawl.
    """
    changed_at = F.greatest("created_at", "updated_at", "deleted_at")
    stored_versions = stored.select(
        "id", F.struct(*exported.columns).alias("stored"), changed_at.alias("stored_at")
    )
    supersedes_stored = (
        ~is_true(changed_at < F.col("stored_at"))
        if wins_ties
        else is_true(changed_at > F.col("stored_at"))
    )
    should_upsert = (supersedes_stored | F.isnull("stored")) & ~F.struct(
        *exported.columns
    ).eqNullSafe(F.col("stored"))
    joined = exported.join(stored_versions, "id", "left")
    return joined.select(
        *exported.columns,
        F.col("stored").isNotNull().alias("is_known"),
        should_upsert.alias("is_news"),
    )
