"""Price and stock history archive in Hive-style ``measure=.../change_date=...`` partitions, readable by any engine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelftide.operators.joins import union_all
from shelftide.session import run_concurrently
from shelftide.sources.files import Folder
from shelftide.sources.schemas import TABLE_SCHEMAS
from shelftide.sources.scratch import new_scratch_path
from shelftide.sources.store import Store

HISTORY_TABLES = {"price": "price_histories", "stock": "stock_histories"}


class Archive:
    """Append-only Parquet archive. Loads write only to partitions with new rows. Run one load at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def read(self, measure: str) -> DataFrame:
        """Read the archived history for ``measure``, including the ``change_date`` partition column."""
        schema = StructType(
            [
                *TABLE_SCHEMAS[HISTORY_TABLES[measure]],
                StructField("change_date", DateType()),
            ]
        )
        return self._spark.read.schema(schema).parquet(
            self._folder.path(f"measure={measure}")
        )

    def load(self, measure: str, df: DataFrame) -> None:
        """Append history rows that are not yet archived. Idempotent, and safe to retry after a partial load."""
        df = df.withColumn("change_date", F.to_date("created_at"))
        if self._folder.has(f"measure={measure}"):
            # Limit the archive scan: the date range prunes partitions and the id range prunes row groups.
            bounds = df.agg(
                F.min("id"), F.max("id"), F.min("change_date"), F.max("change_date")
            ).first()
            in_bounds = F.col("id").between(*bounds[:2]) & F.col("change_date").between(
                *bounds[2:]
            )
            df = df.join(
                self.read(measure).where(in_bounds).select("id"), "id", "left_anti"
            )
        writer = (
            df.hint("rebalance", "change_date")
            .write.mode("append")
            .partitionBy("change_date")
        )
        # Committer v2 publishes files on task commit. Otherwise an interrupted load's files would be
        # invisible to the anti join above and then get published along with the next load's.
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        writer.parquet(self._folder.path(f"measure={measure}"))


def history_daily_archive(
    spark: SparkSession, source: str, target: str | None = None, loads: int = 2
) -> DataFrame:
    """Update the archive in ``target`` in ``loads`` id-range batches and return statistics per partition.

    The last id range is reloaded at the end, since it may still be receiving rows.
    """
    archive = Archive(spark, target or new_scratch_path(spark, "archive"))

    def archive_history(measure: str) -> None:
        def read_history() -> DataFrame:
            return Store(spark, source).read(HISTORY_TABLES[measure])

        min_id, max_id = (
            bound or 0 for bound in read_history().agg(F.min("id"), F.max("id")).first()
        )
        range_size = (max_id - min_id) // loads + 1
        for batch in range(loads):
            archive.load(
                measure,
                read_history().where(
                    F.col("id").between(
                        min_id + batch * range_size,
                        min_id + (batch + 1) * range_size - 1,
                    )
                ),
            )
        archive.load(
            measure,
            read_history().where(F.col("id") >= min_id + (loads - 1) * range_size),
        )

    run_concurrently(
        spark, *(partial(archive_history, measure) for measure in HISTORY_TABLES)
    )
    archived = union_all(
        archive.read(measure).withColumn("measure", F.lit(measure))
        for measure in HISTORY_TABLES
    )
    return archived.groupBy("measure", "change_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("variant_id").alias("variant_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
