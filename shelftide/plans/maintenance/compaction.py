"""Compaction of the small files and superseded rows that frequent runs leave in a store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelftide.session import run_concurrently
from shelftide.sources.store import Store


def store_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Compact every table modified since its last rewrite, without changing query results.

    Superseded rows are removed and soft-deleted rows are retained. Each table is laid out for
    pruning on read, in files of about ``spark.shelftide.fileBytes``. For history and notification
    tables, which are partitioned by day, only partitions with added or removed rows are rewritten.
    Jobs and streams resume where they left off, even if they have not yet read the compacted data.
    Returns each table's file count before and after compaction.
    """
    store = Store(spark, source)

    def compact_table(table: str) -> tuple[str, int, int]:
        files_before = len(store.read(table).inputFiles())
        store.compact(table)
        return table, files_before, len(store.read(table).inputFiles())

    if not store.owned():
        raise FileNotFoundError(f"There is no store in {source}")
    report = run_concurrently(
        spark, *(partial(compact_table, table) for table in store.owned())
    )
    store.commit()
    return spark.createDataFrame(
        report, "table_name string, files_before int, files_after int"
    )
