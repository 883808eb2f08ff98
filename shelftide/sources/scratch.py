"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelftide.session import run_concurrently
from shelftide.sources.files import Folder

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A location that nothing uses yet, in this application's folder under ``spark.checkpoint.dir``."""
    return f"{_scoped_scratch_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back using ``spark``, which defaults to their own session.

    This truncates the lineage, allows downstream column pruning, and gives Spark accurate size
    statistics for planning broadcast joins.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit, so that long-running streams do not fill the disk."""
    with Folder(spark, _application_folder(spark)).temporary_subfolder() as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = _local_temp_root().name
    return f"{root.rstrip('/')}/shelftide-{sc.applicationId}"


@cache
def _local_temp_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="shelftide-", ignore_cleanup_errors=True)
