"""Spark session setup for the CLI, and accessors for the session settings used by operators."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.shelftide.hotKeyRows"
FILE_BYTES_CONF = "spark.shelftide.fileBytes"
LOOKUP_KEYS_CONF = "spark.shelftide.lookupKeys"

# Spark configuration for the CLI. It affects only performance and memory use, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many queries and streams repeat them, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "shelftide") -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` come from the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key may be treated as skewed and split."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "20000"))


def get_target_file_bytes(spark: SparkSession) -> int:
    """Return the approximate target size in bytes for the files and buckets of a compacted table."""
    return int(spark.conf.get(FILE_BYTES_CONF, str(64 << 20)))


def get_max_lookup_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to push down as a file-pruning filter. Larger lookups use a join."""
    return int(spark.conf.get(LOOKUP_KEYS_CONF, "2000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_single_partition_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but one shuffle partition, and so one streaming state partition."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so small Spark jobs can share the cluster, and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
