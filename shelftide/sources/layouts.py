"""Physical layouts of compacted tables, which let queries for a few keys or days skip most files.

Only built-in Spark and Parquet features are used. *Bucketing* maps a unique key to one file and lets
joins on that key run without shuffling the table. *Partitioning by day* turns a time range into a
partition filter. *Sorting* gives each row group a narrow min/max range, and *Bloom filters* skip
row groups whose range covers a value they do not contain.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide.session import get_target_file_bytes

_ROW_GROUPS_PER_FILE = 8


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table. Potentially skewed columns are used for sorting, never for bucketing."""

    sorted_by: Sequence[str] = ()
    bucketed_by: str | None = None
    dated_by: str | None = None
    #: Lookup columns that get a Bloom filter, in addition to the first sort column and the bucket column.
    also_found_by: Sequence[str] = ()

    def write(self, df: DataFrame, path: str, num_files: int) -> int:
        """Write about ``num_files`` files, at least one per day partition. Return the bucket count, or 0 if unbucketed."""
        spark = df.sparkSession
        options = self._parquet_options(spark)
        if self.bucketed_by and num_files > 1:
            num_buckets = min(
                num_files, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
            )
            writer = (
                df.repartition(num_buckets, self.bucketed_by)
                .write.format("parquet")
                .options(path=path, **options)
            )
            with _temporary_external_table(spark) as table_name:
                writer.bucketBy(num_buckets, self.bucketed_by).sortBy(
                    *self.sorted_by
                ).saveAsTable(table_name)
            return num_buckets
        sort_cols = list(self.sorted_by)
        if self.dated_by:
            df = df.withColumn("day", F.to_date(self.dated_by))
            sort_cols = ["day", *sort_cols]
        df = (
            df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
            if sort_cols
            else df.repartition(num_files)
        )
        df.write.options(**options).parquet(
            path, partitionBy="day" if self.dated_by else None
        )
        return 0

    def read_buckets(
        self, spark: SparkSession, path: str, schema: StructType, num_buckets: int
    ) -> DataFrame:
        """Read bucketed output from :meth:`write`, exposing its bucketing metadata to Spark."""
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.bucketed_by}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def _parquet_options(self, spark: SparkSession) -> dict[str, str]:
        options = {
            "parquet.block.size": str(
                get_target_file_bytes(spark) // _ROW_GROUPS_PER_FILE
            ),
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        for column in filter(
            None, (*self.sorted_by[:1], self.bucketed_by, *self.also_found_by)
        ):
            options[f"parquet.bloom.filter.enabled#{column}"] = "true"
            # Parquet picks the smallest sufficient size from this many candidates, each half the size of the previous one.
            options[f"parquet.bloom.filter.candidates.number#{column}"] = "12"
        return options


_EXTERNAL_ID_LAYOUT = Layout(["external_id"], "external_id", also_found_by=["id"])
_PRODUCT_CHILD_LAYOUT = Layout(["product_id"], "external_id", also_found_by=["id"])
_HISTORY_LAYOUT = Layout(["product_id", "created_at", "id"], dated_by="created_at")

_DECLARED_LAYOUTS = {
    **dict.fromkeys(
        (
            "categories",
            "products",
            "brands",
            "sellers",
            "attributes",
            "attribute_values",
        ),
        _EXTERNAL_ID_LAYOUT,
    ),
    **dict.fromkeys(("variants", "images", "videos"), _PRODUCT_CHILD_LAYOUT),
    **dict.fromkeys(("price_histories", "stock_histories"), _HISTORY_LAYOUT),
    "notifications": Layout(
        ["user_id", "id"], dated_by="delivered_at", also_found_by=["id"]
    ),
    "user_favorites": Layout(["product_id", "user_id"]),
    "price_alerts": Layout(["product_id", "user_id", "origin_id"]),
}

# Lookup columns used to sort the remaining tables when they have no key, in order of precedence.
_SEQUENTIAL_ID_COLUMNS = (
    "request_id",
    "msg_offset",
    "product_id",
    "variant_id",
    "fetch_id",
    "attribute_value_id",
    "id",
)


def get_layout(table: str, columns: Sequence[str], key: Sequence[str] = ()) -> Layout:
    """Return a table's declared layout, or derive one from its key or columns."""
    if table in _DECLARED_LAYOUTS:
        return _DECLARED_LAYOUTS[table]
    if key:
        return Layout(
            key, key[-1] if len(key) == 1 or key[-1].endswith("external_id") else None
        )
    return Layout([column for column in _SEQUENTIAL_ID_COLUMNS if column in columns])


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing needs a catalog entry. Dropping an external table keeps its files."""
    table_name = f"shelftide_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
