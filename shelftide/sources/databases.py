"""Read and upsert entity tables in a SQL database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from shelftide.sources.schemas import ENTITY_SCHEMAS, conform_to_schema
from shelftide.sources.store import Tables, no_rows


@dataclass(frozen=True)
class SqlDatabase:
    """JDBC source and sink for entity tables, using at most ``connections`` concurrent connections per table.

    The database must support standard ``MERGE`` and double-quoted identifiers, such as PostgreSQL 15 or later.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 10
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel by id range, creating it if missing. Filters and projections are pushed down."""
        self._write(no_rows(self.spark, ENTITY_SCHEMAS[table]), table, "ignore")
        min_id, max_id = (
            self._reader(
                f'(SELECT MIN("id") AS low, MAX("id") AS high FROM {table}) ends'
            )
            .load()
            .first()
        )
        partition_options = {
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
            "numPartitions": self.connections,
        }
        return conform_to_schema(
            self._reader(table)
            .options(partitionColumn="id", **partition_options)
            .load(),
            ENTITY_SCHEMAS[table],
        )

    def upsert(self, tables: Tables) -> None:
        """Upsert rows into each table by id.

        Spark's JDBC writer can only insert, so rows are written to a staging table and applied
        with a single ``MERGE``. Each table is therefore updated atomically.
        """
        for table, df in tables.items():
            staging_table = f"incoming_{uuid4().hex}"
            columns = [f'"{name}"' for name in ENTITY_SCHEMAS[table].names]
            merge_sql = f"""
                MERGE INTO {table} t USING {staging_table} s ON t."id" = s."id"
                WHEN MATCHED THEN UPDATE SET {", ".join(f"{name} = s.{name}" for name in columns[1:])}
                WHEN NOT MATCHED THEN INSERT ({", ".join(columns)}) VALUES ({", ".join(f"s.{name}" for name in columns)})
            """
            self._write(
                no_rows(self.spark, ENTITY_SCHEMAS[table]),
                staging_table,
                "errorifexists",
            )
            try:
                self._write(
                    conform_to_schema(df, ENTITY_SCHEMAS[table]),
                    staging_table,
                    "append",
                )
                self._execute(merge_sql)
            finally:
                self._execute(f"DROP TABLE {staging_table}")

    def _reader(self, table: str) -> DataFrameReader:
        settings = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, **settings
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        settings = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        df.write.format("jdbc").options(url=self.url, dbtable=table, **settings).mode(
            mode
        ).save()

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()
