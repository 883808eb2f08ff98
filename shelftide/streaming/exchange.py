"""Sync entity tables and messages between a store and the services' database and message broker."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.measures import is_true
from shelftide.session import run_concurrently
from shelftide.sources.databases import SqlDatabase
from shelftide.sources.files import Folder
from shelftide.sources.schemas import EXPORTED_SCHEMAS, QUEUE_SCHEMAS
from shelftide.sources.scratch import materialize_all
from shelftide.sources.store import Store, Tables
from shelftide.streaming.runner import Feed, Query, Stream, run_queries


def database_and_broker_exchange(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database_url: str | None = None,
    brokers: str | None = None,
    topic_folder: str | None = None,
) -> DataFrame:
    """Sync the store with a SQL database and publish the outbox records queued since the last run.

    Records are published to Kafka or to a folder, for streams configured with the same ``brokers`` or
    ``topic_folder`` to consume. Returns row counts per table or topic and direction (``out`` or ``in``).
    """
    if not (database_url or brokers or topic_folder):
        raise ValueError("Name a database_url, brokers or a topic_folder.")
    store = Store.for_job(spark, source, target)
    sync_results = (
        sync_tables(store, SqlDatabase(spark, database_url), list(EXPORTED_SCHEMAS))
        if database_url
        else ()
    )
    counts = [
        (name, direction, df.count())
        for direction, tables in zip(("out", "in"), sync_results)
        for name, df in tables.items()
    ]
    for topic in filter(store.has, QUEUE_SCHEMAS):
        kafka_stream = Stream(store, f"{topic}-to-kafka")
        queries = (
            [kafka_stream.into_kafka(kafka_stream.table(topic), brokers)]
            if brokers
            else []
        )
        for query in queries + (
            [build_publisher_query(store, topic, topic_folder)] if topic_folder else []
        ):
            run_queries(Feed(), query)
            counts += (
                [(topic, "out", sent_count)]
                if (sent_count := query.reporter.totals["rows_read"])
                else []
            )
    return spark.createDataFrame(
        counts, "name string, direction string, row_count bigint"
    )


def build_publisher_query(store: Store, topic: str, topic_folder: str) -> Query:
    """Build the query that appends a topic's committed outbox records to its subfolder exactly once."""
    folder = Folder(store.spark, topic_folder)
    stream = Stream(store, f"{topic}-to-{crc32(folder.uri.encode()):08x}")
    return stream.into_folder(stream.table(topic), folder.path(topic))


def sync_tables(
    store: Store, database: SqlDatabase, tables: Sequence[str]
) -> tuple[Tables, Tables]:
    """Sync inserts, updates and soft deletes in both directions, resolving conflicts by last-write-wins.

    Returns the rows sent to the database and the rows received from it.
    """
    store_tables = {table: store.read(table) for table in tables}
    database_tables = dict(zip(tables, materialize_all(*map(database.read, tables))))

    def get_changes(source_tables: Tables, target_tables: Tables) -> Tables:
        newer_rows = {
            table: _get_newer_rows(source_tables[table], target_tables[table])
            for table in tables
        }
        empty_flags = run_concurrently(
            store.spark, *(df.isEmpty for df in newer_rows.values())
        )
        return {
            table: df
            for (table, df), is_empty in zip(newer_rows.items(), empty_flags)
            if not is_empty
        }

    def join_received_with_store(join_type: str) -> Tables:
        return {
            table: df.join(store_tables[table], "id", join_type)
            for table, df in received.items()
        }

    sent = get_changes(store_tables, database_tables)
    received = get_changes(database_tables, store_tables)
    database.upsert(sent)
    for table in received:
        store.note_import(table)
    store.commit(
        append=join_received_with_store("left_anti"),
        change=join_received_with_store("left_semi"),
    )
    return sent, received


def _get_newer_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    changed_at = F.greatest("updated_at", "deleted_at")
    joined = source_df.join(
        target_df.select("id", changed_at.alias("other_changed_at")), "id", "left"
    )
    return joined.where(~is_true(changed_at <= F.col("other_changed_at"))).select(
        source_df.columns
    )
