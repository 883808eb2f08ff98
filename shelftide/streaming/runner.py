"""Run streaming queries against a store with exactly-once semantics and, where needed, ordered processing.

Spark keeps all offsets and operator state in the query's checkpoint. A query writes either to the
store, where each micro-batch is one run, or to Spark's file sink, whose metadata log the next query reads.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import (
    AbstractContextManager,
    ExitStack,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelftide.monitoring import BatchReporter, observe_metrics
from shelftide.operators.joins import union_all
from shelftide.sources import schemas
from shelftide.sources.brokers import KafkaBroker
from shelftide.sources.files import Folder
from shelftide.sources.readers import record_reader_position
from shelftide.sources.runs import (
    CommitConflict,
    appended_folders_glob,
    group_by_root,
    get_latest_run,
)
from shelftide.sources.scratch import materialize, short_lived_scratch
from shelftide.sources.store import Store, no_rows
from shelftide.sources.topics import MESSAGE_KEY_COLUMNS, decode_messages

StageBatchFn = Callable[[Store, DataFrame], None]
# Takes the ID of the query's last completed batch, or None if it has since polled and found no new input.
RecordPositionFn = Callable[[int | None], None]

_MESSAGE_LOG_TABLE = "topic_messages"
_MAX_CONFLICT_RETRIES = 3
# By default, Spark skips files over a week older than the newest, such as a backfill copied with its original mtimes.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class Feed:
    """Source, batch size and trigger settings for a streaming job."""

    #: Kafka servers to read topics from. By default, topics come from the source's message log and the store's queues.
    brokers: str | None = None
    #: Approximate number of input files, or Kafka messages, to process per commit. Does not affect results.
    batch_limit: int | None = None
    #: Trigger interval for a long-running job (such as "30 seconds"). If unset, the job stops once caught up.
    every: str | None = None
    #: A folder to read topics from, to which another store publishes its records.
    topic_folder: str | None = None
    #: How long after its arrival a message can still be redelivered (such as "14 days"). Unbounded if unset.
    redelivery_window: str | None = None


@dataclass(frozen=True)
class Query:
    """A streaming query that is ready to start, with a callback to run once it has caught up."""

    spark: SparkSession
    writer: DataStreamWriter
    reporter: BatchReporter
    settle: Callable[[], None]
    #: Captures the store's latest run and returns a callback that records it as the query's read position.
    bookmark: Callable[[], RecordPositionFn]

    @contextmanager
    def running(self, **trigger: Any) -> Iterator[StreamingQuery]:
        """Start the query and stop it when the context exits."""
        with self.reporter.listening(self.spark):
            query = self.writer.trigger(**trigger).start()
            try:
                yield query
            finally:
                query.stop()

    def keep_bookmarks(self, active_query: StreamingQuery) -> None:
        """Record the query's read position each time it catches up, until it terminates."""
        while active_query.isActive:
            record_position = self.bookmark()
            active_query.processAllAvailable()
            if active_query.isActive:
                record_position(None)


def run_queries(feed: Feed, *queries: Query) -> None:
    """Process each query's backlog in sequence. If ``feed.every`` is set, then run them all until one terminates."""
    for query in queries:
        record_position = query.bookmark()
        with query.running(availableNow=True) as active:
            active.awaitTermination()
            if last_progress := active.lastProgress:
                record_position(
                    last_progress.batchId
                    if "addBatch" in last_progress.durationMs
                    else None
                )
        query.settle()
    if feed.every:
        with ThreadPoolExecutor(len(queries)) as pool, ExitStack() as stack:
            active = [
                stack.enter_context(query.running(processingTime=feed.every))
                for query in queries
            ]
            pool.map(Query.keep_bookmarks, queries, active)
            while not any(query.awaitTermination(1) for query in active):
                continue


class Stream:
    """Builds the sources and the sink of one streaming query on a store.

    File and offset order do not reflect event time, so a job that needs ordering sets ``ordered_by``.
    It then reads the whole backlog, which is split into ordered chunks according to the feed's batch
    limit. For this to work, the job must pass any unknown source columns through to the sink.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        feed: Feed = Feed(),
        ordered_by: Column | None = None,
    ):
        self._store = store
        self._name = name
        self._feed = feed
        self._order = ordered_by
        self._source_limit = feed.batch_limit if ordered_by is None else None
        self._cuts_backlog = ordered_by is not None and bool(feed.batch_limit)
        self._followed: set[str] = set()
        self._reporter = BatchReporter(f"{name} on {store.folder.uri}")
        self._is_new = not store.folder.names(f"_streams/{name}/offsets")
        if self._is_new and store.mark(f"{name} batch", -1) >= 0:
            raise FileNotFoundError(
                f"{name} has run on these tables, but its checkpoint is not in {store.folder.uri}"
            )

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Stream a table's rows from its export and from runs. Undeclared tables require ``schema``."""
        return observe_metrics(
            self._arrivals(name, schema or schemas.TABLE_SCHEMAS[name]),
            rows_read=F.count("*"),
        )

    def handed_over(self, folder: str, schema: StructType | str) -> DataFrame:
        """Stream another query's :meth:`into_folder` output, reading only files committed to the sink's log."""
        return observe_metrics(self._sunk(folder, schema), rows_read=F.count("*"))

    def messages(self, topic: str | None = None) -> DataFrame:
        """Stream the messages of one topic, or of all topics, including duplicates."""
        topics = [topic] if topic else list(schemas.QUEUE_SCHEMAS)
        feed = self._feed
        if feed.brokers:
            df = KafkaBroker(self._store.spark, feed.brokers).stream(
                topics, self._source_limit
            )
        elif feed.topic_folder:
            df = union_all(
                self._sunk(f"{feed.topic_folder}/{name}", schemas.QUEUE_RECORD_SCHEMA)
                for name in topics
            )
        else:
            queued = (
                self._arrivals(name, schemas.QUEUE_RECORD_SCHEMA).where(
                    "consumer IS NULL"
                )
                for name in topics
            )
            df = union_all(
                [
                    *self._fixed(
                        self._store.folders(_MESSAGE_LOG_TABLE),
                        schemas.LOG_SCHEMAS[_MESSAGE_LOG_TABLE],
                    ),
                    *queued,
                ]
            )
        df = df.drop(
            *set(schemas.QUEUE_RECORD_SCHEMA.names)
            - set(schemas.LOG_SCHEMAS[_MESSAGE_LOG_TABLE].names)
        )
        return observe_metrics(
            df.where(F.col("topic") == topic) if topic else df, rows_read=F.count("*")
        )

    def first_deliveries(
        self, df: DataFrame, key: Sequence[str] = MESSAGE_KEY_COLUMNS
    ) -> DataFrame:
        """Deduplicate by ``key`` across batches, keeping the first row.

        The redelivery window is based on processing time rather than event time, so a first delivery
        is never dropped as late. The window cannot be enabled or disabled after the stream's first start.
        """
        if not self._feed.redelivery_window:
            return df.dropDuplicates(list(key))
        timestamped = df.withColumn("_arrived_at", F.current_timestamp())
        timestamped = timestamped.withWatermark(
            "_arrived_at", self._feed.redelivery_window
        )
        return timestamped.dropDuplicatesWithinWatermark(list(key)).drop("_arrived_at")

    def decoded(self, topic: str) -> DataFrame:
        """Stream a topic's deduplicated messages with their payload fields and rejection ``reason``, if any."""
        return observe_metrics(
            decode_messages(self.first_deliveries(self.messages(topic)), topic),
            refused=F.count("reason"),
        )

    def run(
        self, df: DataFrame, stage_batch: StageBatchFn, output_mode: str = "append"
    ) -> Store:
        """Run an :meth:`into_store` query with the feed's trigger settings and return the reopened store."""
        run_queries(self._feed, self.into_store(df, stage_batch, output_mode))
        return self._store.reopen()

    def into_store(
        self,
        df: DataFrame,
        stage_batch: StageBatchFn,
        output_mode: str = "append",
        turn: AbstractContextManager = nullcontext(),
    ) -> Query:
        """Build a query that calls ``stage_batch`` on each batch and commits, all while holding the ``turn`` lock.

        Output and progress are committed atomically. When Spark replays a micro-batch after a failure,
        the progress marker shows how much of it was already committed. On a commit conflict with
        another job, the batch is recomputed on top of that job's result.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with turn, short_lived_scratch(self._store.spark):
                # Even a replayed micro-batch must be computed, since that is what advances Spark's operator state.
                # Reading it back in the job's session enables adaptive query execution for the batch operators.
                for chunk, progress in self._steps(
                    materialize(batch, self._store.spark), batch_id
                ):
                    _retry_on_conflict(
                        partial(self._commit, stage_batch, chunk, batch_id, progress)
                    )

        def create_tables() -> None:
            if self._store.reopen().mark(f"{self._name} batch") is None:
                process_batch(no_rows(self._store.spark, df.schema), -1)

        return self._query(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            create_tables,
        )

    def into_folder(self, df: DataFrame, folder: str) -> Query:
        """Build a query that appends to a file sink, whose log gives readers each row exactly once despite failures."""
        if self._is_new and Folder(self._store.spark, folder).names("_spark_metadata"):
            raise FileExistsError(f"Another query writes to {folder}")
        return self._query(df.writeStream.format("parquet").option("path", folder))

    def into_kafka(self, records: DataFrame, brokers: str) -> Query:
        """Build a query that publishes records to Kafka with at-least-once delivery."""
        broker = KafkaBroker(self._store.spark, brokers)
        return self._query(
            records.writeStream.foreachBatch(lambda batch, _: broker.publish(batch))
        )

    def _query(
        self, writer: DataStreamWriter, on_caught_up: Callable[[], None] = lambda: None
    ) -> Query:
        writer = writer.option(
            "checkpointLocation", self._store.folder.path(f"_streams/{self._name}")
        )
        named_writer = writer.queryName(self._reporter.query_name)
        return Query(
            self._store.spark,
            named_writer,
            self._reporter,
            on_caught_up,
            self._bookmark,
        )

    def _bookmark(self) -> RecordPositionFn:
        folder = self._store.folder
        latest_run = get_latest_run(folder)[0]
        started_batch_ids = folder.names(f"_streams/{self._name}/offsets")

        def record_position(batch_id: int | None) -> None:
            # A query may stop after any batch, and only a new batch without a source limit covers all available input.
            if (
                batch_id is None
                or not self._source_limit
                and str(batch_id) not in started_batch_ids
            ):
                for table in self._followed:
                    record_reader_position(folder, table, self._name, latest_run)

        return record_position

    def _steps(
        self, batch: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame, tuple[str, Any]]]:
        """Yield each uncommitted chunk of a micro-batch and the progress marker to commit with it."""
        store = self._store.reopen()
        batch_marker = f"{self._name} batch"
        chunk_marker = f"{self._name} batch until"
        if store.mark(batch_marker) is not None and (
            batch_id <= store.mark(batch_marker) or batch.isEmpty()
        ):
            return
        if self._cuts_backlog:
            order_type = batch.select(self._order).schema[0].dataType
            partial_batch_id, committed_until = store.mark(chunk_marker, (None, None))
            if partial_batch_id == batch_id:
                batch = batch.where(
                    self._order > F.lit(committed_until).cast(order_type)
                )
            for boundary in self._cut_points(batch):
                yield batch.where(self._order <= F.lit(boundary).cast(order_type)).drop(
                    "_file"
                ), (chunk_marker, [batch_id, boundary])
                batch = batch.where(self._order > F.lit(boundary).cast(order_type))
        yield batch.drop("_file"), (batch_marker, batch_id)

    def _cut_points(self, batch: DataFrame) -> list[str]:
        batch_size = batch.agg(
            F.count("*") if self._feed.brokers else F.count_distinct("_file")
        ).first()[0]
        num_chunks = ceil(batch_size / self._feed.batch_limit)
        if num_chunks < 2:
            return []
        boundaries = F.percentile_approx(
            self._order, [i / num_chunks for i in range(1, num_chunks)]
        )
        return (
            batch.agg(F.array_distinct(boundaries).cast("array<string>")).first()[0]
            or []
        )

    def _commit(
        self,
        stage_batch: StageBatchFn,
        chunk: DataFrame,
        batch_id: int,
        progress: tuple[str, Any],
    ) -> None:
        with self._reporter.counting(batch_id):
            store = self._store.reopen()
            stage_batch(store, chunk)
            store.set_mark(*progress)
            store.commit()

    def _arrivals(self, name: str, schema: StructType | str) -> DataFrame:
        store = self._store
        start_marker = f"{self._name} began {name} with"
        if name in schemas.LOG_SCHEMAS:
            store.read(name)
            return union_all(self._fixed(store.folders(name), schema))
        origin = store.origin(name)
        self._followed.add(name)
        record_reader_position(store.folder, name, self._name)
        if (
            self._is_new
            and store.folders(name, "base")
            and not (origin and Folder(store.spark, origin).exists())
        ):
            # The earliest rows now exist only in a rewritten base, so start from the table's current snapshot.
            store.set_mark(
                start_marker, [store.run, store.folders(name, "base", "added"), []]
            )
            store.commit()
        elif self._is_new and store.lender(name):
            store.set_mark(
                start_marker, [0, [origin] if origin else [], [store.lender(name)]]
            )
            store.commit()
        snapshot_run, snapshot_folders, upstream_uris = store.mark(
            start_marker, (0, [origin] if origin else [], [])
        )
        run = F.regexp_extract("_metadata.file_path", r".*/run=(\d+)/table=", 1).cast(
            "int"
        )
        appends = self._files(
            appended_folders_glob(store.folder.uri, name), schema, run > snapshot_run
        )
        upstream_appends = (
            self._files(appended_folders_glob(uri, name), schema)
            for uri in upstream_uris
        )
        return union_all(
            [*self._fixed(snapshot_folders, schema), *upstream_appends, appends]
        )

    def _fixed(
        self, folders: Sequence[str], schema: StructType | str
    ) -> list[DataFrame]:
        """Return sources for the given paths: always at least one, since checkpoints identify sources by index."""
        groups = group_by_root(folders or [self._store.folder.path("nothing")]).items()
        subpaths_by_root = {
            root: ",".join(folder.removeprefix(f"{root}/") for folder in group)
            for root, group in groups
        }
        return [
            self._files(f"{root}/{{{subpaths}}}", schema)
            for root, subpaths in subpaths_by_root.items()
        ]

    def _sunk(self, folder: str, schema: StructType | str) -> DataFrame:
        return self._files(Folder(self._store.spark, folder).create().uri, schema)

    def _files(
        self, pattern: str, schema: StructType | str, predicate: Column | None = None
    ) -> DataFrame:
        reader = self._store.spark.readStream.schema(schema).options(
            maxFileAge=_UNLIMITED_FILE_AGE
        )
        if self._source_limit:
            reader = reader.option("maxFilesPerTrigger", self._source_limit)
        df = reader.parquet(pattern)
        df = df if predicate is None else df.where(predicate)
        return (
            df.withColumn("_file", F.xxhash64("_metadata.file_path"))
            if self._cuts_backlog
            else df
        )


def _retry_on_conflict(commit: Callable[[], None]) -> None:
    for _ in range(_MAX_CONFLICT_RETRIES):
        with suppress(CommitConflict):
            return commit()
    return commit()
