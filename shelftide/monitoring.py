"""Per-micro-batch counts of read, rejected and late rows, collected as observed metrics to avoid extra Spark jobs."""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Event
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

METRIC_NAMES = ("rows_read", "redelivered", "refused", "late")

_FINAL_REPORT_TIMEOUT_SECONDS = 30

_log = logging.getLogger(__name__)
_observations: ContextVar[list[Observation] | None] = ContextVar(
    "observations", default=None
)


def observe_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    """Attach aggregate metrics to ``df`` without changing its rows.

    When the result is computed, the metrics are added to the current micro-batch's report, if there is one.
    A non-streaming result must then be written without further transformations.
    """
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    if df.isStreaming:
        return df.observe(uuid4().hex, *metric_columns)
    if (pending := _observations.get()) is None:
        return df
    pending.append(observation := Observation())
    return df.observe(observation, *metric_columns)


class BatchReporter(StreamingQueryListener):
    """Log the :data:`METRIC_NAMES` metrics for each micro-batch of the named query and accumulate them in ``totals``.

    Each log record exposes ``query``, ``batch`` and ``figures`` attributes to handlers of this module's logger.
    """

    def __init__(self, query_name: str):
        self.query_name = query_name
        self.totals = Counter()
        self._within_batches: dict[int, Counter] = defaultdict(Counter)
        self._run_id, self._ended = None, Event()

    @contextmanager
    def listening(self, spark: SparkSession) -> Iterator[None]:
        """Register this listener for a query that is started and stopped within the block."""
        self._run_id, self._ended = None, Event()
        spark.streams.addListener(self)
        try:
            yield
        finally:
            if self._run_id:
                self._ended.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
            spark.streams.removeListener(self)

    @contextmanager
    def counting(self, batch_id: int) -> Iterator[None]:
        """Add the block's :func:`observe_metrics` results to a micro-batch's report, unless the block raises."""
        token = _observations.set([])
        try:
            yield
            for observation in _observations.get():
                self._within_batches[batch_id].update(
                    {name: value or 0 for name, value in observation.get.items()}
                )
        finally:
            _observations.reset(token)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        batch_totals = self._within_batches.pop(progress.batchId, Counter())
        for observed in progress.observedMetrics.values():
            batch_totals.update(observed.asDict())
        for operator in progress.stateOperators:
            batch_totals["redelivered"] += operator.customMetrics.get(
                "numDroppedDuplicateRows", 0
            )
        self.totals.update(batch_totals)
        metrics = {name: batch_totals[name] for name in METRIC_NAMES}
        report = {
            "query": self.query_name,
            "batch": progress.batchId,
            "figures": metrics,
        }
        _log.info("%(query)s, batch %(batch)d: %(figures)s", report, extra=report)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._ended.set()
