"""Helpers for storing model results and evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

_log = logging.getLogger(__name__)


def metrics_table_name(table: str) -> str:
    """Return the name of the metrics table for a results table."""
    return f"{table}_quality"


def stage_results(store: Store, table: str, results: DataFrame) -> DataFrame:
    """Stage a model's results and return the materialized DataFrame."""
    results = materialize(results)
    store.stage(replace={table: results})
    return results


def commit_with_metrics(store: Store, table: str, metrics: DataFrame) -> None:
    """Commit staged results with their metrics, which should be only a few rows as they are also logged."""
    store.commit(replace={metrics_table_name(table): metrics})
    if _log.isEnabledFor(logging.INFO):
        for row in store.read(metrics_table_name(table)).collect():
            _log.info("%s: %s", table, row.asDict())
