"""Atomic commits, a store's only addition to plain Parquet: a run's folders and manifest are published together.

A job writes to a draft folder and commits by renaming it::

    run=7/_list.json
    run=7/table=price_histories/part=added-<random>/
    run=7/table=products/part=changed/

This makes ``run`` an ordinary partition column, and a file stream on ``run=*/table=NAME/part=added-*``
sees only a table's committed rows. Files are never modified or deleted.
"""

import json
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide.operators.joins import union_all
from shelftide.sources.files import Folder

Manifest = dict[str, dict[str, Any]]

DRAFTS_DIR = "_drafts"

_MANIFEST_FILE = "_list.json"
_MAX_COMMIT_ATTEMPTS = 20
_DRAFT_RUN_NUMBER = 2**31 - 1


class CommitConflict(RuntimeError):
    """Another job modified the same table concurrently. Nothing was committed, so the job is safe to retry."""


def get_latest_run(store: Folder) -> tuple[int, Manifest]:
    """Return the store's latest run number and its manifest of ``tables`` and ``marks``."""
    # Run numbers are contiguous, so an exponential search finds the latest without listing them all.
    run, step = 0, 1
    while step:
        run, step = (
            (run + step, 2 * step)
            if store.has(f"run={run + step}")
            else (run, step // 2)
        )
    return run, (
        json.loads(store.read_text(f"run={run}/{_MANIFEST_FILE}"))
        if run
        else {"tables": {}, "marks": {}}
    )


def create_draft(spark: SparkSession, store: Folder) -> Folder:
    """Return a unique staging folder for an uncommitted run."""
    return Folder(spark, store.path(f"{DRAFTS_DIR}/{uuid4().hex}"))


def commit_draft(
    store: Folder, draft: Folder, update_manifest: Callable[[Manifest], Manifest]
) -> tuple[int, Manifest]:
    """Commit a draft as the next run, deriving its manifest from the latest one. Return the run number and manifest."""
    for _ in range(_MAX_COMMIT_ATTEMPTS):
        run, latest_manifest = get_latest_run(store)
        run_dir = f"run={run + 1}"
        manifest_json = json.dumps(update_manifest(latest_manifest), indent=1).replace(
            draft.uri.removeprefix(store.path("")), run_dir
        )
        draft.write_text(_MANIFEST_FILE, manifest_json)
        if store.publish(draft, run_dir):
            return run + 1, json.loads(manifest_json)
    raise CommitConflict(f"Other jobs kept committing to {store.uri}")


def appended_folders_glob(store_uri: str, table: str) -> str:
    """Return a glob matching every folder of rows appended to a table by committed runs."""
    return f"{store_uri}/run=*/table={table}/part=added-*"


def group_by_root(folders: Sequence[str]) -> dict[str, list[str]]:
    """Group folders by their root path: the store, draft or export that contains them."""

    def get_root(folder: str) -> str:
        run_path, table_separator, _ = folder.rpartition("/table=")
        parent, _, name = (run_path if table_separator else folder).rpartition("/")
        return run_path if table_separator and not name.startswith("run=") else parent

    return {
        root: list(paths)
        for root, paths in groupby(sorted(folders, key=get_root), get_root)
    }


def read_partitioned(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given folders with their partition columns: ``run`` and, where present, ``day``."""
    scans = [
        spark.read.schema(schema).option("basePath", root).parquet(*paths)
        for root, paths in group_by_root(folders).items()
    ]
    draft_run = F.lit(_DRAFT_RUN_NUMBER)
    return union_all(
        scan if "run" in scan.columns else scan.withColumn("run", draft_run)
        for scan in scans
    )
