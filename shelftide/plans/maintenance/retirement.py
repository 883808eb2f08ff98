"""Find unreferenced folders left in a store by compaction, erasure and interrupted jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.sources.files import Folder
from shelftide.sources.readers import get_reader_positions
from shelftide.sources.runs import DRAFTS_DIR
from shelftide.sources.schemas import MEASURE_COLUMNS
from shelftide.sources.store import Store

# Placeholder for future streams, which replay a history table from its export as long as that export exists.
NEW_STREAMS = "new streams"

# Captures a folder's path relative to its store, which does not depend on the URI used to access the store.
_FOLDER_PATTERN = (
    rf"^.*/((?:run=\d+|{DRAFTS_DIR}/\w+)/table=[^/]+/part=[^/]+(?:/day=[^/]+)?)"
)


def retired_folders(spark: SparkSession, source: str) -> DataFrame:
    """List the folders of a store that no table references, with their sizes. Nothing is deleted.

    A folder ``is_removable`` unless it is still ``needed_by`` a stream that has not consumed it yet.
    Delete removable folders only after every job or micro-batch running during this report has finished,
    since each reads the snapshot it started with. Do not delete the ``run=N`` folders themselves.
    Other stores layered on this one also read its folders, and this report does not account for them.
    """
    store = Store(spark, source)
    if not store.run:
        raise FileNotFoundError(f"There is no store in {source}")
    referenced_paths = [
        (folder,) for table in store.owned() for folder in store.folders(table)
    ]
    in_use = spark.createDataFrame(referenced_paths, "path string").select(
        _folder_from_path()
    )
    # Skip runs committed after the store was opened, since its snapshot does not list their folders.
    unused = (
        _list_data_folders(store)
        .where(F.isnull("run") | (F.col("run") <= store.run))
        .join(in_use, "place", "anti")
    )

    positions = get_reader_positions(store.folder) + [
        (table, NEW_STREAMS, None) for table in _list_replayable_tables(store)
    ]
    readers = spark.createDataFrame(
        positions, "followed string, stream string, position int"
    )
    # A stream reads appended data, and reads a rewritten table only as its initial snapshot.
    is_unread = "kind = 'added' AND run > coalesce(position, 0) OR kind = 'whole' AND run > 0 AND position = 0"
    with_pending_readers = unused.join(
        readers, F.expr(f"table_name = followed AND ({is_unread})"), "left"
    )
    folders = with_pending_readers.groupBy(*unused.columns).agg(
        F.sort_array(F.collect_list("stream")).alias("needed_by")
    )
    return folders.select(
        F.concat(F.lit(store.folder.path("")), "place").alias("folder"),
        *("table_name", "run", "files", "bytes", "needed_by"),
        (F.size("needed_by") == 0).alias("is_removable"),
    )


def _folder_from_path() -> Column:
    return F.regexp_extract("path", _FOLDER_PATTERN, 1).alias("place")


def _list_data_folders(store: Store) -> DataFrame:
    """List the data folders of all runs and drafts without reading file contents. ``run`` is null for drafts."""
    patterns = [
        "run=*",
        *([f"{DRAFTS_DIR}/*"] if store.folder.names(DRAFTS_DIR) else []),
    ]
    reader = store.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    files = (
        reader.load(list(map(store.folder.path, patterns)))
        .select(_folder_from_path(), "length")
        .where("place != ''")
    )
    folders = files.groupBy("place").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    return folders.withColumns(
        {
            "run": F.regexp_extract("place", r"^run=(\d+)", 1).try_cast("int"),
            "table_name": F.regexp_extract("place", "/table=([^/]+)", 1),
            "kind": F.regexp_extract("place", "/part=([a-z]+)", 1),
        }
    )


def _list_replayable_tables(store: Store) -> list[str]:
    export_paths = {
        table: store.origin(table)
        for table in (f"{measure}_histories" for measure in MEASURE_COLUMNS)
    }
    return [
        table
        for table, path in export_paths.items()
        if path and Folder(store.spark, path).exists()
    ]
