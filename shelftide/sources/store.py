"""A folder of Parquet tables that jobs update atomically.

An *export* is a plain folder with one ``NAME.parquet`` file or folder per table. A *store* is a
folder of :mod:`runs <shelftide.sources.runs>`, whose latest manifest lists each table's folders: a
base, plus the deltas in which later runs appended or upserted rows. A read unions the scans of
these folders and drops rows superseded by a later upsert on the same key.

A job overlays its store on a *source*, usually an export. The source's logs are the job's input.
Its entities become the base of a new store without being copied, and those of any later source are
merged in by id. A later source can therefore be incremental, and it cannot delete rows.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from math import ceil
from operator import and_
from threading import Lock
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide.functions.times import timestamp_lit
from shelftide.operators.joins import skew_join, union_all
from shelftide.session import (
    get_target_file_bytes,
    get_max_lookup_keys,
    run_concurrently,
)
from shelftide.sources import exports, runs, schemas
from shelftide.sources.files import Folder
from shelftide.sources.layouts import Layout, get_layout
from shelftide.sources.runs import CommitConflict
from shelftide.sources.scratch import materialize, new_scratch_path

Tables = Mapping[str, DataFrame]

# Holds the ``user_id`` of each erased account, so that a source cannot reintroduce its rows.
ERASED_USERS_TABLE = "erased_users"

# An export evicted from the merge history is compared again, which yields no changes.
_MAX_TRACKED_EXPORTS = 100
# Spark chooses a broadcast join by compressed file size, but the keys take many times that in driver memory.
_MAX_BROADCAST_KEYS = 200_000
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class _TableState(TypedDict, total=False):
    # An exported table, or a snapshot as of the last rewrite: one folder, or one per day partition.
    base: list[str]
    is_laid_out: bool
    buckets: int
    # Delta folders written since the base. A changed row supersedes older rows with the same key.
    added: list[str]
    changed: list[str]
    changed_rows: int
    key: list[str]
    writes: int
    schema: str
    is_own: bool
    # The exported table it was initialized from, its size then, and the new and existing row counts of later exports.
    origin: str
    origin_bytes: int
    merges: dict[str, list[int] | None]
    # The source store it was inherited from, and its write count there at the time.
    lender: str
    lent_at: int


def live(df: DataFrame) -> DataFrame:
    """Return the rows of an entity that are not soft-deleted."""
    return df.where("deleted_at IS NULL")


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return schemas.conform_to_schema(spark.range(1).select().limit(0), schema)


def overlaid(
    base_df: DataFrame, updates_df: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return ``base_df`` with ``updates_df`` upserted by key."""
    return updates_df.unionByName(
        base_df.join(updates_df.select(*key), list(key), "left_anti"),
        allowMissingColumns=True,
    )


class Store:
    """A snapshot of an export's or store's tables as of opening, plus the writes staged by this instance.

    A commit moves the staged files, so any DataFrame that reads them must be recreated afterwards.
    """

    def __init__(
        self, spark: SparkSession, folder: str, source: "str | Store | None" = None
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.run, self._committed = runs.get_latest_run(self.folder)
        self._source = Store(spark, source) if isinstance(source, str) else source
        self._draft = runs.create_draft(spark, self.folder)
        self._lock = Lock()
        self._staged: dict[str, _TableState] = {}
        self._last_written: dict[str, str] = {}
        self._marks = (
            dict(self._source._committed["marks"])
            if self._source and not self.run
            else {}
        )
        self._borrowed = self._exported() | self._lent_by_source()

    @classmethod
    def for_job(cls, spark: SparkSession, source: str, target: str | None) -> "Store":
        """Open the store ``target`` overlaid on ``source``. Without a target, the job is a dry run in a scratch folder."""
        store = cls(spark, target or new_scratch_path(spark, "store"), str(source))
        if not store._source._tables():
            raise FileNotFoundError(f"There are no tables in {source}")
        tables_to_merge = [
            name for name in store._source._tables() if store._is_later(name)
        ]
        run_concurrently(
            spark, *(partial(store._merge, name) for name in tables_to_merge)
        )
        if store._staged:
            store.commit()
        return store

    def reopen(self) -> "Store":
        """Return a new instance of this store at its latest run."""
        return Store(self.spark, self.folder.uri, self._source)

    def has(self, name: str) -> bool:
        """Return whether the table exists in this store or its source."""
        return name in self._tables()

    def owned(self) -> list[str]:
        """Return the names of the tables written by this store."""
        return sorted(
            name for name, state in self._tables().items() if state.get("is_own")
        )

    def folders(self, name: str, *kinds: str) -> list[str]:
        """Return a table's folders, optionally limited to the given kinds: ``base``, ``added`` or ``changed``."""
        return [
            folder
            for kind in kinds or ("base", "added", "changed")
            for folder in self._table(name).get(kind, [])
        ]

    def origin(self, name: str) -> str | None:
        """Return the path of the exported table that a table was initialized from, if any."""
        return self._table(name).get("origin")

    def lender(self, name: str) -> str | None:
        """Return the URI of the store that a table was inherited from, if any."""
        return self._table(name).get("lender")

    def read(
        self, name: str, tracked: bool = False, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. In a job, a declared table that has not been written yet reads as empty.

        ``tracked`` adds an entity's ``last_seen`` column: the response in which each row last appeared,
        or null if no crawl has written the row. ``among`` is a DataFrame of keys to semi-join on, using
        all of its columns. A small key set prunes the buckets and row groups of a compacted table. A
        large one is joined at each scan, which does not shuffle the table when joining on its bucket column.
        """
        if among is None:
            return self._current(name, tracked)
        pruning_filter = self._pruning_filter(name, among)

        def filter_scan(scan: DataFrame) -> DataFrame:
            pruned_df = scan if pruning_filter is None else scan.where(pruning_filter)
            is_exact = pruning_filter is not None and len(among.columns) == 1
            return (
                pruned_df
                if is_exact
                else skew_join(pruned_df, among, among.columns, "left_semi")
            )

        return self._current(name, tracked, filter_scan)

    def candidates(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table for a join on ``keys_df``, pruning rows by those keys where its layout allows."""
        pruning_filter = self._pruning_filter(name, keys_df)
        return (
            self.read(name)
            if pruning_filter is None
            else self.read(name).where(pruning_filter)
        )

    def during(self, name: str, start: datetime, end: datetime) -> DataFrame:
        """Read the changes or notifications from ``start`` to ``end`` inclusive, pruning other day partitions."""
        df = self._current(
            name,
            is_wanted_day=F.col("day").between(
                F.to_date(timestamp_lit(start)), F.to_date(timestamp_lit(end))
            ),
        )
        return df.where(
            F.col(self._layout(name).dated_by).between(
                timestamp_lit(start), timestamp_lit(end)
            )
        )

    def live(self, name: str) -> DataFrame:
        """Read the rows of an entity that are not soft-deleted."""
        return live(self.read(name))

    def unseen(self, df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet. Appending only these makes a rerun idempotent."""
        if not self.has(name):
            return df
        # Ids and offsets increase over time, so a range filter avoids joining new rows against the full history.
        min_key, max_key = (
            df.agg(agg_fn(key[-1])).scalar() for agg_fn in (F.min, F.max)
        )
        return df.join(
            self.read(name)
            .select(*key)
            .where(F.col(key[-1]).between(min_key, max_key)),
            list(key),
            "left_anti",
        )

    def without_erased(self, df: DataFrame, user_column: str = "user_id") -> DataFrame:
        """Drop the rows whose ``user_column`` references an erased account, if ``df`` has that column."""
        if not self.has(ERASED_USERS_TABLE) or user_column not in df.columns:
            return df
        return skew_join(
            df,
            self.read(ERASED_USERS_TABLE).toDF(user_column),
            user_column,
            "left_anti",
        ).select(df.columns)

    def last_written(self, name: str) -> DataFrame:
        """Read back the most recently staged append or upsert for a table."""
        return self.spark.read.schema(self._schema(name)).parquet(
            self._last_written[name]
        )

    def highest_id(self, name: str) -> int:
        """Return the upper bound of the ids that jobs have allocated in a table. The next write uses the block above it."""
        return schemas.GENERATED_ID_RANGE[self._table(name).get("writes", 0)]

    def imports(self, name: str) -> list[Any]:
        """Return a fingerprint that changes whenever an entity loses rows, or gains rows from outside the store's jobs."""
        origin_sizes = [
            Folder(self.spark, folder).size()
            for folder in self.folders(name)
            if folder == self.origin(name)
        ]
        return [
            *origin_sizes,
            *list(self._table(name).get("merges", {}))[-1:],
            self.mark(f"{name} received"),
        ]

    def note_import(self, name: str) -> None:
        """Change an entity's :meth:`imports` fingerprint on the next commit, so that derived data is recomputed."""
        self.set_mark(f"{name} received", self.run)

    def merge_receipt(self, name: str) -> list[int] | None:
        """Return the new and existing row counts from merging the source's entity, or None if it became the base."""
        return (
            self._table(name)
            .get("merges", {})
            .get(Folder(self.spark, self._source.origin(name)).stamp())
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a mark: a small metadata value that a job stores with its tables, such as a progress checkpoint."""
        return (self._committed["marks"] | self._marks).get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        """Set a mark, to be persisted by the next commit."""
        self._marks[name] = value

    def stage(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        change: Tables | None = None,
        key: Sequence[str] = ("id",),
    ) -> None:
        """Write tables concurrently. They are visible only to this instance until the next commit.

        Rows in ``change`` are upserted and must be unique by ``key``. A table accepts one upsert
        per run. Streaming reads of a table see only appended rows.
        """
        writers = (
            (self._replace, replace),
            (self._add, append),
            (partial(self._add, key=key), change),
        )
        run_concurrently(
            self.spark,
            *(
                partial(writer, *table)
                for writer, tables in writers
                for table in (tables or {}).items()
            ),
        )

    def continue_ids(self, other: "Store") -> None:
        """Advance id allocation for the staged tables, which hold rows from ``other``, so its ids are not reused."""
        for name in self._staged:
            self._update(
                name,
                writes=self._table(name)["writes"]
                + other._table(name).get("writes", 0),
            )

    def compact(
        self, name: str, filter_rows: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Stage a table in its :mod:`layout <shelftide.sources.layouts>` without superseded rows, unless already compacted.

        If the table is already partitioned by day, only partitions that gained or lost a row are rewritten.
        With ``filter_rows``, the table is always rewritten in full, retaining only the rows that it returns.
        """
        state = self._table(name)
        layout = self._layout(name)
        is_base_compacted = (
            state.get("is_laid_out") or name not in schemas.ENTITY_SCHEMAS
        )
        if (
            is_base_compacted
            and not filter_rows
            and not self.folders(name, "added", "changed")
        ):
            return
        stale_folders, state_updates = self.folders(name, "base"), {
            "is_laid_out": True,
            "added": [],
            "changed": [],
        }
        if stale_folders == [self.origin(name)]:
            state_updates["merges"] = state.get("merges", {}) | {
                Folder(self.spark, *stale_folders).stamp(): None
            }
            # Keep the origin for streams that read it, unless no stream can have started from it yet.
            state_updates["origin"] = self.origin(name) if self.run else None
        elif layout.dated_by and state.get("is_laid_out") and not filter_rows:
            stale_folders = self._touched_days(name)
        is_crawled = (
            name in schemas.ENTITY_SCHEMAS
            and "external_id" in schemas.ENTITY_SCHEMAS[name].names
        )
        df = self._current(name, tracked=is_crawled, base=stale_folders)
        path = self._new_path(name, "whole")
        df = filter_rows(df).select(df.columns) if filter_rows else df
        total_bytes = sum(
            Folder(self.spark, folder).size()
            for folder in stale_folders + self.folders(name, "added", "changed")
        )
        state_updates["buckets"] = layout.write(
            df, path, max(ceil(total_bytes / get_target_file_bytes(self.spark)), 1)
        )
        new_partitions = [
            f"{path}/{day}"
            for day in sorted(Folder(self.spark, path).names())
            if day.startswith("day=")
        ]
        unchanged_partitions = sorted(
            set(self.folders(name, "base")) - set(stale_folders)
        )
        self._update(
            name,
            base=unchanged_partitions + new_partitions if layout.dated_by else [path],
            schema=self._schema(name).json(),
            **state_updates,
        )

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        change: Tables | None = None,
    ) -> None:
        """Stage the given tables, then commit all staged writes atomically."""
        self.stage(replace, append, change)
        snapshot = self._committed["tables"] | self._borrowed

        def build_manifest(latest: runs.Manifest) -> runs.Manifest:
            concurrent_updates = {
                name: state
                for name, state in latest["tables"].items()
                if state != self._listed(name)
            }
            for name in self._staged.keys() & concurrent_updates.keys():
                if concurrent_updates[name] != snapshot.get(name):
                    raise CommitConflict(
                        f"Another job changed {name} in {self.folder.uri}"
                    )
            return {
                "tables": snapshot | concurrent_updates | self._staged,
                "marks": latest["marks"] | self._marks,
            }

        self.run, self._committed = runs.commit_draft(
            self.folder, self._draft, build_manifest
        )
        self._staged, self._borrowed, self._last_written, self._marks = {}, {}, {}, {}
        self._draft = runs.create_draft(self.spark, self.folder)

    def _listed(self, name: str) -> _TableState | None:
        return self._committed["tables"].get(name)

    def _tables(self) -> dict[str, _TableState]:
        return self._committed["tables"] | self._borrowed | self._staged

    def _table(self, name: str) -> _TableState:
        return self._tables().get(name, {})

    def _schema(self, name: str, tracked: bool = False) -> StructType:
        schema = schemas.TABLE_SCHEMAS.get(name) or StructType.fromJson(
            json.loads(self._table(name)["schema"])
        )
        return StructType([*schema, schemas.LAST_SEEN_FIELD]) if tracked else schema

    def _layout(self, name: str) -> Layout:
        return get_layout(
            name, self._schema(name).names, self._table(name).get("key", ())
        )

    def _current(
        self,
        name: str,
        tracked: bool = False,
        filter_scan: Callable[[DataFrame], DataFrame] = lambda scan: scan,
        is_wanted_day: Column | None = None,
        base: list[str] | None = None,
    ) -> DataFrame:
        """Apply ``filter_scan`` to each scan of a table, union the results and drop rows superseded by a later run."""
        if not self.has(name) and not (
            self._source
            and name in schemas.TABLE_SCHEMAS
            and name not in schemas.LOG_SCHEMAS
        ):
            raise FileNotFoundError(
                f"There is no table {name} in {(self._source or self).folder.uri}"
            )
        state, schema, scans = self._table(name), self._schema(name, tracked), []
        base = state.get("base", []) if base is None else base
        read_parquet = self.spark.read.schema(schema).parquet
        if base and state.get("buckets"):
            scans.append(
                self._layout(name).read_buckets(
                    self.spark, *base, schema, state["buckets"]
                )
            )
        elif base and state.get("is_laid_out") and self._layout(name).dated_by:
            partitioned_df = runs.read_partitioned(
                self.spark, base, StructType([*schema]).add("day", "date")
            )
            scans.append(
                (
                    partitioned_df
                    if is_wanted_day is None
                    else partitioned_df.where(is_wanted_day)
                ).selectExpr(*schema.names)
            )
        elif base:
            scans.append(read_parquet(*base))
        scans = [
            *map(filter_scan, scans),
            *(
                [filter_scan(read_parquet(*state["added"]))]
                if state.get("added")
                else []
            ),
        ]
        if state.get("changed"):
            changes_df = runs.read_partitioned(
                self.spark, state["changed"], schema
            ).drop("table", "part")
            versions_df = union_all(
                [
                    *(scan.withColumn("run", F.lit(0)) for scan in scans),
                    filter_scan(changes_df),
                ]
            )
            is_single_delta = not scans and len(state["changed"]) == 1
            scans = [
                (
                    versions_df
                    if is_single_delta
                    else _drop_superseded_versions(versions_df, changes_df, state)
                )
            ]
        if not scans:
            return no_rows(self.spark, schema)
        return union_all(scans).selectExpr(*(f"`{column}`" for column in schema.names))

    def _pruning_filter(self, name: str, keys_df: DataFrame) -> Column | None:
        """Build a pushdown predicate from the key values, or return None if there are too many or the layout cannot use it."""
        if not self._table(name).get("is_laid_out"):
            return None
        key_rows = keys_df.distinct().take(get_max_lookup_keys(self.spark) + 1)
        if len(key_rows) > get_max_lookup_keys(self.spark):
            return None
        return reduce(
            and_,
            (
                _is_in(column, {row[column] for row in key_rows})
                for column in keys_df.columns
            ),
        )

    def _touched_days(self, name: str) -> list[str]:
        """Return the day partitions in which a row was appended or upserted, or from which an upsert moved a row."""
        schema = self._schema(name)
        base = self.folders(name, "base")
        key = self._table(name).get("key")
        read_parquet = self.spark.read.schema(schema).parquet
        affected_df = read_parquet(*self.folders(name, "added", "changed"))
        if base and (changed_folders := self.folders(name, "changed")):
            affected_df = affected_df.unionByName(
                read_parquet(*base).join(
                    read_parquet(*changed_folders), key, "left_semi"
                )
            )
        day = F.coalesce(
            F.to_date(self._layout(name).dated_by).cast("string"),
            F.lit(_NULL_PARTITION_VALUE),
        )
        affected_days = {day for (day,) in affected_df.select(day).distinct().collect()}
        return [
            folder for folder in base if folder.rpartition("/day=")[2] in affected_days
        ]

    def _add(self, name: str, df: DataFrame, key: Sequence[str] | None = None) -> None:
        df = self._conformed(name, df)
        kind = "changed" if key else "added"
        path = (
            self._draft.path(f"table={name}/part=changed")
            if key
            else self._new_path(name, kind)
        )
        df.write.parquet(path)
        state_updates = {}
        if key:
            previous_count = (
                self._table(name).get("changed_rows", 0)
                if self.folders(name, kind)
                else 0
            )
            state_updates = {
                "key": [*key],
                "changed_rows": previous_count
                + self.spark.read.schema(df.schema).parquet(path).count(),
            }
        with self._lock:
            self._last_written[name] = path
            self._count_write(
                name, df, **{kind: [*self.folders(name, kind), path]}, **state_updates
            )

    def _replace(self, name: str, df: DataFrame) -> None:
        df = self._conformed(name, df)
        path = self._new_path(name, "whole")
        df.write.parquet(path)
        self._count_write(
            name, df, base=[path], is_laid_out=False, buckets=0, added=[], changed=[]
        )

    def _count_write(self, name: str, df: DataFrame, **state_updates: Any) -> None:
        self._update(
            name,
            writes=self._table(name).get("writes", 0) + 1,
            schema=df.schema.json(),
            **state_updates,
        )

    def _update(self, name: str, **state_updates: Any) -> None:
        self._staged[name] = self._table(name) | state_updates | {"is_own": True}

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        is_tracked = (
            name in schemas.ENTITY_SCHEMAS
            and schemas.LAST_SEEN_FIELD.name in df.columns
        )
        return (
            schemas.conform_to_schema(df, self._schema(name, is_tracked))
            if name in schemas.TABLE_SCHEMAS
            else df
        )

    def _new_path(self, name: str, kind: str) -> str:
        return self._draft.path(f"table={name}/part={kind}-{uuid4().hex}")

    def _exported(self) -> dict[str, _TableState]:
        files = set() if self.run else set(self.folder.names())
        paths = {
            name: self.folder.path(f"{name}.parquet")
            for name in schemas.TABLE_SCHEMAS
            if f"{name}.parquet" in files
        }
        return {name: {"base": [path], "origin": path} for name, path in paths.items()}

    def _lent_by_source(self) -> dict[str, _TableState]:
        """Return the tables inherited from the source: logs, tables missing here, and those only the source store writes."""
        source, inherited = self._source, {}
        for name, source_state in (
            source._tables().items()
            if source and source.folder.uri != self.folder.uri
            else ()
        ):
            local_state = self._listed(name)
            if (
                not local_state
                or name in schemas.LOG_SCHEMAS
                or local_state.get("lender") == source.folder.uri
                and not local_state["is_own"]
            ):
                inherited[name] = source_state | {"is_own": False}
                if source.run:
                    inherited[name] |= {
                        "lender": source.folder.uri,
                        "lent_at": source_state.get("writes", 0),
                    }
                elif name not in schemas.LOG_SCHEMAS:
                    inherited[name]["origin_bytes"] = Folder(
                        self.spark, source_state["origin"]
                    ).size()
        return inherited

    def _is_later(self, name: str) -> bool:
        """Return whether the source's table is an export that has not been merged into the store yet."""
        local_state = self._table(name)
        source_state = self._source._table(name)
        if name in self._borrowed or self._source.folder.uri == self.folder.uri:
            return False
        if "schema" in source_state:
            if (local_state.get("lender"), local_state.get("lent_at")) != (
                self._source.folder.uri,
                source_state.get("writes", 0),
            ):
                raise ValueError(
                    f"Both {self._source.folder.uri} and {self.folder.uri} have written {name}."
                )
            return False
        export_folder = Folder(self.spark, source_state["origin"])
        if local_state.get("base") != [export_folder.uri]:
            return export_folder.stamp() not in local_state.get("merges", {})
        if export_folder.size() < local_state.get("origin_bytes", 0):
            raise ValueError(
                f"{export_folder.uri} has lost files that the store reads. Put a later export in a new folder."
            )
        return False

    def _merge(self, name: str) -> None:
        """Stage the rows of the source's entity that are missing from the store or newer than the stored version."""
        export_df = self._source.read(name)
        export_folder = Folder(self.spark, self._source.origin(name))
        if export_df.isEmpty():
            return
        fingerprint = export_folder.stamp()
        origin_has_grown = export_folder.uri == self.origin(name)
        exports.validate_keys({name: export_df}, ["id"])
        export_df = self.without_erased(
            export_df, "id" if name == "users" else "user_id"
        )
        stored_df = self.read(name, among=export_df.select("id"))
        comparison_df = materialize(
            exports.compare_versions(
                stored_df, export_df, wins_ties=not origin_has_grown
            )
        )
        # Streams read the origin directly, so appending its new rows would deliver them twice.
        is_added = F.lit(False) if origin_has_grown else ~F.col("is_known")
        conditions_by_mode = {
            "append": is_added,
            "change": F.col("is_news") & ~is_added,
        }
        *row_counts, new_count, existing_count = comparison_df.agg(
            *map(
                F.count_if,
                (*conditions_by_mode.values(), ~F.col("is_known"), "is_known"),
            )
        ).first()
        self.stage(
            **{
                mode: {name: comparison_df.where(condition)}
                for (mode, condition), row_count in zip(
                    conditions_by_mode.items(), row_counts
                )
                if row_count
            }
        )
        merges = [
            *self._table(name).get("merges", {}).items(),
            (fingerprint, [new_count, existing_count]),
        ]
        self._update(
            name,
            merges=dict(merges[-_MAX_TRACKED_EXPORTS:]),
            schema=export_df.schema.json(),
        )


def _is_in(column: str, values: set[Any]) -> Column:
    return F.col(column).isin(
        *(
            timestamp_lit(value) if isinstance(value, datetime) else value
            for value in values - {None}
        )
    )


def _drop_superseded_versions(
    versions_df: DataFrame, changes_df: DataFrame, state: _TableState
) -> DataFrame:
    key = state["key"]
    changed_keys_df = changes_df.selectExpr(
        *(f"{column} AS later_{column}" for column in (*key, "run"))
    )
    if state.get("changed_rows", 0) > _MAX_BROADCAST_KEYS:
        changed_keys_df = changed_keys_df.hint("merge")
    key_condition = " AND ".join(f"{column} = later_{column}" for column in key)
    return versions_df.join(
        changed_keys_df, F.expr(f"{key_condition} AND run < later_run"), "left_anti"
    )
