"""Incrementally updated tables with one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shelftide.sources.store import Store

_UPDATES_PER_REWRITE = 64


@dataclass(frozen=True)
class KeyedTable:
    """A job's state table. Updates write only the changed rows, and the table is compacted periodically."""

    name: str
    key: Sequence[str]

    def read(self, store: Store, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``among``."""
        return store.read(
            self.name,
            among=None if among is None else among.select(*self.key).distinct(),
        )

    def update(self, store: Store, df: DataFrame) -> None:
        """Stage an upsert for the store's next commit. ``df`` must have at most one row per key."""
        if len(store.folders(self.name, "changed")) >= _UPDATES_PER_REWRITE:
            store.compact(self.name)
        store.stage(change={self.name: df}, key=self.key)

    def fold(self, store: Store, df: DataFrame, *aggregates: Column) -> None:
        """Aggregate ``df`` by key, including each key's current row, and stage the result as an upsert."""
        if store.has(self.name):
            df = df.unionByName(self.read(store, among=df), allowMissingColumns=True)
        self.update(store, df.groupBy(*self.key).agg(*aggregates))
