"""Track which streams consume each table in a store, and the last run each has processed.

Spark's checkpoints determine what a stream reads. These empty marker files, named
``_readers/TABLE/STREAM/RUN``, only tell an operator which old folders a stream still needs.
"""

from shelftide.sources.files import Folder

_READERS_DIR = "_readers"


def record_reader_position(
    store: Folder, table: str, stream: str, run: int = 0
) -> None:
    """Record that a stream consumes a table and has processed it up to and including ``run``."""
    if not store.has(marker_path := f"{_READERS_DIR}/{table}/{stream}/{run}"):
        store.write_text(marker_path, "")


def get_reader_positions(store: Folder) -> list[tuple[str, str, int]]:
    """Return ``(table, stream, run)`` for each reader, where ``run`` is the last fully processed run, or 0."""
    return [
        (
            table,
            stream,
            max(map(int, store.names(f"{_READERS_DIR}/{table}/{stream}")), default=0),
        )
        for table in store.names(_READERS_DIR)
        for stream in store.names(f"{_READERS_DIR}/{table}")
    ]
