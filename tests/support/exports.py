"""Helpers for building small Parquet exports from Python dictionaries."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelftide.sources.schemas import EXPORTED_SCHEMAS, LOG_SCHEMAS

TABLES = EXPORTED_SCHEMAS | LOG_SCHEMAS
LONG_AGO = datetime(2025, 1, 1)
START = datetime(2025, 6, 20)


def at(hours=0, seconds=0):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, seconds=seconds)


class Export(str):
    """Path to an export that stores each table as a directory, so rows can be appended later."""

    @classmethod
    def create(cls, export_dir, **tables):
        export = cls(export_dir)
        export.add(**{name: tables.pop(name, []) for name in TABLES})
        assert not tables, f"unknown tables {list(tables)}"
        return export

    def add(self, **tables):
        for name, rows in tables.items():
            table_dir = Path(self, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            assert all(
                set(row) <= set(TABLES[name].names) for row in rows
            ), f"unknown columns in {name}"
            table = pa.Table.from_pylist(
                [_fill_required_columns(name, row) for row in rows],
                to_arrow_schema(TABLES[name]),
            )
            # Write to a temporary file and rename it, so a running stream never reads a partial file.
            pq.write_table(table, table_dir / "_writing")
            (table_dir / "_writing").rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )


def _fill_required_columns(table_name, row):
    """Fill in defaults for an entity's required columns. Log rows are returned unchanged."""
    if table_name in LOG_SCHEMAS:
        return row
    label = f"{table_name[0]}{row['id']}"
    created_at = row.get("created_at", LONG_AGO)
    timestamp_defaults = dict.fromkeys(
        ("created_at", "updated_at", "delivered_at"), created_at
    )
    string_defaults = {
        "external_id": label,
        "name": label,
        "url": label,
        "email": f"{label}@example.com",
    }
    return {"level": 1} | string_defaults | timestamp_defaults | row


def response(
    fetch_id, body, fetched_at=None, kind="product", status=200, target_id=None
):
    """Build a crawl log row. The body is serialized as JSON unless it is a string or None."""
    return {
        "fetch_id": fetch_id,
        "kind": kind,
        "target_id": target_id,
        "fetched_at": fetched_at or at(fetch_id),
        "http_status": status,
        "body": _to_json_text(body),
    }


def message(offset, topic, payload, published_at=None):
    """Build a message log row. The payload is serialized as JSON unless it is a string or None."""
    envelope = {
        "msg_offset": offset,
        "topic": topic,
        "published_at": published_at or at(offset),
    }
    return envelope | {"payload": _to_json_text(payload)}


def request(request_id, route, received_at=None, **arguments):
    """Build a request log row."""
    return {
        "request_id": request_id,
        "route": route,
        "received_at": received_at or at(request_id),
        **arguments,
    }


def price_change(row_id, percent, created_at, product_id=1, variant_id=1, **overrides):
    """Build a price history row that changes a base price of 100 by ``percent``."""
    prices = {
        "previous_price": 100.0,
        "new_price": 100.0 + percent,
        "change_percent": float(percent),
    }
    keys = {"id": row_id, "product_id": product_id, "variant_id": variant_id}
    return keys | {"created_at": created_at} | prices | overrides


def _to_json_text(content):
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
