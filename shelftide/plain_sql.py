"""Reference SQL that defines the expected result of each exact query, without optimizing for scale.

The statement for query ``NAME`` is stored in ``NAME.sql`` next to the query's code. It runs on DuckDB
against views named after the tables, and the tests compare the query's output with its result.
An ``{{OTHER}}`` placeholder expands to the statement of that name, wrapped in parentheses.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all statements, including shared subqueries."""
    return set(_files())


def load_statement(name: str) -> str:
    """Load a statement by name and expand its placeholders."""
    return render_sql(_files()[name].read_text(encoding="utf-8"))


def render_sql(template: str) -> str:
    """Recursively replace the placeholders in a SQL template with the statements they reference."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
