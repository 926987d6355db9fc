"""Load the ``.sql`` files next to the jobs, which hold equivalent queries in DuckDB's dialect.

They document what a query returns and give the tests an independent reference; no job runs them.
A statement reads the input tables by name, and ``{{name}}`` expands to the text of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether any package contains ``name.sql``."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load ``name.sql``, recursively expanding its includes as parenthesized subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )
