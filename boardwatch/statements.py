"""Reference DuckDB queries for the jobs whose results can be expressed in SQL.

Each statement is named after its job and stored in the adjacent `sql` directory. It defines the
expected output without regard for scalability, and the tests check the job against it. A `{{name}}`
placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return the expanded statements by job name. They query views named after the tables."""
    sql_by_job = _read_sql_files("plans") | _read_sql_files("streaming")
    return {name: expand_statement(sql_by_job[name]) for name in sorted(sql_by_job)}


def expand_statement(statement: str) -> str:
    """Recursively replace the `{{name}}` placeholders in `statement` with subqueries."""
    sql_by_name = (
        _read_sql_files("plans")
        | _read_sql_files("streaming")
        | _read_sql_files("operators")
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{expand_statement(sql_by_name[match[1]])})",
        statement,
    )


@cache
def _read_sql_files(package: str) -> dict[str, str]:
    files = (_PACKAGE_DIR / package / "sql").glob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
