"""Reports and summaries built from the operators.

Reference SQL for a job sits in a ``sql/`` folder beside the module that
computes it (``plans/sql``, ``operators/sql``, ``sources/sql``): the same
result stated as plain SQL over the raw tables, used to check the Spark
plans.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parents[1]
_SQL_DIRS = tuple(sorted(_PACKAGE.glob("*/sql")))


def reference_sql(name: str) -> str:
    """The SQL statement of the named result over the raw tables."""
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _SQL_DIRS for p in folder.glob("*.sql"))
