"""DuckDB statements of what the standard jobs return.

``sql/<job>.sql`` reads views named after the tables (``passages``,
``cameras``, ``checkpoints``, ``passage_lines``, ``passage_feed``) and returns the rows of the
job of the same name in ``gantry.plans`` with its standard parameters. The test
suite runs both and compares them. Jobs whose result is an estimate or depends
on arrival order have no statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The DuckDB statement of one job."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """The DuckDB statement of every job that has one, by job name."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}
