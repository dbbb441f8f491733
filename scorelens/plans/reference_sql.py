"""Plain SQL statements of what some queries return, kept beside the queries as the expected results their tests check.

Each ``sql/<query>.sql`` file states the result of the query of the same name over views named after
the input tables, in a dialect DuckDB runs. They are specifications, not part of any job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
