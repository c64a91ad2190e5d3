"""Reference SQL (DuckDB dialect) stating exactly what some jobs return, over tables registered as
views under their names. Used to test the Spark jobs against an independent engine."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
