"""End-to-end jobs. Each job takes ``(spark, base_dir)``: a folder holding the input tables as Parquet.

Where a job's result can be stated in plain SQL, a ``<job>.sql`` file beside
this package states it over the same tables (DuckDB dialect), so the Spark
plan can be checked against an independent brute-force formulation.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
