"""End-to-end jobs of the four domains: fleet, venues, receipts and ads.

Beside each domain module lie ``<query>.sql`` files: the same result
stated in plain SQL over the raw tables (registered as views under their
table names), used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def query_sql(name: str) -> str:
    """Text of the SQL that states what query ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def query_sql_names() -> list[str]:
    """Names of all queries that have an SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
