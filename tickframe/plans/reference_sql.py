"""DuckDB SQL that states what a query returns, used to test the Spark jobs.

Each ``sql/<name>.sql`` file computes, over the tables registered as views
under their own names, the rows the job of the same name must return.  The
SQL is written independently of the Spark code: it is a second, naive
formulation (recursive CTEs, self-joins) that would not scale but is easy to
check by reading.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@cache
def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
