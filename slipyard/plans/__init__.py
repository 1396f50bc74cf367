"""Named jobs over the stored tables.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame``.  Where a
job's result can be stated in plain SQL, the statement sits beside the job as
``<job>.sql``; it reads the stored tables by name and serves as an independent
statement of what the job computes (the tests run it on DuckDB).
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def result_sql(name: str) -> str:
    """The SQL statement of a job's result, as stored beside the job."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def result_sql_names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
