"""Jobs and standard runs.

``jobs`` and ``requests`` hold the batch jobs that store cohorts and
records. The other modules hold standard runs: functions of
``(spark, data_dir)`` that apply an operator or job to a feed data folder
with the parameters a team runs routinely, and return a DataFrame.
"""

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the standard run ``name`` returns, over tables named as in the data folder."""
    return (SQL_DIR / f"{name}.sql").read_text()
