"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "feed_events", "cohort_snapshots", "sample_store", "feed_registry", "sampling_requests",
    "events", "customer", "orders", "lineitem",
)
SQL_DIR = Path(__file__).resolve().parent.parent / "cohortkit" / "plans" / "sql"


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """A hashable, engine-neutral form of one value (floats rounded)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_bag(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_bag(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return Counter(tuple(normalize(row[i]) for i in index) for row in rel.fetchall())


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Multiset equality of a Spark DataFrame and a DuckDB query, by column name."""
    columns = df.columns
    got, want = spark_bag(df), duck_bag(con, sql, columns)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra, missing = got - want, want - got
    return False, (
        f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
        f"extra {list(extra.items())[:3]} missing {list(missing.items())[:3]}"
    )
