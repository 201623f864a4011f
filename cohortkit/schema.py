"""Declared schemas of the feed tables and checks against them.

Reads pass these schemas instead of inferring types, so a partition value
such as ``src=007`` stays the text ``'007'`` and ``dt`` is always a date.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("did", T.StringType()),
        T.StructField("src", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("app_bundle", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField(
            "geo",
            T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]),
        ),
        T.StructField("bid_price", T.DecimalType(12, 4)),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("user_agent", T.StringType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def snapshot_schema(key: str = "did", kind: T.DataType | None = None) -> T.StructType:
    """Columns of a snapshot table whose cohorts are keyed by ``key`` (text unless ``kind`` says otherwise)."""
    return T.StructType(
        [
            T.StructField(key, kind or T.StringType()),
            T.StructField("src", T.StringType()),
            T.StructField("dt", T.DateType()),
        ]
    )


SNAPSHOT_SCHEMA = snapshot_schema()
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("feed_kind", T.StringType()),
        T.StructField("priced", T.BooleanType()),
        T.StructField("onboarded", T.DateType()),
        T.StructField("retired", T.DateType()),
        T.StructField("default_fraction", T.DoubleType()),
        T.StructField("owner_team", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("id_from", T.StringType()),
        T.StructField("id_to", T.StringType()),
        T.StructField("fraction", T.DoubleType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("record_from", T.StringType()),
        T.StructField("record_to", T.StringType()),
        T.StructField("all_sources", T.BooleanType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

# Snapshot manifest: one row per stored cohort, so an empty cohort is
# recorded as present rather than missing, with the draw that made it.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.DateType()),
        T.StructField("fraction", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("salt", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("ids", T.LongType()),
        T.StructField("src", T.StringType()),
        T.StructField("dt", T.DateType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a required column or carries it with another type."""


def require_columns(schema: T.StructType, required: dict[str, T.DataType]) -> None:
    """Raise SchemaMismatch unless every required column exists with its type."""
    by_name = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in by_name:
            problems.append(f"missing column {name!r}")
        elif by_name[name] != dtype:
            problems.append(f"column {name!r} is {by_name[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def key_columns(key: str, source_col: str = "src", day_col: str = "dt") -> dict[str, T.DataType]:
    """The typed columns every sampling input must carry."""
    return {key: T.StringType(), source_col: T.StringType(), day_col: T.DateType()}
