"""Partitioned Parquet and catalog-table sinks.

Every write reports the number of rows it wrote, observed during the write
itself (``DataFrame.observe``), so no second pass over the data is needed.
Writes either append or replace. Replacing uses dynamic partition overwrite,
set on the writer rather than the session, so only the partitions a job
writes are replaced and the rest of the table is left alone. A partition
that a job owns but that receives no rows is overwritten directly, so an
empty result clears it instead of leaving old files behind.

Spark's commit protocol stages task output and publishes it only when the
job commits, so a job stopped midway leaves no files in the table and a
rerun produces the same table as one clean run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import fresh_path
from cohortkit.sources.partitioned import path_exists

PARTITION_COLUMNS = ("src", "dt")
# Emptied partitions are cleared by one small write each, this many at a time.
CLEARED_AT_ONCE = 16
# What rewrites of a table's own rows were begun and completed; skipped by partition discovery.
REWRITE_DIR = "_rewrites"
REWRITE_SCHEMA = "path string, state string, at timestamp"

# Characters that Hive-style partition directory names escape as %XX.
PATH_ESCAPED_CHARS = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x01, 0x20)} | {chr(0x7F)}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_partition_value(value) -> str:
    """A partition value as it appears in a ``name=value`` directory."""
    if value is None:
        return NULL_PARTITION
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    if text == "":
        return NULL_PARTITION
    return "".join(f"%{ord(ch):02X}" if ch in PATH_ESCAPED_CHARS else ch for ch in text)


def partition_dir(root: str, values: dict) -> str:
    """The directory of one partition, e.g. ``root/src=o%27reach/dt=2022-12-20``."""
    parts = [f"{escape_partition_value(name)}={escape_partition_value(v)}" for name, v in values.items()]
    return "/".join([root.rstrip("/"), *parts])


def _counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    # Attach the observation last, after any repartition, so it sees the
    # rows exactly as written and reports 0 for an empty result.
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def _shape(df: DataFrame, num_files: int | None, partition_by: Sequence[str]) -> DataFrame:
    """Lay rows out for a partitioned write.

    Rows are rebalanced by the partition columns, so each output partition
    is written by as few tasks as its size needs: adaptive execution merges
    small ones and splits large ones into advisory-size pieces, so a hot
    partition is never written by a single task. With ``num_files``, rows of
    a partition are dealt by a hash of their values to that many tasks at
    most, each of which writes one file.
    """
    if num_files:
        # Maps cannot be hashed; the other columns deal rows out well enough.
        dealt = F.xxhash64(*[f"`{name}`" for name, kind in df.dtypes if "map<" not in kind])
        return df.repartition(*partition_by, F.pmod(dealt, F.lit(num_files)))
    return df.hint("rebalance", *partition_by)


def write_partitioned(
    df: DataFrame,
    root: str,
    *,
    mode: str = "append",
    num_files: int | None = None,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> int:
    """Write ``df`` under ``root`` partitioned by ``partition_by``; return rows written.

    ``mode="append"`` adds files and never replaces any. ``mode="replace"``
    replaces exactly the partitions that receive rows.
    """
    out, observation = _counted(_shape(df, num_files, partition_by))
    writer = out.write.partitionBy(*partition_by)
    if mode == "append":
        writer = writer.mode("append")
    elif mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")
    writer.parquet(root)
    return int(observation.get["rows"])


def replace_partition(df: DataFrame, root: str, values: dict, num_files: int | None = None) -> int:
    """Replace one partition's contents with ``df``; return rows written.

    The old files go only when the new ones are committed, so a write that
    fails leaves the partition as it was. An empty ``df`` leaves it present
    and empty rather than holding its old rows.
    """
    stamped = df.withColumns({name: F.lit(value) for name, value in values.items()})
    written = write_partitioned(stamped, root, mode="replace", num_files=num_files, partition_by=list(values))
    if not written:
        df.drop(*values).limit(0).write.mode("overwrite").parquet(partition_dir(root, values))
    return written


def replace_partitions(
    df: DataFrame,
    root: str,
    scope: Column | DataFrame,
    *,
    num_files: int | None = None,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> int:
    """Make the partitions selected by ``scope`` hold exactly the rows of ``df``.

    ``scope`` names the partitions the caller owns: a predicate on the
    partition columns, or a DataFrame of values of some or all of them (for long
    lists, matched by a semi join instead of a long disjunction). ``df`` must only
    hold rows inside it. Partitions that receive rows are replaced by one
    dynamic-overwrite write. A partition in scope that still has one of its old
    files afterwards received none, and is cleared. Partitions outside the scope
    are never touched.
    """
    spark = df.sparkSession
    before = None
    if path_exists(spark, root):
        before = _owned_files(df, root, scope, partition_by).checkpoint(eager=True)
        if before.isEmpty():
            before = None
    written = write_partitioned(df, root, mode="replace", num_files=num_files, partition_by=partition_by)
    if before is not None:
        after = _owned_files(df, root, scope, partition_by).select("file")
        emptied = before.join(after, "file", "left_semi").select(*partition_by).distinct()
        schema = df.limit(0)

        def clear(row: Row) -> None:
            replace_partition(schema, root, dict(zip(partition_by, row)))

        with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
            list(pool.map(inheritable_thread_target(spark)(clear), emptied.toLocalIterator()))
    return written


def _owned_files(df: DataFrame, root: str, scope: Column | DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """(partition values, ``file``) of what is stored in scope: only directory names and file sizes are read."""
    stored = df.sparkSession.read.schema(df.select(*partition_by).schema).parquet(root)
    stored = stored.select(*partition_by, F.col("_metadata.file_path").alias("file")).distinct()
    if not isinstance(scope, DataFrame):
        return stored.where(scope)
    named = [name for name in partition_by if name in scope.columns]
    return stored.join(scope.select(*named).distinct(), named, "left_semi")


def rewrite_partitions(
    kept: DataFrame, root: str, scope: DataFrame, *, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> int:
    """Replace the partitions of ``scope`` by ``kept``, rows that were read from the same table.

    The rows are first written to the scratch folder, and a log under the
    table says where. Only then does the table change. If the run stops while
    it does, ``finish_rewrites`` repeats the replacement from those rows, so
    none of them is lost, whatever the stop left of the old files.
    """
    spark = kept.sparkSession
    path = fresh_path(spark, "rewrite")
    scope.select(*partition_by).distinct().write.parquet(f"{path}/scope")
    kept.write.parquet(f"{path}/rows")
    _log_rewrite(spark, root, path, "started")
    return _apply_rewrite(spark, root, path)


def finish_rewrites(spark: SparkSession, root: str) -> int:
    """Complete the rewrites that a stopped run began under ``root``; return how many."""
    log = f"{root.rstrip('/')}/{REWRITE_DIR}"
    if not path_exists(spark, log):
        return 0
    steps = spark.read.schema(REWRITE_SCHEMA).parquet(log).groupBy("path")
    begun = steps.agg(F.min("at").alias("at"), F.max(F.col("state") == "done").alias("done")).where("not done")
    paths = [row["path"] for row in begun.orderBy("at").collect()]
    for path in paths:
        _apply_rewrite(spark, root, path)
    return len(paths)


def _apply_rewrite(spark: SparkSession, root: str, path: str) -> int:
    rows, scope = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/scope")
    written = replace_partitions(rows, root, scope, partition_by=scope.columns)
    _log_rewrite(spark, root, path, "done")
    return written


def _log_rewrite(spark: SparkSession, root: str, path: str, state: str) -> None:
    entry = spark.range(1).select(F.lit(path).alias("path"), F.lit(state).alias("state"), F.current_timestamp().alias("at"))
    entry.write.mode("append").parquet(f"{root.rstrip('/')}/{REWRITE_DIR}")


def partition_scope(values: dict) -> Column:
    """Predicate selecting one partition, e.g. ``{"src": "x", "dt": day}``."""
    condition = None
    for name, value in values.items():
        term = F.col(name) == F.lit(value)
        condition = term if condition is None else condition & term
    return condition


def append_to_table(
    df: DataFrame,
    table: str,
    *,
    location: str | None = None,
    partition_by: Sequence[str] = PARTITION_COLUMNS,
) -> int:
    """Append ``df`` to a partitioned catalog table, creating it if absent.

    With ``location`` the table is created as an external table there, so
    its files live in shared storage rather than a local warehouse folder.
    """
    out, observation = _counted(df.hint("rebalance", *partition_by))
    writer = out.write.mode("append").format("parquet").partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return int(observation.get["rows"])
