"""Readers for tables stored as ``<root>/src=<s>/dt=<d>/part-*.parquet``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.dates import as_day
from cohortkit.schema import FEED_SCHEMA, MANIFEST_SCHEMA, SNAPSHOT_SCHEMA, snapshot_schema

MANIFEST_DIR = "_manifest"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system.

    Lets jobs tell a table that is not written yet from a failed read
    without running (and logging) a failing query. Sessions without a JVM
    gateway (Spark Connect) fall back to trying a metadata-only listing.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        jvm = None
    if jvm is None:
        try:
            spark.read.format("binaryFile").load(path).select("path").limit(0).collect()
            return True
        except Exception:
            return False
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(conf).exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)]


def read_events(spark: SparkSession, root: str, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Read a partitioned event table from its root.

    ``src`` and ``dt`` are discovered from the directory names and typed by
    the declared schema, so filters on them become partition filters that
    skip whole directories.
    """
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def read_source_dir(
    spark: SparkSession,
    path: str,
    schema: T.StructType = FEED_SCHEMA,
    source: str | None = None,
    source_col: str = "src",
) -> DataFrame:
    """Read one source's directory on its own, restoring the source column.

    With ``source=None`` the directory must be named ``<source_col>=<name>``:
    it is read with its parent as ``basePath``, so partition discovery puts
    the name back as text. Otherwise the given name is stamped on every row.
    Only the one directory is listed, however large the table above it is.
    """
    if source is None:
        parent = path.rstrip("/").rsplit("/", 1)[0]
        frame = spark.read.schema(schema).option("basePath", parent).parquet(path)
    else:
        file_schema = T.StructType([f for f in schema.fields if f.name != source_col])
        frame = spark.read.schema(file_schema).parquet(path).withColumn(source_col, F.lit(source))
    return frame.select(*schema.fieldNames())


def read_snapshot_table(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """The whole snapshot table, flat file or ``src=/dt=`` layout alike."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_snapshot(
    spark: SparkSession,
    path: str,
    source: str,
    day: str | _dt.date,
    key: str = "did",
    schema: T.StructType | None = None,
) -> DataFrame:
    """The IDs of one stored cohort, addressed by source and snapshot date.

    Rows come back as stored: a cohort stored twice yields each ID twice.
    Keys are read as text unless ``schema`` gives them another type.
    """
    table = read_snapshot_table(spark, path, schema or snapshot_schema(key))
    return table.where((F.col("src") == F.lit(source)) & (F.col("dt") == F.lit(as_day(day)))).select(key)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of cohorts a job stored under ``root`` (empty cohorts included)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/{MANIFEST_DIR}")


def snapshot_present(spark: SparkSession, root: str, source: str, day: str | _dt.date) -> bool:
    """Whether cohort ``(source, day)`` is stored, even with no IDs.

    A cohort counts as present when it has rows, or when the manifest of a
    job that stored it records it (the only trace an empty cohort leaves).
    """
    day = as_day(day)
    if not path_exists(spark, root):
        return False
    rows = read_snapshot_table(spark, root).where((F.col("src") == source) & (F.col("dt") == F.lit(day)))
    if rows.limit(1).count() > 0:
        return True
    manifest_root = f"{root.rstrip('/')}/{MANIFEST_DIR}"
    if not path_exists(spark, manifest_root):
        return False
    manifest = read_manifest(spark, root)
    return manifest.where((F.col("src") == source) & (F.col("dt") == F.lit(day))).limit(1).count() > 0
