"""Structured Streaming forms of the daily extraction and the panel profiles.

The feed is read as a stream of Parquet files dropped into a folder. Every
query keeps its progress (and any state) in a checkpoint folder, so a query
that is stopped and restarted on the same checkpoint resumes where it left
off: no file is processed twice and none is skipped.

* ``follow_cohort_stream``: stream-static semi join with a stored cohort,
  written to a Parquet sink partitioned by ``src`` and ``dt`` (the sink's
  own log makes its output exactly-once).
* ``panel_counts_stream``: per micro-batch partial counts of panel rows per
  ``(src, dt, id)``, kept in a ``BatchTable``, so replaying a batch after a
  failure rewrites rather than duplicates it; ``panel_counts`` folds the
  partials into final counts. Nothing is dropped as late: there is no watermark.
* ``first_seen_stream``: each micro-batch's earliest arrival and day per panel
  ID and source, kept in the same way; ``first_seen`` folds them, so a row that
  arrives late with an earlier time corrects the value given before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.dates import check_window
from cohortkit.functions.hashing import is_drawn
from cohortkit.operators.joins import BROADCAST_MAX_IDS
from cohortkit.schema import FEED_SCHEMA
from cohortkit.streaming.batch_table import BatchTable


def feed_stream(
    spark: SparkSession, folder: str, schema: T.StructType = FEED_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed folder as a stream of rows, with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def follow_cohort_stream(
    stream: DataFrame,
    cohort_ids: DataFrame,
    sink_root: str,
    checkpoint: str,
    *,
    source: str | None = None,
    start: str | None = None,
    end: str | None = None,
    key: str = "did",
    draw: Column | None = None,
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that appends the cohort's arriving records to ``sink_root``.

    The cohort is de-duplicated and counted once; up to
    ``broadcast_max_ids`` IDs it is broadcast to every micro-batch. ``draw``,
    when given, is a predicate every cohort ID satisfies (the hash draw that
    made it, as ``CohortJobs.recorded_draw`` proves it); arriving rows are
    filtered by it before the join.
    """
    rows = stream if draw is None else stream.where(draw)
    if source is not None:
        rows = rows.where(F.col("src") == F.lit(source))
    if start is not None or end is not None:
        first, last = check_window(start or end, end or start)
        rows = rows.where(F.col("dt").between(F.lit(first), F.lit(last)))
    ids = cohort_ids.select(key).where(F.col(key).isNotNull()).distinct()
    if ids.count() <= broadcast_max_ids:
        ids = F.broadcast(ids)
    matched = rows.join(ids, key, "left_semi").select(*stream.columns)
    writer = (
        matched.writeStream.format("parquet")
        .partitionBy("src", "dt")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_root)


def _write_partials(
    rows: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    table: BatchTable,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Start a query that adds each micro-batch, reduced, to ``table``."""
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: table.add(reduce(batch), batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _counts(sink_root: str, key: str) -> BatchTable:
    schema = T.StructType.fromDDL(f"src string, dt date, `{key}` string, n bigint")
    return BatchTable(sink_root.rstrip("/"), schema, lambda rows: rows.groupBy("src", "dt", key).agg(F.sum("n").alias("n")))


def panel_counts_stream(
    stream: DataFrame,
    sink_root: str,
    checkpoint: str,
    fraction: float,
    *,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that writes per-batch panel counts per ``(src, dt, id)``."""
    panel = stream.where(is_drawn(F.col(key), fraction, seed, salt)).select("src", "dt", key)
    count = lambda batch: batch.groupBy("src", "dt", key).agg(F.count(F.lit(1)).alias("n"))
    return _write_partials(panel, count, _counts(sink_root, key), checkpoint, available_now)


def panel_counts(spark: SparkSession, sink_root: str, key: str = "did") -> DataFrame:
    """Final per-(src, dt) panel records and distinct panel IDs from the partial counts."""
    counts = _counts(sink_root, key)
    per_id = counts.reduce(counts.read(spark))
    return per_id.groupBy("src", "dt").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("devices")
    )


def _firsts(sink_root: str, key: str) -> BatchTable:
    schema = T.StructType.fromDDL(f"`{key}` string, src string, first_seen timestamp_ntz, first_dt date")
    earliest = [F.min(name).alias(name) for name in ("first_seen", "first_dt")]
    return BatchTable(sink_root.rstrip("/"), schema, lambda rows: rows.groupBy(key, "src").agg(*earliest))


def first_seen_stream(
    stream: DataFrame,
    sink_root: str,
    checkpoint: str,
    fraction: float,
    *,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that writes per-batch first arrivals and days per panel ``(id, src)``."""
    panel = stream.where(is_drawn(F.col(key), fraction, seed, salt)).select(key, "src", "received_at", "dt")
    earliest = lambda batch: batch.groupBy(key, "src").agg(
        F.min("received_at").alias("first_seen"), F.min("dt").alias("first_dt")
    )
    return _write_partials(panel, earliest, _firsts(sink_root, key), checkpoint, available_now)


def first_seen(spark: SparkSession, sink_root: str, key: str = "did") -> DataFrame:
    """Each panel ID once per source, with the least arrival and day of all batches so far."""
    firsts = _firsts(sink_root, key)
    return firsts.reduce(firsts.read(spark))
