"""Feed profiling and repair: volumes, copies, late rows, ID variants, unknown feeds.

Every report aggregates in two steps where a key can be hot: first per
fine key (e.g. per device), which Spark combines map-side, then per report
group. A placeholder ID holding a third of the rows thus shrinks to one
row per map task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.ids import canonical_id
from cohortkit.schema import FEED_SCHEMA, key_columns, require_columns


def feed_daily_volume(events: DataFrame, key: str = "did") -> DataFrame:
    """Per (src, dt): rows, rows without an ID, and distinct IDs."""
    per_id = events.groupBy("src", "dt", key).agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("src", "dt").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        F.count(key).alias("devices"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per (src, dt): rows, distinct rows over all columns, extra copies, distinct event IDs.

    Rows are grouped on all their columns, exactly; copies within a map task
    are combined before the shuffle, so each distinct row moves once.
    """
    distinct_rows = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("n"))
    per_event = distinct_rows.groupBy("src", "dt", "event_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")
    )
    report = per_event.groupBy("src", "dt").agg(
        F.sum("n").alias("rows"),
        F.sum("variants").alias("distinct_rows"),
        F.count("event_id").alias("event_ids"),
    )
    return report.select(
        "src", "dt", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "event_ids",
    )


def dedup_exact_rows(events: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULLs equal, nested values compared whole)."""
    return events.distinct()


def dedup_redeliveries(events: DataFrame) -> DataFrame:
    """One row per event ID: its first delivery (least received_at, then dt, then src).

    An aggregate, not a window: ``min_by`` combines map-side, so an event ID
    delivered many times never gathers all its copies in one task.
    """
    columns = events.columns
    order = F.struct("received_at", "dt", "src")
    first = events.groupBy("event_id").agg(F.min_by(F.struct(*columns), order).alias("row"))
    return first.select(*[F.col("row")[c].alias(c) for c in columns])


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per (src, dt): rows, late rows, rows without event time, rows with clocks ahead, max lag."""
    event_day = F.to_date(F.col("ts"))
    return events.groupBy("src", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNotNull() & (event_day < F.col("dt"))).alias("late"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("ts") > F.col("received_at")).alias("ahead"),
        F.max(F.datediff(F.col("dt"), event_day)).cast("int").alias("max_lag_days"),
    )


def id_variant_report(events: DataFrame, key: str = "did") -> DataFrame:
    """Canonical IDs written as more than one raw string (case or surrounding spaces)."""
    per_raw = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    per_canonical = per_raw.groupBy(canonical_id(F.col(key)).alias("canonical")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return per_canonical.where(F.col("variants") > 1)


def unknown_source_report(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Sources present in the records with no registry row of exactly that name."""
    per_source = events.groupBy("src").agg(
        F.count(F.lit(1)).alias("rows"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    return per_source.join(registry.select("src"), "src", "left_anti")


def top_devices(events: DataFrame, n: int = 10, key: str = "did") -> DataFrame:
    """The ``n`` IDs with the most rows, with their share of all rows (NULL IDs included).

    A distributed top-k: per-ID counts, then ``orderBy().limit()`` which
    Spark runs as a per-partition top-k merged on one task of ``n`` rows.
    """
    total = events.select(F.count(F.lit(1)).alias("total"))
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(key).asc())).cast("int")
    )
    return ranked.select(
        "rank", key, "rows", (F.col("rows") / total.scalar()).alias("share")
    )


def read_feed_validated(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    *,
    schema: T.StructType = FEED_SCHEMA,
    key: str = "did",
) -> tuple[DataFrame, dict]:
    """Read the feed with its declared schema, quarantining rows without an ID.

    Fails before any row is read if the key, ``src`` or ``dt`` is missing
    from the files or has another type. Rows with a NULL key go to
    ``quarantine_path`` with the reason ``'null did'``; a blank but non-NULL
    ID is kept. One pass over the data counts rows read and quarantined
    while the quarantine is written. Returns the usable rows and the counts.
    """
    found = spark.read.parquet(path).schema  # file footers only
    require_columns(found, key_columns(key))
    rows = spark.read.schema(schema).parquet(path)
    observation = Observation("validated")
    observed = rows.observe(
        observation,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col(key).isNull()).alias("quarantined"),
    )
    quarantine = observed.where(F.col(key).isNull()).withColumn("reason", F.lit(f"null {key}"))
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    metrics = observation.get
    counts = {
        "read": int(metrics["read"]),
        "quarantined": int(metrics["quarantined"]),
        "kept": int(metrics["read"]) - int(metrics["quarantined"]),
    }
    return rows.where(F.col(key).isNotNull()), counts
