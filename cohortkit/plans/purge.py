"""Removing the devices that withdrew consent from the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.ids import ZEROED_ID, canonical_id
from cohortkit.operators.joins import BROADCAST_MAX_IDS, broadcast_if_small
from cohortkit.sources.sinks import finish_rewrites, rewrite_partitions

MAX_PARTITIONS = 100_000


def withdrawn_devices(events: DataFrame, key: str = "did") -> DataFrame:
    """Canonical IDs (``device``) whose latest consent record says no.

    A device's records from all sources and under every spelling of its ID
    count. Of several records with the latest arrival, one refusal is enough.
    """
    said = lambda flag: F.exists("tags", lambda tag: tag.eqNullSafe(F.lit(flag)))
    rows = events.where(F.col(key).isNotNull() & (said("consent") | said("no_consent")))
    latest = rows.groupBy(canonical_id(F.col(key)).alias("device")).agg(
        F.max("received_at").alias("last"), F.max(F.when(said("no_consent"), F.col("received_at"))).alias("last_no")
    )
    return latest.where(F.col("last") == F.col("last_no")).select("device")


def purge_withdrawn(
    events: DataFrame,
    tables: Mapping[str, tuple[str, T.StructType]],
    *,
    key: str = "did",
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
) -> DataFrame:
    """Remove withdrawn devices from stored ``src=/dt=`` tables, given as name: (root, schema).

    The all-zero ID, which opted-out devices share, always goes; rows without
    an ID stay. Only partitions that hold a withdrawn device are rewritten,
    and a run that is stopped loses no row: the next one first completes what
    it began. Returns the rows removed per ``table``, ``src`` and ``dt``.
    """
    spark = events.sparkSession
    withdrawn = withdrawn_devices(events, key).where(F.col("device") != ZEROED_ID).checkpoint(eager=True)
    withdrawn = broadcast_if_small(withdrawn, broadcast_max_ids)
    report = spark.createDataFrame([], "table string, src string, dt date, removed long")
    for name, (root, schema) in tables.items():
        finish_rewrites(spark, root)
        stored = spark.read.schema(schema).parquet(root)
        device = canonical_id(F.col(key))
        # The shared ID may hold a tenth of all rows, so it is told by its value and never joined.
        shared = stored.where(device == ZEROED_ID).select("src", "dt")
        named = stored.where(device != ZEROED_ID).select("src", "dt", device.alias("device"))
        removed = named.join(withdrawn, "device", "left_semi").select("src", "dt").unionByName(shared)
        removed = removed.groupBy("src", "dt").agg(F.count(F.lit(1)).alias("removed")).checkpoint(eager=True)
        if not removed.isEmpty():
            touched = broadcast_if_small(removed.select("src", "dt"), MAX_PARTITIONS)
            kept = stored.join(touched, ["src", "dt"], "left_semi").where(device.isNull() | (device != ZEROED_ID))
            kept = kept.withColumn("__device", device).join(withdrawn.withColumnRenamed("device", "__device"), "__device", "left_anti")
            rewrite_partitions(kept.select(*schema.fieldNames()), root, removed.select("src", "dt"))
        report = report.unionByName(removed.select(F.lit(name).alias("table"), "src", "dt", "removed"))
    return report
