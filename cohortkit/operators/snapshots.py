"""Maintenance views over the snapshot table: catalog, repair, carry-over, gaps."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import check_window
from cohortkit.operators.joins import broadcast_if_small

# Snapshot lists (one row per stored cohort) up to this size are broadcast.
MAX_SNAPSHOTS = 1_000_000


def snapshot_catalog(snapshots: DataFrame, key: str = "did") -> DataFrame:
    """Per stored cohort: rows, distinct IDs, NULL IDs, and whether any ID repeats."""
    per_id = snapshots.groupBy("src", "dt", key).agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("src", "dt").agg(
        F.sum("n").alias("row_count"),
        F.count(key).alias("id_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.max(F.col(key).isNotNull() & (F.col("n") > 1)), F.lit(False)).alias("repeated"),
    )


def snapshot_dedup(snapshots: DataFrame, key: str = "did") -> DataFrame:
    """Each stored ID once per snapshot, NULL IDs removed."""
    return snapshots.where(F.col(key).isNotNull()).select(key, "src", "dt").distinct()


def damaged_snapshots(snapshots: DataFrame, key: str = "did") -> DataFrame:
    """The ``(src, dt)`` snapshots holding a repeated or NULL ID."""
    catalog = snapshot_catalog(snapshots, key)
    return catalog.where(F.col("repeated") | (F.col("null_count") > 0)).select("src", "dt")


def snapshot_overlap(snapshots: DataFrame, key: str = "did", by: Sequence[str] = ("src",)) -> DataFrame:
    """Carry-over between each source's consecutive stored snapshots.

    Each snapshot date is paired with the previous stored date of its group
    (a source by default; a missing week is spanned). ``common`` counts IDs
    in both, found by an equi-join on ``(group, date, id)``, never by pairing
    IDs.
    """
    group = list(by)
    ids = snapshots.where(F.col(key).isNotNull()).select(*group, "dt", key).distinct()
    ordered = Window.partitionBy(*group).orderBy("dt")
    pairs = (
        snapshots.select(*group, "dt").distinct()
        .withColumn("prev_dt", F.lag("dt").over(ordered))
        .where(F.col("prev_dt").isNotNull())
    )
    sizes = ids.groupBy(*group, "dt").agg(F.count(F.lit(1)).alias("n"))
    # One pair per stored snapshot: broadcast it (counted), so the IDs are
    # never gathered by snapshot into single tasks.
    current = ids.join(broadcast_if_small(pairs, MAX_SNAPSHOTS), [*group, "dt"], "inner")
    previous = ids.select(*group, F.col("dt").alias("prev_dt"), key)
    common = current.join(previous, [*group, "prev_dt", key], "left_semi").groupBy(*group, "dt").agg(
        F.count(F.lit(1)).alias("common")
    )
    report = (
        pairs.join(sizes.select(*group, F.col("dt").alias("prev_dt"), F.col("n").alias("prev_ids")),
                   [*group, "prev_dt"], "left")
        .join(sizes.select(*group, "dt", F.col("n").alias("ids")), [*group, "dt"], "left")
        .join(common, [*group, "dt"], "left")
        .select(
            *group, "prev_dt", "dt",
            F.coalesce("prev_ids", F.lit(0)).alias("prev_ids"),
            F.coalesce("ids", F.lit(0)).alias("ids"),
            F.coalesce("common", F.lit(0)).alias("common"),
        )
    )
    union = F.col("prev_ids") + F.col("ids") - F.col("common")
    return report.withColumn("jaccard", F.when(union > 0, F.col("common") / union))


def live_feed_weeks(registry: DataFrame, first_saturday: str | _dt.date, last_saturday: str | _dt.date) -> DataFrame:
    """One row (``src``, ``dt``, ``fraction``) per registered feed and Saturday of the range on which it was live."""
    first, last = check_window(first_saturday, last_saturday)
    weeks = registry.select(
        "src", "onboarded", "retired", F.col("default_fraction").alias("fraction"),
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("dt"),
    )
    live = (F.col("onboarded") <= F.col("dt")) & (F.col("retired").isNull() | (F.col("retired") >= F.col("dt")))
    return weeks.where(live).select("src", "dt", "fraction")


def missing_snapshots(
    snapshots: DataFrame,
    registry: DataFrame,
    first_saturday: str | _dt.date,
    last_saturday: str | _dt.date,
) -> DataFrame:
    """Weeks in which a live registered feed has no stored cohort.

    Each registry row is expanded into the Saturdays of the range (a
    generator, not a join), kept where the feed was live, and anti-joined
    with the stored ``(src, dt)`` pairs. A snapshot of only NULL IDs counts
    as present.
    """
    live = live_feed_weeks(registry, first_saturday, last_saturday)
    stored = snapshots.select("src", "dt").distinct()
    return live.select("src", "dt").join(stored, ["src", "dt"], "left_anti")
