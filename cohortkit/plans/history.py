"""The snapshot history: many feeds' weekly cohorts drawn, stored and followed at once.

Both jobs work on a table of feed-weeks, one row per live registered feed and
Saturday with the fraction that the feed's owner asked for. Its size is the
registry's times the weeks', so it is counted and then broadcast. Each event is
matched with its own feed-week by an equi-join and tested with that feed-week's
draw; no feed or week is a job of its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import check_window, day_text, week_end
from cohortkit.functions.hashing import is_drawn_at
from cohortkit.operators.joins import BROADCAST_MAX_IDS, broadcast_if_small, follow_ids
from cohortkit.operators.snapshots import live_feed_weeks
from cohortkit.plans.jobs import JobReport, record_manifests
from cohortkit.schema import snapshot_schema
from cohortkit.sources.partitioned import MANIFEST_DIR, path_exists, read_manifest, read_snapshot_table
from cohortkit.sources.sinks import replace_partitions

MAX_FEED_WEEKS = 1_000_000


def check_fractions(feed_weeks: DataFrame) -> None:
    """Refuse feeds whose fraction is missing or outside [0, 1], naming up to 20 of them."""
    fraction = F.col("fraction")
    bad = feed_weeks.where(fraction.isNull() | F.isnan(fraction) | ~fraction.between(0, 1))
    names = [row["src"] for row in bad.select("src").distinct().orderBy("src").limit(20).collect()]
    if names:
        raise ValueError(f"default_fraction missing or outside [0, 1] for {', '.join(names)}")


def _salt(src: Column, week: Column) -> Column:
    return F.concat(src, F.lit(":"), day_text(week))


def store_feed_weeks(
    events: DataFrame, feed_weeks: DataFrame, ids_root: str, *, seed: int = 42, key: str = "did"
) -> DataFrame:
    """Draw and store the cohort of each of ``feed_weeks`` (``src``, ``dt`` a Saturday, ``fraction``).

    Only their own partitions are replaced. Returns one row per feed-week with
    the columns of the manifest, where all of them are recorded, so that an
    empty draw counts as stored.
    """
    first, last = feed_weeks.agg(F.date_sub(F.min("dt"), 6), F.max("dt")).first()
    if first is None:
        return events.sparkSession.createDataFrame([], "src string, dt date, fraction double, ids long")
    weeks = broadcast_if_small(feed_weeks, MAX_FEED_WEEKS)
    rows = events.where(F.col("dt").between(F.lit(first), F.lit(last)) & F.col(key).isNotNull())
    rows = rows.select(key, "src", week_end(F.col("dt")).alias("dt")).join(weeks, ["src", "dt"])
    drawn = rows.where(is_drawn_at(F.col(key), F.col("fraction"), F.lit(seed), _salt(F.col("src"), F.col("dt"))))
    cohorts = drawn.select(key, "src", "dt").distinct()
    written = replace_partitions(cohorts, ids_root, feed_weeks.select("src", "dt"))
    sizes = cohorts.limit(0)
    if written:
        stored = read_snapshot_table(events.sparkSession, ids_root, snapshot_schema(key, events.schema[key].dataType))
        sizes = stored.join(weeks, ["src", "dt"], "left_semi")
    sizes = sizes.groupBy("src", "dt").agg(F.count(F.lit(1)).alias("ids"))
    report = feed_weeks.join(sizes, ["src", "dt"], "left").select(
        F.date_sub("dt", 6).alias("window_start"), "fraction", F.lit(int(seed)).alias("seed"),
        _salt(F.col("src"), F.col("dt")).alias("salt"), F.lit("hash").alias("method"),
        F.coalesce("ids", F.lit(0)).cast("long").alias("ids"), "src", "dt",
    ).checkpoint(eager=True)
    record_manifests(ids_root, report)
    return report


def rebuild_history(
    events: DataFrame,
    registry: DataFrame,
    ids_root: str,
    records_root: str,
    first_saturday: str | _dt.date,
    last_saturday: str | _dt.date,
    *,
    seed: int = 42,
    key: str = "did",
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
) -> JobReport:
    """Draw every live feed's cohort of each week and store its feed's records of the week after.

    The records carry ``snapshot_dt``, the Saturday of their cohort. Cohorts
    and records of the range are replaced, so a rerun leaves the same tables.
    A live feed without a usable fraction stops the job before it writes.
    """
    first, last = check_window(first_saturday, last_saturday)
    feed_weeks = live_feed_weeks(registry, first, last).checkpoint(eager=True)
    check_fractions(feed_weeks)
    store_feed_weeks(events, feed_weeks, ids_root, seed=seed, key=key)

    spark = events.sparkSession
    followed = broadcast_if_small(feed_weeks.withColumnRenamed("dt", "snapshot_dt"), MAX_FEED_WEEKS)
    rows = events.where(F.col("dt").between(F.lit(first) + F.expr("INTERVAL 1 DAY"), F.lit(last) + F.expr("INTERVAL 7 DAYS")))
    rows = rows.withColumn("snapshot_dt", F.date_sub(week_end(F.col("dt")), 7)).join(followed, ["src", "snapshot_dt"])
    # Only IDs that the week's draw takes can be in the cohort: the others never reach the join with it.
    rows = rows.where(
        is_drawn_at(F.col(key), F.col("fraction"), F.lit(seed), _salt(F.col("src"), F.col("snapshot_dt")))
    ).select(*events.columns, "snapshot_dt")
    if path_exists(spark, ids_root):
        ids = read_snapshot_table(spark, ids_root, snapshot_schema(key, events.schema[key].dataType))
        ids = ids.where(F.col("dt").between(F.lit(first), F.lit(last))).withColumnRenamed("dt", "snapshot_dt")
        rows = follow_ids(rows, ids, ["src", "snapshot_dt", key], broadcast_max_ids=broadcast_max_ids)
    days = feed_weeks.select("src", F.explode(F.sequence(F.date_add("dt", 1), F.date_add("dt", 7))).alias("dt"))
    written = replace_partitions(rows, records_root, days)
    return JobReport(written, records_root)


def fill_snapshot_gaps(
    events: DataFrame,
    registry: DataFrame,
    ids_root: str,
    first_saturday: str | _dt.date,
    last_saturday: str | _dt.date,
    *,
    seed: int = 42,
    key: str = "did",
) -> DataFrame:
    """Draw and store the weekly cohorts that live registered feeds lack; stored ones stay as they are.

    A cohort is present when it has rows or when the manifest records it as
    empty, so a second run finds nothing to do. A gap whose feed has no usable
    fraction stops the job before it writes. Returns one row per gap with
    ``src``, ``dt``, ``fraction`` and ``ids``, the number of IDs stored.
    """
    spark = events.sparkSession
    gaps = live_feed_weeks(registry, first_saturday, last_saturday)
    if path_exists(spark, ids_root):
        gaps = gaps.join(read_snapshot_table(spark, ids_root).select("src", "dt").distinct(), ["src", "dt"], "left_anti")
    if path_exists(spark, f"{ids_root.rstrip('/')}/{MANIFEST_DIR}"):
        gaps = gaps.join(read_manifest(spark, ids_root).select("src", "dt"), ["src", "dt"], "left_anti")
    gaps = gaps.checkpoint(eager=True)
    check_fractions(gaps)
    return store_feed_weeks(events, gaps, ids_root, seed=seed, key=key).select("src", "dt", "fraction", "ids")
