"""Standard extractions over a feed data folder: stored cohorts and two-window samples.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame of
feed records (all feed columns, input copies kept).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.extraction import cohort_records, records_for_ids
from cohortkit.operators.filters import scoped
from cohortkit.operators.joins import follow_ids
from cohortkit.operators.matching import last_before
from cohortkit.schema import FEED_COLUMNS
from cohortkit.sources.partitioned import read_snapshot
from cohortkit.sources.tables import FeedTables


def _stored(spark: SparkSession, tables: FeedTables, source: str, day: str) -> DataFrame:
    return read_snapshot(spark, tables.path("cohort_snapshots"), source, day)


def records_for_stored_ids(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                           snapshot_date: str = "2022-12-10", day: str = "2022-12-13") -> DataFrame:
    """One feed's records of one day for a stored cohort, each matching record once."""
    tables = FeedTables(spark, data_dir)
    ids = _stored(spark, tables, source, snapshot_date)
    return records_for_ids(tables.feed_events(), ids, day, source=source).select(*FEED_COLUMNS)


def records_for_ids_duplicated(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                               snapshot_date: str = "2022-12-17", day: str = "2022-12-20") -> DataFrame:
    """Plain join semantics: a record repeats once per stored copy of its ID."""
    tables = FeedTables(spark, data_dir)
    ids = _stored(spark, tables, source, snapshot_date)
    return records_for_ids(
        tables.feed_events(), ids, day, source=source, keep_duplicates=True
    ).select(*FEED_COLUMNS)


def records_for_ids_all_sources(spark: SparkSession, data_dir: str, source: str = "panelkit",
                                snapshot_date: str = "2022-12-24", day: str = "2022-12-27") -> DataFrame:
    """A feed's stored cohort followed into every feed's records of one day."""
    tables = FeedTables(spark, data_dir)
    ids = _stored(spark, tables, source, snapshot_date)
    return records_for_ids(tables.feed_events(), ids, day, source=None).select(*FEED_COLUMNS)


def cohort_window(spark: SparkSession, data_dir: str, source: str | None = "bidgrid",
                  id_window: tuple = ("2022-12-11", "2022-12-17"),
                  record_window: tuple = ("2022-12-18", "2022-12-24"),
                  fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Two-window sample of one feed: IDs drawn in one week, all their records of the next."""
    events = FeedTables(spark, data_dir).feed_events()
    return cohort_records(events, id_window, record_window, fraction, source=source, seed=seed).select(
        *FEED_COLUMNS
    )


def cohort_window_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-window sample with no feed filter on either window."""
    return cohort_window(spark, data_dir, source=None)


def cohort_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of records the one-feed two-window sample returns."""
    return cohort_window(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def panel_last_bid_join(spark: SparkSession, data_dir: str, source: str = "panelkit", snapshot_date: str = "2022-12-17",
                        start: str = "2022-12-18", end: str = "2022-12-24", kind: str = "bidstream",
                        hours: int = 24) -> DataFrame:
    """A stored panel's records, each with the same device's last bid request within the day before."""
    tables = FeedTables(spark, data_dir)
    events = tables.feed_events()
    ids = _stored(spark, tables, source, snapshot_date)
    records = follow_ids(scoped(events, start, end, source=source), ids).select("event_id", "did", "ts")
    feeds = tables.feed_registry().where(F.col("feed_kind") == F.lit(kind)).select("src")
    bids = follow_ids(follow_ids(events, feeds, "src"), ids)
    linked = last_before(records, bids, ["event_id", "src", "bid_price"], timedelta(hours=hours))
    return linked.select("event_id", "did", "ts", F.col("last.event_id").alias("bid_event_id"), F.col("last.src").alias("bid_src"),
                         F.col("last.ts").alias("bid_ts"), "last.bid_price")
