"""Standard reads of a feed data folder: windows, one feed-day, one snapshot, validated read.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the
feed's tables as ``<table>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.filters import from_source, in_window, on_day
from cohortkit.operators.quality import read_feed_validated
from cohortkit.schema import FEED_COLUMNS
from cohortkit.session import fresh_path
from cohortkit.sources.partitioned import read_snapshot
from cohortkit.sources.tables import FeedTables


def filter_date_range(spark: SparkSession, data_dir: str, start: str = "2022-12-25",
                      end: str = "2023-01-07") -> DataFrame:
    """All feeds' rows delivered in a closed day range (here one crossing New Year)."""
    return in_window(FeedTables(spark, data_dir).feed_events(), start, end).select(*FEED_COLUMNS)


def filter_source_day(spark: SparkSession, data_dir: str, source: str = "o'reach",
                      day: str = "2022-12-20") -> DataFrame:
    """One feed's rows of one day; the feed name is a literal, so a quote in it is safe."""
    events = FeedTables(spark, data_dir).feed_events()
    return on_day(from_source(events, source), day).select(*FEED_COLUMNS)


def read_id_snapshot(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                     day: str = "2022-12-17") -> DataFrame:
    """The IDs of one stored cohort, as stored (repeats and NULLs kept)."""
    return read_snapshot(spark, FeedTables(spark, data_dir).path("cohort_snapshots"), source, day)


def feed_read_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read with its declared schema, rows without an ID quarantined with a reason."""
    kept, _counts = read_feed_validated(
        spark, FeedTables(spark, data_dir).path("feed_events"), fresh_path(spark, "quarantine")
    )
    return kept.select(*FEED_COLUMNS)
