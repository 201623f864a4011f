"""Standard reports over a feed data folder: feed quality, snapshots and cohort analysis.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import analysis, approx, quality, snapshots
from cohortkit.schema import FEED_COLUMNS
from cohortkit.sources.partitioned import read_snapshot
from cohortkit.sources.tables import FeedTables


def feed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed-day: rows, rows without an ID, distinct IDs."""
    return quality.feed_daily_volume(FeedTables(spark, data_dir).feed_events())


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed-day: how many rows are exact copies of others."""
    return quality.duplicate_event_report(FeedTables(spark, data_dir).feed_events())


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with exact copies removed."""
    return quality.dedup_exact_rows(FeedTables(spark, data_dir).feed_events()).select(*FEED_COLUMNS)


def dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per upstream event ID: its first delivery."""
    return quality.dedup_redeliveries(FeedTables(spark, data_dir).feed_events()).select(*FEED_COLUMNS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed-day: late rows, rows without event time, rows from clocks ahead, max lag."""
    return quality.late_arrival_report(FeedTables(spark, data_dir).feed_events())


def id_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices written as several ID strings differing in case or surrounding spaces."""
    return quality.id_variant_report(FeedTables(spark, data_dir).feed_events())


def unknown_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds present in the records but not registered."""
    tables = FeedTables(spark, data_dir)
    return quality.unknown_source_report(tables.feed_events(), tables.feed_registry())


def top_devices_by_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The IDs with the most records and their share of all records."""
    return quality.top_devices(FeedTables(spark, data_dir).feed_events(), n)


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct IDs per feed-day from HyperLogLog++ sketches."""
    return approx.approx_distinct_devices(FeedTables(spark, data_dir).feed_events())


def approx_bid_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of bid prices per priced feed."""
    return approx.approx_quantiles(FeedTables(spark, data_dir).feed_events())


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cohorts with their sizes, NULL IDs and repeated IDs."""
    return snapshots.snapshot_catalog(FeedTables(spark, data_dir).cohort_snapshots())


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feed's stored cohort carries over to its next snapshot."""
    return snapshots.snapshot_overlap(FeedTables(spark, data_dir).cohort_snapshots())


def missing_snapshots(spark: SparkSession, data_dir: str, first_saturday: str = "2022-12-10",
                      last_saturday: str = "2023-01-14") -> DataFrame:
    """Weeks in which a live registered feed has no stored cohort."""
    tables = FeedTables(spark, data_dir)
    return snapshots.missing_snapshots(tables.cohort_snapshots(), tables.feed_registry(),
                                       first_saturday, last_saturday)


def cohort_daily_retention(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                           snapshot_date: str = "2022-12-17", start: str = "2022-12-18",
                           end: str = "2022-12-31") -> DataFrame:
    """Day by day, the share of a stored cohort still active in its feed."""
    tables = FeedTables(spark, data_dir)
    ids = read_snapshot(spark, tables.path("cohort_snapshots"), source, snapshot_date)
    return analysis.cohort_daily_retention(tables.feed_events(), ids, source, start, end)


def cohort_source_reach(spark: SparkSession, data_dir: str, source: str = "geopulse",
                        snapshot_date: str = "2022-12-17", start: str = "2022-12-18",
                        end: str = "2022-12-24") -> DataFrame:
    """A feed's stored cohort followed across all feeds for a week: what each feed shows of it."""
    tables = FeedTables(spark, data_dir)
    ids = read_snapshot(spark, tables.path("cohort_snapshots"), source, snapshot_date)
    return analysis.cohort_source_reach(tables.feed_events(), ids, start, end)


def cohort_device_activity(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                           id_window: tuple = ("2022-12-11", "2022-12-17"),
                           record_window: tuple = ("2022-12-18", "2022-12-24"),
                           fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Per drawn device, its activity in the week after the draw."""
    return analysis.cohort_device_activity(
        FeedTables(spark, data_dir).feed_events(), id_window, record_window, fraction, source=source, seed=seed
    )


def realized_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Per feed and week: population, cohort size and the fraction actually drawn."""
    return analysis.realized_fraction(FeedTables(spark, data_dir).feed_events(), fraction, seed)


def sample_representativeness(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                              start: str = "2022-12-18", end: str = "2022-12-24",
                              fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Platform mix of a feed-week's drawn-ID rows beside that of all its rows."""
    return analysis.sample_representativeness(
        FeedTables(spark, data_dir).feed_events(), source, start, end, fraction, seed=seed
    )


def sample_scaled_estimates(spark: SparkSession, data_dir: str, start: str = "2022-12-18",
                            end: str = "2022-12-24", fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Per feed-day records and devices estimated from a device sample, beside the true totals."""
    return analysis.sample_scaled_estimates(FeedTables(spark, data_dir).feed_events(), start, end, fraction,
                                            seed=seed)


def calibrated_sample_weights(spark: SparkSession, data_dir: str, start: str = "2022-12-04",
                              end: str = "2023-01-14", fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Raking weights matching each feed-week cohort's platform and country margins to the population."""
    return analysis.calibrated_weights(FeedTables(spark, data_dir).feed_events(), start, end, fraction,
                                       seed=seed)


def cohort_id_variant_gap(spark: SparkSession, data_dir: str, source: str = "tapstream",
                          snapshot_date: str = "2022-12-24", start: str = "2022-12-25",
                          end: str = "2022-12-31") -> DataFrame:
    """Per feed: a stored cohort's records of a week by exact and by canonical ID, and what exact misses."""
    tables = FeedTables(spark, data_dir)
    ids = read_snapshot(spark, tables.path("cohort_snapshots"), source, snapshot_date)
    return analysis.id_variant_gap(tables.feed_events(), ids, start, end)


def cross_feed_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the number of devices seen in exactly k feeds."""
    return analysis.cross_feed_presence(FeedTables(spark, data_dir).feed_events())


def cohort_placeholder_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For stored cohorts holding the all-zero opted-out ID, the share of next week's records it takes."""
    from cohortkit.functions.ids import ZEROED_ID

    tables = FeedTables(spark, data_dir)
    return analysis.placeholder_share(tables.feed_events(), tables.cohort_snapshots(), ZEROED_ID)


def app_audience_overlap(spark: SparkSession, data_dir: str, start: str = "2022-12-18", end: str = "2022-12-24") -> DataFrame:
    """For every two apps, how many devices used both within a week."""
    return analysis.audience_overlap(FeedTables(spark, data_dir).feed_events(), start, end)
