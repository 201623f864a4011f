"""Standard cohort draws over a feed data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
keyword defaults are the draw's parameters (feed, week, fraction, seed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.ids import ZEROED_ID
from cohortkit.operators import sampling
from cohortkit.sources.tables import FeedTables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedTables(spark, data_dir).feed_events()


def distinct_ids(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                 start: str = "2022-12-11", end: str = "2022-12-17") -> DataFrame:
    """The sampling population: distinct non-NULL IDs one feed saw in a week, with the feed."""
    return sampling.population(_events(spark, data_dir), start, end, source=source).select("did", "src")


def sample_ids(spark: SparkSession, data_dir: str, source: str = "bidgrid", start: str = "2022-12-11",
               end: str = "2022-12-17", fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A reproducible hash draw of a feed-week's IDs, stamped with the week's last day."""
    return sampling.sample_ids(_events(spark, data_dir), start, end, fraction, source=source, seed=seed)


def sample_ids_excluding_placeholders(spark: SparkSession, data_dir: str, source: str = "panelkit",
                                      start: str = "2023-01-08", end: str = "2023-01-14", fraction: float = 0.2,
                                      seed: int = 42) -> DataFrame:
    """A weekly draw without the all-zero ID of opted-out devices; all other IDs are drawn as before."""
    events = _events(spark, data_dir).where(F.trim("did") != ZEROED_ID)
    return sampling.sample_ids(events, start, end, fraction, source=source, seed=seed, salt=f"{source}:{end}")


def sample_ids_bernoulli(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                         start: str = "2022-12-11", end: str = "2022-12-17", fraction: float = 0.05,
                         seed: int = 42) -> DataFrame:
    """Spark's seeded Bernoulli sample over a feed-week's distinct IDs."""
    return sampling.sample_ids(
        _events(spark, data_dir), start, end, fraction, source=source, seed=seed, method="bernoulli"
    )


def sample_ids_custom_key(spark: SparkSession, data_dir: str, source: str = "adlayer",
                          start: str = "2022-12-18", end: str = "2022-12-24", fraction: float = 0.2,
                          seed: int = 42) -> DataFrame:
    """A hash draw keyed on the app bundle instead of the device ID."""
    return sampling.sample_ids(
        _events(spark, data_dir), start, end, fraction, source=source, seed=seed, key="app_bundle"
    )


def sample_ids_run_date_stamp(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                              start: str = "2022-12-11", end: str = "2022-12-17",
                              fraction: float = 0.05, seed: int = 42,
                              run_date: str = "2022-12-19") -> DataFrame:
    """A feed-week draw stamped with the run date instead of the window's end."""
    return sampling.sample_ids(
        _events(spark, data_dir), start, end, fraction, source=source, seed=seed, snapshot_date=run_date
    )


def sample_ids_salted_redraw(spark: SparkSession, data_dir: str, source: str = "panelkit",
                             first_day: str = "2022-12-04", last_day: str = "2023-01-14",
                             fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Weekly cohorts redrawn every week (salt ``"<feed>:<saturday>"``), all weeks in one pass."""
    return sampling.weekly_cohorts(
        _events(spark, data_dir), source, first_day, last_day, fraction, seed=seed, redraw=True
    )


def stable_panel_ids(spark: SparkSession, data_dir: str, source: str = "panelkit",
                     first_day: str = "2022-12-04", last_day: str = "2023-01-14",
                     fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Weekly cohorts of a stable panel: an unsalted draw, so drawn IDs stay drawn."""
    return sampling.weekly_cohorts(
        _events(spark, data_dir), source, first_day, last_day, fraction, seed=seed, redraw=False
    )


def sample_tiers(spark: SparkSession, data_dir: str, source: str = "bidgrid", start: str = "2022-12-11",
                 end: str = "2022-12-17", fractions: tuple = (0.01, 0.05, 0.2), seed: int = 42) -> DataFrame:
    """Nested cohorts at several fractions: each drawn ID with its smallest drawing fraction."""
    return sampling.sample_tiers(_events(spark, data_dir), start, end, fractions, source=source, seed=seed)


def fraction_for_target_size(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                             start: str = "2022-12-11", end: str = "2022-12-17", target: int = 200,
                             seed: int = 42) -> DataFrame:
    """The smallest fraction (in steps of 1/10000) whose feed-week cohort reaches a target size."""
    return sampling.fraction_for_target(_events(spark, data_dir), start, end, target, source=source, seed=seed)


def cohort_redraw_overlap(spark: SparkSession, data_dir: str, source: str = "panelkit",
                          first_day: str = "2022-12-04", last_day: str = "2023-01-14",
                          fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Week-over-week carry-over of a feed's weekly cohorts, salted redraw beside stable panel.

    A salted redraw should keep about ``fraction`` of last week's drawn IDs
    that are seen again; a stable panel keeps all of them.
    """
    from pyspark.sql import functions as F

    from cohortkit.operators.snapshots import snapshot_overlap

    events = _events(spark, data_dir)
    cohorts = None
    for method, redraw in (("salted", True), ("stable", False)):
        weekly = sampling.weekly_cohorts(events, source, first_day, last_day, fraction, seed=seed, redraw=redraw)
        weekly = weekly.withColumn("method", F.lit(method))
        cohorts = weekly if cohorts is None else cohorts.unionByName(weekly)
    return snapshot_overlap(cohorts, by=("src", "method"))


def equal_country_cohort(spark: SparkSession, data_dir: str, source: str = "bidgrid", start: str = "2022-12-11",
                         end: str = "2022-12-17", per_country: int = 20, seed: int = 42) -> DataFrame:
    """Equally many devices from every country a feed saw in a week, with the weights that undo it."""
    return sampling.balanced_cohort(_events(spark, data_dir), start, end, per_country, source=source, seed=seed)
