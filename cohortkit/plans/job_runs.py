"""Standard job runs over a feed data folder, each into a fresh output folder.

Each function takes ``(spark, data_dir)``, runs one job (or job sequence)
into a new folder under the session's shared scratch root, and returns the
stored result read back, so what it returns is what the job wrote.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.dates import as_day, days_between
from cohortkit.operators import sampling
from cohortkit.operators.extraction import event_day_records
from cohortkit.operators.joins import join_by_key
from cohortkit.operators.matching import matched_controls
from cohortkit.operators.release import anonymised
from cohortkit.operators.returns import ranking_error, return_rates, return_scores, week_activity
from cohortkit.operators.sampling import sample_ids
from cohortkit.plans.history import rebuild_history
from cohortkit.plans.jobs import CohortJobs, backfill, one_shot_cohort, weekly_ids_all_feeds
from cohortkit.plans.panels import WEEK, panel_schema, replenish_panel, start_panel
from cohortkit.plans.related import Link, store_related_subset
from cohortkit.plans.requests import run_request_batch
from cohortkit.schema import FEED_COLUMNS, FEED_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from cohortkit.session import fresh_path
from cohortkit.sources.partitioned import read_events, read_manifest, read_snapshot, read_snapshot_table
from cohortkit.sources.sinks import append_to_table, escape_partition_value, replace_partition, replace_partitions, write_partitioned
from cohortkit.sources.tables import FeedTables


def _read_records(spark: SparkSession, root: str) -> DataFrame:
    return read_events(spark, root).select(*FEED_COLUMNS)


def weekly_id_job(spark: SparkSession, data_dir: str, source: str = "bidgrid", start: str = "2022-12-11",
                  end: str = "2022-12-17", fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Weekly ID job (salted redraw, 50 files), run twice: the snapshot is the same after each."""
    tables = FeedTables(spark, data_dir)
    ids_root = fresh_path(spark, "snapshots")
    jobs = CohortJobs(tables.feed_events(), source, ids_root, fresh_path(spark, "records"))
    for _ in range(2):
        jobs.run_ids(start, end, fraction, seed=seed)
    return read_snapshot_table(spark, ids_root)


def daily_record_job(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                     snapshot_date: str = "2022-12-17", day: str = "2022-12-20") -> DataFrame:
    """Daily record job against the stored snapshot table; the stored partition read back."""
    tables = FeedTables(spark, data_dir)
    records_root = fresh_path(spark, "records")
    jobs = CohortJobs(tables.feed_events(), source, tables.path("cohort_snapshots"), records_root)
    jobs.run_records(snapshot_date, day)
    return _read_records(spark, records_root)


def daily_record_job_all_sources(spark: SparkSession, data_dir: str, source: str = "geopulse",
                                 snapshot_date: str = "2023-01-07", day: str = "2023-01-09") -> DataFrame:
    """Daily record job following a feed's cohort into all feeds, in a root of that feed's own."""
    tables = FeedTables(spark, data_dir)
    records_root = f"{fresh_path(spark, 'records')}/cohort_src={escape_partition_value(source)}"
    jobs = CohortJobs(tables.feed_events(), source, tables.path("cohort_snapshots"), records_root)
    jobs.run_records(snapshot_date, day, all_sources=True)
    return _read_records(spark, records_root)


def daily_record_append_rerun(spark: SparkSession, data_dir: str, source: str = "bidgrid",
                              snapshot_date: str = "2022-12-17", day: str = "2022-12-20") -> DataFrame:
    """The accumulate-on-rerun behaviour: append mode and plain join, run twice."""
    tables = FeedTables(spark, data_dir)
    records_root = fresh_path(spark, "records")
    jobs = CohortJobs(tables.feed_events(), source, tables.path("cohort_snapshots"), records_root)
    for _ in range(2):
        jobs.run_records(snapshot_date, day, keep_duplicates=True, mode="append")
    return _read_records(spark, records_root)


def weekly_then_daily_job(spark: SparkSession, data_dir: str, source: str = "tapstream",
                          start: str = "2023-01-01", end: str = "2023-01-07", fraction: float = 0.05,
                          seed: int = 42, day: str = "2023-01-10") -> DataFrame:
    """The configured job pair: the daily job reads the snapshot the weekly job just stored."""
    tables = FeedTables(spark, data_dir)
    records_root = fresh_path(spark, "records")
    jobs = CohortJobs(tables.feed_events(), source, fresh_path(spark, "snapshots"), records_root)
    jobs.run_ids(start, end, fraction, seed=seed)
    jobs.run_records(end, day)
    return _read_records(spark, records_root)


def one_shot_cohort_job(spark: SparkSession, data_dir: str, id_window: tuple = ("2022-12-04", "2022-12-10"),
                        record_window: tuple = ("2022-12-11", "2022-12-17"), fraction: float = 0.2,
                        seed: int = 124) -> DataFrame:
    """One-shot two-window sample over all feeds, counted while stored in 50 files."""
    out_root = fresh_path(spark, "one-shot")
    one_shot_cohort(FeedTables(spark, data_dir).feed_events(), out_root, id_window, record_window,
                    fraction, seed=seed)
    return _read_records(spark, out_root)


def request_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queued sampling request validated, drawn, extracted and stored; one report row each."""
    tables = FeedTables(spark, data_dir)
    return run_request_batch(
        tables.feed_events(), tables.sampling_requests(), tables.feed_registry(), fresh_path(spark, "requests")
    )


def daily_record_backfill(spark: SparkSession, data_dir: str, source: str = "sdkmesh",
                          start: str = "2022-12-18", end: str = "2023-01-14") -> DataFrame:
    """Each day of a range extracted against the latest snapshot stored before it."""
    tables = FeedTables(spark, data_dir)
    records_root = fresh_path(spark, "backfill")
    backfill(tables.feed_events(), tables.cohort_snapshots(), records_root, source, start, end)
    schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("snapshot_dt", T.DateType())])
    return spark.read.schema(schema).parquet(records_root).select(*FEED_COLUMNS, "snapshot_dt")


def all_sources_weekly_job(spark: SparkSession, data_dir: str, start: str = "2022-12-11",
                           end: str = "2022-12-17", seed: int = 42) -> DataFrame:
    """Weekly cohorts of every live registered feed at its owner's fraction, stored and read back."""
    tables = FeedTables(spark, data_dir)
    ids_root = fresh_path(spark, "snapshots")
    weekly_ids_all_feeds(tables.feed_events(), tables.feed_registry(), ids_root, start, end, seed=seed)
    return read_snapshot_table(spark, ids_root)


def snapshot_manifest_report(spark: SparkSession, data_dir: str, start: str = "2022-12-11",
                             end: str = "2022-12-17", seed: int = 42) -> DataFrame:
    """The manifest the all-feeds weekly job records: each cohort's window, draw and size, empty ones too."""
    tables = FeedTables(spark, data_dir)
    ids_root = fresh_path(spark, "snapshots")
    weekly_ids_all_feeds(tables.feed_events(), tables.feed_registry(), ids_root, start, end, seed=seed)
    return read_manifest(spark, ids_root).select(
        "src", "dt", "window_start", "fraction", "seed", "salt", "method", "ids"
    )


def write_append(spark: SparkSession, data_dir: str, source: str = "bidgrid", start: str = "2022-12-11",
                 end: str = "2022-12-17", fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A cohort appended twice to an empty snapshot folder: appends never replace."""
    cohort = sample_ids(FeedTables(spark, data_dir).feed_events(), start, end, fraction,
                        source=source, seed=seed)
    root = fresh_path(spark, "snapshots")
    for _ in range(2):
        write_partitioned(cohort, root, mode="append")
    return read_snapshot_table(spark, root)


def write_repartitioned(spark: SparkSession, data_dir: str, num_files: int = 4) -> DataFrame:
    """The all-feeds two-window sample stored with at most ``num_files`` files per partition."""
    from cohortkit.plans.extracts import cohort_window

    root = fresh_path(spark, "records")
    write_partitioned(cohort_window(spark, data_dir, source=None), root, num_files=num_files)
    return _read_records(spark, root)


def write_catalog_table_append(spark: SparkSession, data_dir: str, source: str = "adlayer") -> DataFrame:
    """A feed's stored cohorts appended to a new partitioned catalog table, read back."""
    rows = FeedTables(spark, data_dir).cohort_snapshots().where(F.col("src") == F.lit(source))
    table = f"cohort_snapshots_{uuid.uuid4().hex[:12]}"
    append_to_table(rows.select(*SNAPSHOT_COLUMNS), table, location=fresh_path(spark, table))
    return spark.table(table).select(*[F.col(c).cast(SNAPSHOT_SCHEMA[c].dataType) for c in SNAPSHOT_COLUMNS])


def app_cohort_jobs(spark: SparkSession, data_dir: str, source: str = "adlayer", start: str = "2022-12-18",
                    end: str = "2022-12-24", fraction: float = 0.2, seed: int = 42,
                    last_day: str = "2022-12-31") -> DataFrame:
    """Apps sampled instead of devices: one feed's apps stored, then followed into every feed day by day."""
    jobs = CohortJobs(FeedTables(spark, data_dir).feed_events(), source, fresh_path(spark, "app-snapshots"),
                      fresh_path(spark, "app-records"), key="app_bundle")
    jobs.run_ids(start, end, fraction, seed=seed)
    for day in days_between(as_day(end), as_day(last_day))[1:]:
        jobs.run_records(end, day, all_sources=True)
    return jobs.stored_records()


EVENT_LOG = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def event_log_cohort_jobs(spark: SparkSession, data_dir: str, source: str = "click", start: str = "2024-01-07",
                          end: str = "2024-01-13", fraction: float = 0.2, seed: int = 42,
                          last_day: str = "2024-01-20") -> DataFrame:
    """The weekly and daily jobs on a product's event log: numeric users, event types as feeds, timestamps as days."""
    events = spark.read.schema(EVENT_LOG).parquet(f"{data_dir}/events.parquet")
    jobs = CohortJobs(events, source, fresh_path(spark, "user-snapshots"), fresh_path(spark, "user-records"),
                      key="user_id", source_col="event_type", day_col="ts")
    jobs.run_ids(start, end, fraction, seed=seed)
    for day in days_between(as_day(end), as_day(last_day))[1:]:
        jobs.run_records(end, day)
    return jobs.stored_records()


def sample_history_rebuild(spark: SparkSession, data_dir: str, first_saturday: str = "2022-12-10",
                           last_saturday: str = "2023-01-14", seed: int = 42) -> DataFrame:
    """Every live feed's cohort of every week, and its feed's records of the week after."""
    tables = FeedTables(spark, data_dir)
    records_root = fresh_path(spark, "history-records")
    rebuild_history(tables.feed_events(), tables.feed_registry(), fresh_path(spark, "history-snapshots"), records_root,
                    first_saturday, last_saturday, seed=seed)
    schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("snapshot_dt", T.DateType())])
    return read_events(spark, records_root, schema)


def related_tables_subset(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A tenth of the customers with all their orders and line items; the line items with their customer."""
    tables = {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("customer", "orders", "lineitem")}
    links = [Link("orders", "o_custkey", "customer", "c_custkey"), Link("lineitem", "l_orderkey", "orders", "o_orderkey")]
    kept = store_related_subset(tables, links, fresh_path(spark, "related"), "c_custkey", fraction, seed=seed)
    owners = kept["orders"].select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    return join_by_key(kept["lineitem"], owners, "l_orderkey", "inner")


def event_day_cohort_extract(spark: SparkSession, data_dir: str, source: str = "tapstream",
                             snapshot_date: str = "2022-12-17", start: str = "2022-12-18",
                             end: str = "2022-12-24") -> DataFrame:
    """A stored cohort's events by the day they happened, every spelling of an ID matched, each event once."""
    tables = FeedTables(spark, data_dir)
    ids = read_snapshot(spark, tables.path("cohort_snapshots"), source, snapshot_date)
    records = event_day_records(tables.feed_events(), ids, start, end, source=source)
    root = fresh_path(spark, "event-days")
    scope = (F.col("src") == F.lit(source)) & F.col("event_day").between(F.lit(as_day(start)), F.lit(as_day(end)))
    replace_partitions(records, root, scope, partition_by=("src", "event_day"))
    return spark.read.schema(records.schema).parquet(root).select(*records.columns)


def volume_weighted_cohort(spark: SparkSession, data_dir: str, source: str = "bidgrid", start: str = "2022-12-11",
                           end: str = "2022-12-17", fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A feed-week's cohort that favours busy devices, stored with its weights."""
    events = FeedTables(spark, data_dir).feed_events()
    cohort = sampling.volume_weighted_cohort(events, start, end, fraction, source=source, seed=seed, salt=f"{source}:{end}")
    root = fresh_path(spark, "weighted-snapshots")
    replace_partition(cohort, root, {"src": source, "dt": as_day(end)})
    return spark.read.schema(cohort.schema).parquet(root).select(*cohort.columns)


def matched_control_cohort(spark: SparkSession, data_dir: str, source: str = "bidgrid", reached_source: str = "adlayer",
                           start: str = "2022-12-11", end: str = "2022-12-17", reached_start: str = "2022-12-18",
                           reached_end: str = "2022-12-24", seed: int = 42) -> DataFrame:
    """Devices that a feed reached, each with a similar one it did not reach; the controls are stored as a cohort.

    How many reached devices have no control is printed.
    """
    events = FeedTables(spark, data_dir).feed_events()
    found = matched_controls(events, (start, end), (reached_start, reached_end), source=source,
                             reached_source=reached_source, seed=seed).checkpoint(eager=True)
    pairs = found.where(F.col("control_did").isNotNull())
    stored = replace_partition(pairs.select(F.col("control_did").alias("did")), fresh_path(spark, "control-snapshots"),
                               {"src": source, "dt": as_day(end)})
    print(f"{stored} controls stored; {found.count() - stored} reached devices have none")
    return pairs


def replenished_panel(spark: SparkSession, data_dir: str, source: str = "panelkit", first_saturday: str = "2022-12-10",
                      last_saturday: str = "2023-01-14", fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """A device panel of constant size, carried from week to week: silent devices leave and fresh ones join."""
    events = FeedTables(spark, data_dir).feed_events()
    root = fresh_path(spark, "panel-snapshots")
    size = start_panel(events, root, source, first_saturday, fraction, seed=seed)
    saturday = as_day(first_saturday) + WEEK
    while saturday <= as_day(last_saturday):
        replenish_panel(events, root, source, saturday, size, seed=seed)
        saturday += WEEK
    schema = panel_schema(events)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def anonymised_sample_release(spark: SparkSession, data_dir: str, least: int = 10, secret: str | None = None) -> DataFrame:
    """The stored sample for outside users: pseudonyms for devices, and no combination that few devices share.

    Without a ``secret`` a random one serves for this run only. How many rows
    were withheld is printed.
    """
    store = FeedTables(spark, data_dir).sample_store().where(F.col("did").isNotNull())
    released = anonymised(store, secret or secrets.token_hex(32), least=least)
    root = fresh_path(spark, "release")
    written = write_partitioned(released, root)
    print(f"{written} rows released, {store.count() - written} withheld")
    return spark.read.schema(released.schema).parquet(root).select(*released.columns)


def return_scores_from_sample(spark: SparkSession, data_dir: str, source: str = "bidgrid", learn_week: str = "2022-12-17",
                              score_week: str = "2022-12-31", fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The chance that each device of a feed-week comes back the week after, learnt from a sampled earlier cohort.

    Weeks are named by their Saturdays. Both error measures of the scored week
    are printed as far as the feed holds the week after it.
    """
    events = FeedTables(spark, data_dir).feed_events()
    sample = week_activity(events, source, learn_week, fraction=fraction, seed=seed)
    rates = return_rates(sample, week_activity(events, source, as_day(learn_week) + WEEK))
    scores = return_scores(week_activity(events, source, score_week), rates).checkpoint(eager=True)
    error = ranking_error(scores, week_activity(events, source, as_day(score_week) + WEEK))
    print(f"pairs in the right order: {error['ordered']}; mean probability less share returned: {error['bias']}")
    return scores
