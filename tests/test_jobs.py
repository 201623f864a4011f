"""Jobs: reruns, per-day backfill, all-feeds weekly draws, repair, validated reads, catalog appends."""

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from cohortkit.operators import read_feed_validated
from cohortkit.plans.jobs import (
    CohortJobs,
    backfill,
    one_shot_cohort,
    repair_snapshots,
    store_source_ids,
    weekly_ids_all_feeds,
)
from cohortkit.schema import FEED_SCHEMA, SNAPSHOT_COLUMNS
from cohortkit.sources import (
    FeedTables,
    append_to_table,
    partition_dir,
    read_events,
    read_manifest,
    read_snapshot_table,
    write_partitioned,
)

D = dt.date


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_days_rerun_alone_give_the_same_table(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    events, snaps = tables.feed_events(), tables.cohort_snapshots()
    schema = FEED_SCHEMA.fieldNames() + ["snapshot_dt"]
    backfill(events, snaps, scratch, "sdkmesh", "2022-12-18", "2022-12-31")

    def stored():
        frame = spark.read.parquet(scratch)
        return rows(frame.select(*[F.col(c).cast("string") for c in schema]))

    before = stored()
    backfill(events, snaps, scratch, "sdkmesh", "2022-12-25", "2022-12-25")
    assert stored() == before and before


def test_all_feeds_weekly_job(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    report = weekly_ids_all_feeds(tables.feed_events(), tables.feed_registry(), scratch, "2022-12-11", "2022-12-17")
    stored = read_snapshot_table(spark, scratch)
    before = rows(stored)
    assert len(before) == report.rows > 0
    assert stored.where(F.col("src") == "legacyfeed").count() == 0
    manifest = {r.src: r.ids for r in read_manifest(spark, scratch).collect()}
    live = {r.src for r in tables.feed_registry().where(
        F.col("retired").isNull() | (F.col("retired") >= F.lit(D(2022, 12, 17)))).collect()}
    assert set(manifest) == live
    assert sum(manifest.values()) == report.rows
    again = weekly_ids_all_feeds(tables.feed_events(), tables.feed_registry(), scratch, "2022-12-11", "2022-12-17")
    assert again.rows == report.rows and rows(read_snapshot_table(spark, scratch)) == before
    many = weekly_ids_all_feeds(
        tables.feed_events(), tables.feed_registry(), scratch, "2022-12-11", "2022-12-17", max_feeds=1
    )
    assert many.rows == report.rows and rows(read_snapshot_table(spark, scratch)) == before
    assert {r.src: r.ids for r in read_manifest(spark, scratch).collect()} == manifest


def test_one_shot_count_equals_rows_written(spark, sf001, scratch):
    events = FeedTables(spark, sf001).feed_events()
    report = one_shot_cohort(events, scratch, ("2022-12-04", "2022-12-10"), ("2022-12-11", "2022-12-17"), 0.2,
                             seed=124)
    assert report.rows == read_events(spark, scratch).count() > 0


def test_source_dir_job_keeps_the_name_as_text(spark, sf001, scratch):
    feed = scratch + "/feed"
    write_partitioned(FeedTables(spark, sf001).feed_events().where(F.col("src") == "007"), feed)
    report = store_source_ids(spark, partition_dir(feed, {"src": "007"}), scratch + "/ids",
                              "2022-12-25", "2022-12-31", 0.5)
    stored = read_snapshot_table(spark, scratch + "/ids").collect()
    assert len(stored) == report.rows > 0
    assert {(r.src, r.dt) for r in stored} == {("007", D(2022, 12, 31))}


def test_repair_rewrites_only_damaged_snapshots(spark, sf001, scratch):
    write_partitioned(FeedTables(spark, sf001).cohort_snapshots(), scratch)
    files_before = {p: p.stat().st_mtime_ns for p in local(scratch).rglob("*.parquet")}
    repair_snapshots(spark, scratch)
    table = read_snapshot_table(spark, scratch)
    assert table.where(F.col("did").isNull()).count() == 0
    assert table.count() == table.distinct().count()
    untouched = [p for p, t in files_before.items() if p.exists() and p.stat().st_mtime_ns == t]
    assert untouched and len(untouched) < len(files_before)


def test_validated_read_counts_and_quarantine(spark, odd, scratch):
    path = FeedTables(spark, odd).path("feed_events")
    kept, counts = read_feed_validated(spark, path, scratch)
    total = spark.read.parquet(path).count()
    nulls = spark.read.parquet(path).where(F.col("did").isNull()).count()
    assert counts == {"read": total, "quarantined": nulls, "kept": total - nulls}
    assert kept.count() == total - nulls
    quarantine = spark.read.parquet(scratch)
    assert quarantine.count() == nulls and {r.reason for r in quarantine.select("reason").distinct().collect()} == {
        "null did"
    }


def test_validated_read_refuses_a_wrong_schema(spark, scratch):
    # A made-up feed whose dt is text.
    spark.createDataFrame([("a", "s", "2022-12-01")], "did string, src string, dt string").write.parquet(scratch)
    try:
        read_feed_validated(spark, scratch, scratch + "-q")
    except ValueError as err:
        assert "dt" in str(err)
    else:
        raise AssertionError("a text dt was accepted")


def test_catalog_append_never_replaces(spark, sf001, scratch):
    frame = FeedTables(spark, sf001).cohort_snapshots().where(F.col("src") == "adlayer").select(*SNAPSHOT_COLUMNS)
    table = f"snapshots_{uuid.uuid4().hex[:8]}"
    assert append_to_table(frame, table, location=scratch) == frame.count()
    append_to_table(frame, table, location=scratch)
    assert spark.table(table).count() == 2 * frame.count()


def test_command_line_jobs(spark, sf001, scratch):
    from cohortkit.plans.cli import main

    events = FeedTables(spark, sf001).path("feed_events")
    weekly = main(["weekly-ids", "--events", events, "--source", "bidgrid", "--ids-root", scratch + "/ids",
                   "--start", "2022-12-11", "--end", "2022-12-17", "--fraction", "0.2"], spark=spark)
    daily = main(["daily-records", "--events", events, "--source", "bidgrid", "--ids-root", scratch + "/ids",
                  "--records-root", scratch + "/rec", "--snapshot-date", "2022-12-17", "--day", "2022-12-20"],
                 spark=spark)
    assert weekly["rows"] == read_snapshot_table(spark, scratch + "/ids").count() > 0
    assert daily["rows"] == read_events(spark, scratch + "/rec").count()


def test_command_line_batch_commands(spark, sf001, scratch):
    from cohortkit.plans.cli import main

    tables = FeedTables(spark, sf001)
    events = tables.path("feed_events")
    feeds = main(["all-feeds-weekly", "--events", events, "--registry", tables.path("feed_registry"),
                  "--ids-root", scratch + "/ids", "--start", "2022-12-11", "--end", "2022-12-17"], spark=spark)
    assert feeds["rows"] == read_snapshot_table(spark, scratch + "/ids").count() > 0
    fill = main(["backfill", "--events", events, "--ids-root", tables.path("cohort_snapshots"),
                 "--records-root", scratch + "/fill", "--source", "sdkmesh",
                 "--start", "2022-12-18", "--end", "2022-12-24"], spark=spark)
    assert fill["rows"] == spark.read.parquet(scratch + "/fill").count()
    batch = main(["request-batch", "--events", events, "--requests", tables.path("sampling_requests"),
                  "--registry", tables.path("feed_registry"), "--out-root", scratch + "/req"], spark=spark)
    assert 0 < batch["ok"] < batch["requests"]
    repaired = main(["repair-snapshots", "--ids-root", scratch + "/ids"], spark=spark)
    assert repaired["rows"] == 0


def test_jobs_on_a_partitioned_feed_prune_partitions(spark, sf001, scratch):
    from cohortkit.sources import read_snapshot

    flat = FeedTables(spark, sf001).feed_events()
    write_partitioned(flat, scratch + "/feed")
    partitioned = read_events(spark, scratch + "/feed")
    results = []
    for events, label in ((flat, "flat"), (partitioned, "partitioned")):
        jobs = CohortJobs(events, "tapstream", f"{scratch}/{label}-ids", f"{scratch}/{label}-rec")
        jobs.run_ids("2023-01-01", "2023-01-07", 0.2)
        jobs.run_records("2023-01-07", "2023-01-10")
        ids = sorted(r.did for r in read_snapshot(spark, f"{scratch}/{label}-ids", "tapstream", "2023-01-07").collect())
        recs = sorted(r.event_id for r in read_events(spark, f"{scratch}/{label}-rec").collect())
        results.append((ids, recs))
    assert results[0] == results[1] and results[0][0]
    extraction = CohortJobs(partitioned, "tapstream", f"{scratch}/partitioned-ids", scratch).extraction(
        "2023-01-07", "2023-01-10"
    )
    text = extraction._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(src" in text or "PartitionFilters: [isnotnull(dt" in text
