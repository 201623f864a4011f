"""Partitioned storage: layout, escaping, append, replace, empty results and round trips."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit.plans.jobs import CohortJobs, MissingSnapshot
from cohortkit.schema import FEED_COLUMNS, SNAPSHOT_SCHEMA
from cohortkit.sources import (
    FeedTables,
    partition_dir,
    read_events,
    read_snapshot,
    read_snapshot_table,
    read_source_dir,
    replace_partition,
    write_partitioned,
)

D = dt.date


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def data_files(folder: Path) -> list[Path]:
    return [p for p in folder.rglob("*.parquet") if not p.name.startswith(".")]


def snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_partition_dir_matches_spark_layout(spark, scratch):
    # Made-up source names with every kind of character a directory name escapes.
    names = ["o'reach", "007", "a=b/c%", "x#y?z:w", "sp ace", "ünï", 'q"[]^{}*\\']
    frame = snapshot(spark, [(str(i), name, D(2022, 12, 20)) for i, name in enumerate(names)])
    write_partitioned(frame, scratch)
    for name in names:
        assert local(partition_dir(scratch, {"src": name, "dt": D(2022, 12, 20)})).is_dir(), name
    assert sorted(r.src for r in read_snapshot_table(spark, scratch).collect()) == sorted(names)


def test_round_trip_keeps_text_sources_and_nested_payload(spark, sf001, scratch):
    events = FeedTables(spark, sf001).feed_events().where(F.col("src").isin("007", "o'reach"))
    write_partitioned(events, scratch)
    back = read_events(spark, scratch)
    assert back.schema["src"].dataType.simpleString() == "string"
    assert sorted(back.select("src").distinct().collect()) == sorted(events.select("src").distinct().collect())
    assert back.exceptAll(events.select(*FEED_COLUMNS)).count() == 0
    assert events.select(*FEED_COLUMNS).exceptAll(back).count() == 0
    one = read_source_dir(spark, partition_dir(scratch, {"src": "007"}))
    assert one.count() == events.where(F.col("src") == "007").count()
    assert {r.src for r in one.select("src").distinct().collect()} == {"007"}


def test_append_never_replaces(spark, scratch):
    frame = snapshot(spark, [("a", "s", D(2022, 1, 1)), ("b", "s", D(2022, 1, 1))])
    assert write_partitioned(frame, scratch) == 2
    assert write_partitioned(frame, scratch) == 2
    assert read_snapshot_table(spark, scratch).count() == 4


def test_replace_leaves_other_partitions(spark, scratch):
    write_partitioned(snapshot(spark, [("a", "s", D(2022, 1, 1)), ("b", "t", D(2022, 1, 1))]), scratch)
    replace_partition(snapshot(spark, [("c", "s", D(2022, 1, 1))]), scratch, {"src": "s", "dt": D(2022, 1, 1)})
    rows = sorted((r.did, r.src) for r in read_snapshot_table(spark, scratch).collect())
    assert rows == [("b", "t"), ("c", "s")]


def test_empty_replace_clears_the_partition(spark, scratch):
    write_partitioned(snapshot(spark, [("a", "s", D(2022, 1, 1)), ("b", "t", D(2022, 1, 1))]), scratch)
    written = replace_partition(snapshot(spark, []), scratch, {"src": "s", "dt": D(2022, 1, 1)})
    assert written == 0
    assert [r.did for r in read_snapshot_table(spark, scratch).collect()] == ["b"]
    assert local(partition_dir(scratch, {"src": "s", "dt": D(2022, 1, 1)})).is_dir()


def test_file_count_target(spark, sf001, scratch):
    events = FeedTables(spark, sf001).feed_events().where(F.col("dt") <= F.lit(D(2022, 12, 10)))
    write_partitioned(events, scratch, num_files=4)
    for folder in local(scratch).glob("src=*/dt=*"):
        assert 1 <= len(data_files(folder)) <= 4


def test_weekly_job_rerun_changes_nothing_and_reports_counts(spark, sf001, scratch):
    jobs = CohortJobs(FeedTables(spark, sf001).feed_events(), "bidgrid", scratch + "/ids", scratch + "/rec")
    first = jobs.run_ids("2022-12-11", "2022-12-17", 0.2)
    before = sorted(read_snapshot_table(spark, scratch + "/ids").collect())
    second = jobs.run_ids("2022-12-11", "2022-12-17", 0.2)
    after = sorted(read_snapshot_table(spark, scratch + "/ids").collect())
    assert first.rows == second.rows == len(before) > 0 and before == after
    folder = local(partition_dir(scratch + "/ids", {"src": "bidgrid", "dt": D(2022, 12, 17)}))
    assert 1 <= len(data_files(folder)) <= 50


@pytest.mark.parametrize("bad", [("2022-12-17", "2022-12-11", 0.1), ("2022-12-11", "2022-12-17", 1.5)])
def test_weekly_job_refuses_bad_arguments(spark, sf001, scratch, bad):
    jobs = CohortJobs(FeedTables(spark, sf001).feed_events(), "bidgrid", scratch + "/ids", scratch + "/rec")
    with pytest.raises(ValueError):
        jobs.run_ids(*bad)


def test_daily_job_needs_a_stored_snapshot(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    jobs = CohortJobs(tables.feed_events(), "bidgrid", tables.path("cohort_snapshots"), scratch)
    with pytest.raises(MissingSnapshot):
        jobs.run_records("2022-12-18", "2022-12-20")
    assert jobs.run_records("2022-12-18", "2022-12-20", allow_empty=True).rows == 0


def test_empty_cohort_is_present_not_missing(spark, sf001, scratch):
    jobs = CohortJobs(FeedTables(spark, sf001).feed_events(), "bidgrid", scratch + "/ids", scratch + "/rec")
    assert jobs.run_ids("2022-12-11", "2022-12-17", 0.0).rows == 0
    assert jobs.run_records("2022-12-17", "2022-12-20").rows == 0


def test_failed_write_leaves_no_files(spark, sf001, scratch):
    events = FeedTables(spark, sf001).feed_events()
    poisoned = events.withColumn(
        "did", F.when(F.col("event_id") % 1000 == 999, F.raise_error(F.lit("stop"))).otherwise(F.col("did"))
    )
    with pytest.raises(Exception):
        write_partitioned(poisoned, scratch, num_files=8)
    root = local(scratch)
    assert not root.exists() or not data_files(root)
    os.makedirs(root, exist_ok=True)


def test_recorded_draw_prefilters_the_daily_extraction(spark, sf001, scratch):
    events = FeedTables(spark, sf001).feed_events()
    jobs = CohortJobs(events, "bidgrid", scratch + "/ids", scratch + "/rec")
    jobs.run_ids("2022-12-11", "2022-12-17", 0.2)
    extraction = jobs.extraction("2022-12-17", "2022-12-20")
    assert "md5" in extraction._jdf.queryExecution().executedPlan().toString()
    plain = CohortJobs(events, "bidgrid", scratch + "/ids-copy", scratch + "/rec-copy")
    write_partitioned(read_snapshot_table(spark, scratch + "/ids"), scratch + "/ids-copy")
    unfiltered = plain.extraction("2022-12-17", "2022-12-20")
    assert "md5" not in unfiltered._jdf.queryExecution().executedPlan().toString()
    assert sorted(extraction.collect()) == sorted(unfiltered.collect())
    # A second, appended draw makes the manifest's draw unprovable.
    jobs.run_ids("2022-12-11", "2022-12-17", 0.2, seed=7, mode="append")
    stored = read_snapshot(spark, scratch + "/ids", "bidgrid", "2022-12-17")
    assert jobs.recorded_draw("2022-12-17", stored) is None


def test_daily_extraction_follows_a_snapshot_that_another_writer_replaced(spark, sf001, scratch):
    events = FeedTables(spark, sf001).feed_events()
    jobs = CohortJobs(events, "bidgrid", scratch + "/ids", scratch + "/rec")
    size = jobs.run_ids("2022-12-11", "2022-12-17", 0.05).rows
    day = events.where("src = 'bidgrid' and dt = date'2022-12-20' and did is not null")
    known = read_snapshot(spark, scratch + "/ids", "bidgrid", "2022-12-17").select("did")
    others = day.select("did").distinct().join(known, "did", "left_anti").orderBy("did").limit(size).checkpoint()
    replace_partition(others, scratch + "/ids", {"src": "bidgrid", "dt": D(2022, 12, 17)})
    found = jobs.extraction("2022-12-17", "2022-12-20").count()
    assert found == day.join(others, "did", "left_semi").count() > 0


def test_failed_replace_keeps_the_old_rows(spark, scratch):
    values = {"src": "a", "dt": D(2023, 1, 7)}
    old = spark.createDataFrame([("x",), ("y",)], "did string")
    replace_partition(old, scratch, values)
    with pytest.raises(Exception):
        replace_partition(old.withColumn("did", F.raise_error(F.lit("stop")).cast("string")), scratch, values)
    assert read_snapshot_table(spark, scratch).count() == 2


def test_file_count_holds_for_many_tasks_and_small_advisory_size(spark, scratch):
    rows = spark.range(40_000, numPartitions=24).select(
        F.md5(F.col("id").cast("string")).alias("did"), F.lit("a").alias("src"), F.lit(D(2023, 1, 7)).alias("dt")
    )
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        write_partitioned(rows, scratch, num_files=4)
    finally:
        spark.conf.set(setting, before)
    assert 1 <= len(data_files(local(scratch))) <= 4
