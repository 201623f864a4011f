"""Physical plans: pruning reaches the scan, draws stay in the JVM, joins are sized."""

import re

from pyspark.sql import functions as F

from cohortkit.operators import follow_ids, sample_ids
from cohortkit.operators.joins import hot_keys
from cohortkit.sources import FeedTables, read_events, write_partitioned


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_flat_scan_prunes_columns_and_pushes_filters(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    text = plan(sample_ids(events, "2022-12-11", "2022-12-17", 0.2, source="bidgrid"))
    pushed = text[text.index("PushedFilters: ["):]
    pushed = pushed[: pushed.index("]")]
    for term in ("EqualTo(src,bidgrid)", "GreaterThanOrEqual(dt,2022-12-11)", "LessThanOrEqual(dt,2022-12-17)"):
        assert term in pushed
    assert "ReadSchema: struct<did:string,src:string,dt:date>" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_partitioned_scan_uses_partition_filters(spark, sf001, scratch):
    write_partitioned(FeedTables(spark, sf001).feed_events().where(F.col("src") == "bidgrid"), scratch)
    events = read_events(spark, scratch)
    text = plan(sample_ids(events, "2022-12-11", "2022-12-17", 0.2, source="bidgrid"))
    partition = text[text.index("PartitionFilters: ["):]
    partition = partition[: partition.index("]")]
    assert "= bidgrid)" in partition and ">= 2022-12-11)" in partition
    assert "ReadSchema: struct<did:string>" in text


def test_hash_draw_runs_before_the_shuffle(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    text = plan(sample_ids(events, "2022-12-11", "2022-12-17", 0.2, source="bidgrid"))
    exchange, draw = text.find("Exchange"), text.rfind("md5")
    assert exchange != -1 and draw > exchange


def test_small_cohort_is_broadcast(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    ids = spark.createDataFrame([("x",)], "did string")
    text = plan(follow_ids(events, ids))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_shuffle_path_with_hot_keys_gives_the_same_rows(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    ids = events.where(F.col("src") == "bidgrid").select("did").distinct()
    broadcast = follow_ids(events, ids)
    shuffled = follow_ids(events, ids, broadcast_max_ids=0)
    assert broadcast.count() == shuffled.count()
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0
    assert plan(shuffled).count("FileScan") == plan(broadcast).count("FileScan")
    # Both sides are shuffled for the join itself, so that a hot key's partition can be split.
    assert len(re.findall(r"hashpartitioning\(did#\d+, \d+\), ENSURE_REQUIREMENTS", plan(shuffled).split("SortMergeJoin")[1])) == 3
    dup = follow_ids(events, ids.unionAll(ids), keep_duplicates=True, broadcast_max_ids=0)
    assert dup.count() == 2 * broadcast.count()


def test_hot_keys_find_the_placeholder_id(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    hot = {r.did for r in hot_keys(events, "did", share=0.05, sample_fraction=0.5).collect()}
    assert "00000000-0000-0000-0000-000000000000" in hot
    assert len(hot) <= 20


def test_backfill_shuffle_path_matches_broadcast(spark, sf001):
    from cohortkit.operators import backfill_records

    tables = FeedTables(spark, sf001)
    events, snaps = tables.feed_events(), tables.cohort_snapshots()
    broadcast = backfill_records(events, snaps, "sdkmesh", "2022-12-18", "2023-01-14")
    shuffled = backfill_records(events, snaps, "sdkmesh", "2022-12-18", "2023-01-14", broadcast_max_ids=0)
    assert "Union" in plan(shuffled)
    assert broadcast.count() == shuffled.count() > 0
    assert broadcast.exceptAll(shuffled).count() == 0


def test_two_window_sample_draws_on_the_record_side(spark, sf001):
    from cohortkit.operators import cohort_records

    events = FeedTables(spark, sf001).feed_events()
    text = plan(cohort_records(events, ("2022-12-11", "2022-12-17"), ("2022-12-18", "2022-12-24"), 0.2,
                               source="bidgrid"))
    join = text.index("BroadcastHashJoin")
    scan_filter = text.index("md5", join)
    assert scan_filter < text.index("FileScan", join)
    assert "Exchange" not in text[:text.index("BroadcastExchange")]
