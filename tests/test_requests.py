"""The request batch against a brute-force DuckDB statement of the same rules."""

from oracle import duck_connection
from pyspark.sql import functions as F

from cohortkit.plans import requests
from cohortkit.plans.requests import run_request_batch
from cohortkit.sources import FeedTables

EXPECTED_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM sampling_requests),
v AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(id_from, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(id_from AS DATE) END AS a,
    CASE WHEN regexp_full_match(id_to, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(id_to AS DATE) END AS b,
    CASE WHEN regexp_full_match(record_from, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(record_from AS DATE) END AS c,
    CASE WHEN regexp_full_match(record_to, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(record_to AS DATE) END AS d,
    coalesce(src IN (SELECT src FROM feed_registry), false) AS known
  FROM r
),
ok AS (
  SELECT * FROM v
  WHERE known AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
    AND a <= b AND c <= d AND fraction BETWEEN 0 AND 1 AND NOT isnan(fraction) AND seed IS NOT NULL
),
cohort AS (
  SELECT DISTINCT ok.request_id, e.did FROM ok
  JOIN feed_events e ON e.src = ok.src AND e.dt BETWEEN ok.a AND ok.b
  WHERE e.did IS NOT NULL
    AND CAST(('0x' || substr(md5(CAST(ok.seed AS VARCHAR) || ':' || e.did), 1, 8)) AS BIGINT)
        < floor(ok.fraction * 4294967296)
),
sizes AS (SELECT request_id, count(*) AS n FROM cohort GROUP BY request_id),
recs AS (
  SELECT c.request_id, count(*) AS n FROM cohort c JOIN ok ON ok.request_id = c.request_id
  JOIN feed_events e ON e.did = c.did AND e.dt BETWEEN ok.c AND ok.d AND (ok.all_sources OR e.src = ok.src)
  GROUP BY c.request_id
)
SELECT v.request_id,
  CASE WHEN ok.request_id IS NULL THEN 'rejected' ELSE 'ok' END AS status,
  CASE WHEN ok.request_id IS NULL THEN NULL ELSE coalesce(sizes.n, 0) END AS cohort_size,
  CASE WHEN ok.request_id IS NULL THEN NULL ELSE coalesce(recs.n, 0) END AS record_count
FROM v LEFT JOIN ok ON ok.request_id = v.request_id
LEFT JOIN sizes ON sizes.request_id = v.request_id
LEFT JOIN recs ON recs.request_id = v.request_id
"""


def run(spark, data_dir, out_root):
    tables = FeedTables(spark, data_dir)
    return run_request_batch(tables.feed_events(), tables.sampling_requests(), tables.feed_registry(), out_root)


def test_report_matches_brute_force(spark, sf001, scratch):
    report = run(spark, sf001, scratch)
    got = sorted((r.request_id, r.status, r.cohort_size, r.record_count) for r in report.collect())
    want = sorted(duck_connection(sf001).sql(EXPECTED_SQL).fetchall())
    assert got == want
    rows = report.collect()
    assert all((r.reason is None) == (r.status == "ok") for r in rows)
    assert any(r.status == "rejected" for r in rows) and any(r.status == "ok" for r in rows)


def test_rerun_leaves_the_same_store(spark, odd, scratch):
    first = sorted(run(spark, odd, scratch).collect())
    snapshots = sorted(spark.read.parquet(scratch + "/snapshots").collect())
    records = spark.read.parquet(scratch + "/records").count()
    second = sorted(run(spark, odd, scratch).collect())
    assert first == second
    assert sorted(spark.read.parquet(scratch + "/snapshots").collect()) == snapshots
    assert spark.read.parquet(scratch + "/records").count() == records
    assert spark.read.parquet(scratch + "/rejected").count() == sum(r.status == "rejected" for r in first)


def test_batch_that_draws_nothing_is_reported(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    nothing = tables.sampling_requests().withColumn("fraction", F.lit(0.0))
    rows = run_request_batch(tables.feed_events(), nothing, tables.feed_registry(), scratch).collect()
    sizes = {(r.cohort_size, r.record_count) for r in rows if r.status == "ok"}
    assert sizes == {(0, 0)}


def test_batch_too_large_to_broadcast_gets_the_same_report(spark, sf001, scratch, monkeypatch):
    usual = sorted(run(spark, sf001, scratch + "/usual").collect())
    monkeypatch.setattr(requests, "MAX_REQUESTS", 1)
    assert sorted(run(spark, sf001, scratch + "/large").collect()) == usual
