"""The tree merge of sorted runs: its result at every width, and one pass over sorted entries in each level."""

import pytest

from cohortkit.llm import exact_dedup


@pytest.mark.parametrize("fan_in", [2, 3, 16])
@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_merge_keeps_one_identifier_of_each_digest(spark, keep, fan_in):
    rows = [(i if i % 11 else None, f"text {i % 17}") for i in range(200)] + [(None, "no key"), (None, "No key"), (7, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(13)
    want = {}
    for key, text in rows:
        want.setdefault((text or "").lower(), []).append(key)
    best = {"largest": max, "smallest": min}[keep]
    want = sorted((len(keys), best((k for k in keys if k is not None), default=-1)) for keys in want.values())
    _, root = exact_dedup.merge_runs(exact_dedup.digest_runs(docs), keep, fan_in)
    assert sorted((row.n, -1 if row.id is None else row.id) for row in root.collect()) == want


def test_runs_are_merged_in_order(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "string(id % 300) AS text").repartition(20)
    _, root = exact_dedup.merge_runs(exact_dedup.digest_runs(docs), fan_in=8)
    plan = root._jdf.queryExecution().executedPlan().toString()
    levels = 2
    assert plan.count("Exchange") == plan.count("Sort [") == levels
    assert "HashAggregate" not in plan and plan.count("SortAggregate") == 2 * levels
