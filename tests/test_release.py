"""Released samples keep devices apart and rare combinations hidden; return scores rank devices well."""

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.release import anonymised
from cohortkit.operators.returns import ranking_error
from cohortkit.plans import job_runs
from cohortkit.sources.tables import FeedTables


def test_every_released_combination_is_shared(spark, sf001):
    released = job_runs.anonymised_sample_release(spark, sf001)
    rare = released.groupBy("os", "country", "app_bundle").agg(F.countDistinct("device").alias("n")).where("n < 10")
    assert released.count() > 0 and rare.isEmpty()


def test_pseudonyms_follow_the_secret(spark, sf001):
    store = FeedTables(spark, sf001).sample_store()
    # Made-up secrets for the test.
    names = {secret: {r.device for r in anonymised(store, secret, least=1).collect()} for secret in ("one", "two")}
    devices = store.where("did IS NOT NULL").selectExpr("lower(trim(did)) AS d").distinct().count()
    assert len(names["one"]) == len(names["two"]) == devices and not names["one"] & names["two"]
    with pytest.raises(ValueError):
        anonymised(store, "")


def test_ranking_error_equals_all_pairs(spark):
    rows = [("a", 0.9), ("b", 0.5), ("c", 0.5), ("d", 0.2), ("e", 0.7)]
    back = {"a", "b", "d"}
    found = ranking_error(spark.createDataFrame(rows, "did string, probability double"), spark.createDataFrame([(d,) for d in back], "did string"))
    pairs = [(p, q) for d, p in rows for e, q in rows if d in back and e not in back]
    assert found["ordered"] == pytest.approx(sum((p > q) + (p == q) / 2 for p, q in pairs) / len(pairs))
    assert found["bias"] == pytest.approx(sum(p for _, p in rows) / 5 - 3 / 5)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_returning_devices_score_higher(spark, data_root, folder):
    data_dir = str(data_root / folder)
    scores = job_runs.return_scores_from_sample(spark, data_dir)
    seen = FeedTables(spark, data_dir).feed_events().where("src = 'bidgrid' AND did IS NOT NULL")
    assert scores.count() == seen.where("dt BETWEEN '2022-12-25' AND '2022-12-31'").select("did").distinct().count()
    assert scores.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    error = ranking_error(scores, seen.where("dt BETWEEN '2023-01-01' AND '2023-01-07'").select("did").distinct())
    if scores.count() >= 1000:
        assert error["ordered"] >= 0.6 and abs(error["bias"]) <= 0.1
