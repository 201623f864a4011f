"""Sampler laws on the feed: order and layout do not matter, busy IDs are not favoured."""

from pyspark.sql import functions as F

from cohortkit.operators import fraction_for_target, population, sample_ids, sample_tiers, weekly_cohorts
from cohortkit.sources import FeedTables

WEEK = ("2022-12-11", "2022-12-17")


def ids(df, key="did"):
    return {r[key] for r in df.select(key).collect()}


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    base = ids(sample_ids(events, *WEEK, 0.2, source="bidgrid"))
    shuffled = events.repartition(13).orderBy(F.rand(5))
    assert ids(sample_ids(shuffled, *WEEK, 0.2, source="bidgrid")) == base


def test_a_busy_id_is_not_favoured(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    base = ids(sample_ids(events, *WEEK, 0.2, source="bidgrid"))
    one = events.where(F.col("src") == "bidgrid").where(F.col("did").isNotNull()).limit(1)
    copies = one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("copy")
    heavier = events.unionByName(copies)
    assert ids(sample_ids(heavier, *WEEK, 0.2, source="bidgrid")) == base


def test_cohort_is_a_duplicate_free_subset(spark, odd):
    events = FeedTables(spark, odd).feed_events()
    pop = ids(population(events, *WEEK, source="bidgrid"))
    for method in ("hash", "bernoulli"):
        cohort = sample_ids(events, *WEEK, 0.3, source="bidgrid", method=method)
        rows = [r.did for r in cohort.collect()]
        assert len(rows) == len(set(rows)) and set(rows) <= pop
        n, size = len(pop), len(rows)
        assert abs(size - 0.3 * n) <= 5 * (0.3 * 0.7 * n) ** 0.5
    assert sample_ids(events, *WEEK, 0.0, source="bidgrid").count() == 0
    assert ids(sample_ids(events, *WEEK, 1.0, source="bidgrid")) == pop


def test_tiers_nest(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    tiers = {r.did: r.tier for r in sample_tiers(events, *WEEK, (0.01, 0.05, 0.2), source="bidgrid").collect()}
    for f in (0.01, 0.05, 0.2):
        assert {d for d, t in tiers.items() if t <= f} == ids(sample_ids(events, *WEEK, f, source="bidgrid"))


def test_fraction_for_target_is_smallest(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    row = fraction_for_target(events, *WEEK, 100, source="bidgrid").first()
    at = sample_ids(events, *WEEK, row.fraction, source="bidgrid").count()
    below = sample_ids(events, *WEEK, round(row.fraction - 0.0001, 4), source="bidgrid").count()
    assert at == row.cohort_size >= 100 > below
    pop = population(events, *WEEK, source="bidgrid").count()
    big = fraction_for_target(events, *WEEK, pop + 1, source="bidgrid").first()
    assert (big.fraction, big.cohort_size) == (1.0, pop)


def test_stable_panel_law(spark, sf001):
    from cohortkit.functions import week_end

    events = FeedTables(spark, sf001).feed_events()
    panel = {(r.did, r.dt) for r in weekly_cohorts(events, "panelkit", "2022-12-04", "2023-01-14", 0.2,
                                                   redraw=False).collect()}
    drawn = {d for d, _ in panel}
    weekly = events.where((F.col("src") == "panelkit") & F.col("did").isNotNull()).select(
        "did", week_end(F.col("dt")).alias("dt")
    ).distinct()
    expected = {(r.did, r.dt) for r in weekly.collect() if r.did in drawn}
    assert panel == expected
