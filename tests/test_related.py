"""Related subsets, balanced cohorts and event logs of another shape, on small rows made up for the tests."""

import datetime as dt

import pytest

from cohortkit.operators.sampling import balanced_cohort, volume_weighted_cohort
from cohortkit.plans import cli
from cohortkit.plans.related import Link, store_related_subset

LINKS = [Link("orders", "owner", "people", "id"), Link("items", "order", "orders", "id")]


def tables(spark):
    return {
        "people": spark.range(40),
        "orders": spark.createDataFrame([(i, i % 20 if i else None) for i in range(60)] + [(99, 77)], "id long, owner long"),
        "items": spark.createDataFrame([(i % 60, i) for i in range(200)] * 2 + [(None, 1), (99, 2), (500, 3)], "`order` long, n long"),
    }


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_people_are_kept_whole_or_not_at_all(spark, scratch, most):
    source = tables(spark)
    kept = store_related_subset(source, LINKS, scratch, "id", 0.5, broadcast_max_ids=most)
    people = {r.id for r in kept["people"].collect()}
    assert any(p >= 20 for p in people) and len(people) < 40
    orders = {r.id for r in source["orders"].collect() if r.owner in people}
    assert {r.id for r in kept["orders"].collect()} == orders
    items = sorted(tuple(r) for r in source["items"].collect() if r.order in orders)
    assert sorted(tuple(r) for r in kept["items"].collect()) == items


def test_a_table_without_a_link_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="items"):
        store_related_subset(tables(spark), LINKS[:1], scratch, "id", 0.5)


def test_balanced_cohort_limits_groups_before_the_shuffle(spark):
    day = dt.date(2023, 1, 7)
    rows = [(f"d{i}", "a", day, "us" if i % 10 else " br") for i in range(400)] + [("d1", "a", day, None), (None, "a", day, "us")]
    cohort = balanced_cohort(spark.createDataFrame(rows, "did string, src string, dt date, country string"), day, day, 30, source="a")
    weights = {}
    for row in cohort.collect():
        weights.setdefault(row.country, []).append(row.weight)
    assert {c: (len(w), round(sum(w))) for c, w in weights.items()} == {"US": (30, 360), "BR": (30, 40)}
    plan = cohort._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_command_line_samples_any_column_of_any_log(spark, scratch):
    log = [(i % 30, "click" if i % 2 else "view", dt.datetime(2023, 1, 1 + i % 14, 23, 59, 59), "x") for i in range(600)]
    columns = "user_id long, kind string, at timestamp_ntz, at_day string"
    spark.createDataFrame(log, columns).write.parquet(f"{scratch}/log")
    shape = ["--events", f"{scratch}/log", "--source", "click", "--ids-root", f"{scratch}/ids", "--key", "user_id",
             "--source-column", "kind", "--day-column", "at", "--columns", columns]
    cli.main(["weekly-ids", *shape, "--start", "2023-01-01", "--end", "2023-01-07", "--fraction", "0.5"], spark)
    daily = cli.main(["daily-records", *shape, "--records-root", f"{scratch}/records", "--snapshot-date", "2023-01-07",
                      "--day", "2023-01-10"], spark)
    ids = {r.user_id for r in spark.read.parquet(f"{scratch}/ids").select("user_id").collect()}
    assert 0 < len(ids) < 15
    wanted = sorted(r for r in log if r[0] in ids and r[1] == "click" and r[2].day == 10)
    stored = spark.read.schema(columns).parquet(f"{scratch}/records")
    assert sorted(tuple(r) for r in stored.select("user_id", "kind", "at", "at_day").collect()) == wanted
    assert daily["rows"] == len(wanted)


@pytest.mark.parametrize("fraction, drawn", [(0.0, 0), (1.0, 40), (0.25, None)])
def test_busy_keys_are_likelier_and_weights_undo_it(spark, fraction, drawn):
    day = dt.date(2023, 1, 7)
    rows = [(f"d{i}", "a", day) for i in range(40) for _ in range(1 + 200 * (i < 3) + i % 4)]
    events = spark.createDataFrame(rows, "did string, src string, dt date")
    cohort = volume_weighted_cohort(events, day, day, fraction, source="a").collect()
    if drawn is not None:
        assert len(cohort) == drawn
        return
    assert {"d0", "d1", "d2"} <= {r.did for r in cohort if r.chance == 1.0}
    volumes = [rows.count((f"d{i}", "a", day)) for i in range(40)]
    t = next(r.records / r.chance for r in cohort if r.chance < 1)
    assert sum(min(1, v / t) for v in volumes) == pytest.approx(10)
