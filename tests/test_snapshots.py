"""Snapshot maintenance on small made-up tables."""

import datetime as dt

from cohortkit.operators import missing_snapshots, snapshot_catalog, snapshot_overlap
from cohortkit.schema import REGISTRY_SCHEMA, SNAPSHOT_SCHEMA

D = dt.date


def test_catalog_and_overlap(spark):
    # Made-up stored cohorts: a repeat, a NULL, a week with only NULL, a skipped week.
    rows = [
        ("a", "s", D(2022, 12, 3)), ("a", "s", D(2022, 12, 3)), ("b", "s", D(2022, 12, 3)),
        (None, "s", D(2022, 12, 10)),
        ("a", "s", D(2022, 12, 24)), ("c", "s", D(2022, 12, 24)), (None, "s", D(2022, 12, 24)),
    ]
    snaps = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    catalog = {r.dt: (r.row_count, r.id_count, r.null_count, r.repeated) for r in snapshot_catalog(snaps).collect()}
    assert catalog == {
        D(2022, 12, 3): (3, 2, 0, True),
        D(2022, 12, 10): (1, 0, 1, False),
        D(2022, 12, 24): (3, 2, 1, False),
    }
    overlap = {r.dt: (r.prev_dt, r.prev_ids, r.ids, r.common, r.jaccard) for r in snapshot_overlap(snaps).collect()}
    assert overlap == {
        D(2022, 12, 10): (D(2022, 12, 3), 2, 0, 0, 0.0),
        D(2022, 12, 24): (D(2022, 12, 10), 0, 2, 0, 0.0),
    }


def test_missing_weeks_follow_the_registry(spark):
    # Made-up registry: a feed onboarded mid-range and one retired mid-range.
    registry = spark.createDataFrame(
        [
            ("new", "sdk", False, D(2022, 12, 14), None, 0.1, "t", None),
            ("old", "sdk", False, D(2020, 1, 1), D(2022, 12, 17), 0.1, "t", None),
        ],
        REGISTRY_SCHEMA,
    )
    snaps = spark.createDataFrame([(None, "new", D(2022, 12, 17)), ("x", "old", D(2022, 12, 10))], SNAPSHOT_SCHEMA)
    got = sorted((r.src, r.dt) for r in missing_snapshots(snaps, registry, "2022-12-10", "2022-12-24").collect())
    assert got == [("new", D(2022, 12, 24)), ("old", D(2022, 12, 17))]
