"""Sketch estimates stay within their stated error bounds."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from cohortkit.operators import approx_distinct_devices, approx_quantiles, feed_daily_volume
from cohortkit.sources import FeedTables


def test_distinct_devices_error(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    est = {(r.src, r.dt): r.devices for r in approx_distinct_devices(events).collect()}
    exact = {(r.src, r.dt): r.devices for r in feed_daily_volume(events).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.9 * len(errors)
    assert all(est[k] == 0 for k in exact if exact[k] == 0)


def test_quantiles_are_values_with_close_ranks(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    values = defaultdict(list)
    for r in events.where(F.col("bid_price").isNotNull()).select("src", "bid_price").collect():
        values[r.src].append(float(r.bid_price))
    for row in approx_quantiles(events).collect():
        group = sorted(values[row.src])
        assert row.n == len(group)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in group
            share = bisect.bisect_right(group, v) / len(group)
            assert abs(share - q) <= 0.01 + 1 / len(group)
