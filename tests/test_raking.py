"""Raking weights reproduce the population margins they can reach."""

from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from cohortkit.operators import calibrated_weights
from cohortkit.operators.raking import rake_cells
from cohortkit.sources import FeedTables


def test_rake_cells_matches_both_margins():
    # A made-up cohort of four cells and population margins for them.
    cells = pd.DataFrame(
        {
            "src": ["f"] * 4, "dt": [None] * 4,
            "platform": ["ios", "ios", "android", "android"],
            "country": ["us", "de", "us", "de"],
            "n": [10, 5, 3, 12],
            "pop_platform": [400, 400, 600, 600],
            "pop_country": [700, 300, 700, 300],
            "pop_total": [1000] * 4,
        }
    )
    out = rake_cells(cells)
    weighted = out.assign(w=out["weight"] * cells["n"])
    assert weighted.groupby("platform")["w"].sum().round(6).to_dict() == {"android": 600.0, "ios": 400.0}
    assert weighted.groupby("country")["w"].sum().round(6).to_dict() == {"de": 300.0, "us": 700.0}
    assert bool(out["converged"].all()) and out["margin_error"].max() < 1e-6


def test_rake_cells_says_when_the_margins_cannot_be_met():
    # Made-up: all of the cohort's ios devices are in a country that is smaller than ios.
    cells = pd.DataFrame(
        {
            "src": ["f"] * 3, "dt": [None] * 3,
            "platform": ["ios", "android", "android"],
            "country": ["de", "de", "us"],
            "n": [5, 5, 5],
            "pop_platform": [800, 200, 200],
            "pop_country": [300, 300, 700],
            "pop_total": [1000] * 3,
        }
    )
    out = rake_cells(cells)
    assert not out["converged"].any()
    assert out["margin_error"].min() > 0.1


def modal(values):
    counts = defaultdict(int)
    for v in values:
        counts[v] += 1
    return min(counts, key=lambda v: (-counts[v], v))


def label(v):
    return "unknown" if v is None else v.strip(" ").lower()


def test_calibrated_weights_match_population_margins(spark, sf001):
    events = FeedTables(spark, sf001).feed_events()
    weights = calibrated_weights(events, "2022-12-11", "2022-12-17", 0.2, source="bidgrid").collect()
    assert weights and all(r.weight > 0 for r in weights)
    rows = (
        events.where((F.col("src") == "bidgrid") & F.col("dt").between("2022-12-11", "2022-12-17"))
        .where(F.col("did").isNotNull()).select("did", "os", "country").collect()
    )
    per_device = defaultdict(list)
    for r in rows:
        per_device[r.did].append((label(r.os), label(r.country)))
    population = {d: (modal([p for p, _ in v]), modal([c for _, c in v])) for d, v in per_device.items()}
    assert {(r.did, r.platform, r.country) for r in weights} <= {(d, p, c) for d, (p, c) in population.items()}
    for index, attribute in ((0, "platform"), (1, "country")):
        target = defaultdict(int)
        for values in population.values():
            target[values[index]] += 1
        got = defaultdict(float)
        for r in weights:
            got[getattr(r, attribute)] += r.weight
        # Mass of categories without cohort devices is spread over the reached ones.
        scale = len(population) / sum(target[c] for c in got)
        for category, total in got.items():
            assert abs(total - scale * target[category]) <= 1e-3 * len(population)
    assert abs(sum(r.weight for r in weights) - len(population)) <= 1e-6 * len(population)
