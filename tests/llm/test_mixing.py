"""Unequal inclusion chances within a source: levels against bisection, copies against their expected number."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import mixing


def expected_level(classes, target, most):
    """The level at which copies times words reach the target, by bisection."""
    low, high = 0.0, most / min(w for w, _ in classes)
    for _ in range(200):
        middle = (low + high) / 2
        reached = sum(words * min(most, middle * w) for w, words in classes)
        low, high = (middle, high) if reached < target else (low, middle)
    return high


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0, 1.7, 2.6, 2.99])
def test_levels_reach_the_target(spark, share):
    classes = [(0.5, 100), (1.0, 40), (2.0, 0), (4.0, 300), (64.0, 7)]
    size = sum(words for _, words in classes)
    rows = [("a", w, words, share * size, size) for w, words in classes] + [(None, 1.0, 0, 0.0, 0)]
    table = spark.createDataFrame(rows, "source string, weight double, words long, target double, source_size long")
    found = {row.source: row for row in mixing.source_levels(table, 3).collect()}
    level = expected_level(classes, share * size, 3)
    assert found["a"].level == pytest.approx(level, abs=1e-9)
    certain = sum(words * math.floor(min(3, level * w) + 1e-9) for w, words in classes)
    assert found["a"].missing == pytest.approx(share * size - certain, abs=1e-6)
    assert found[None].level == 0 and found[None].missing == 0


def test_copies_follow_the_weights(spark):
    """The same 40 documents in 400 sources: average copies come near their expected number."""
    sizes = [5 + 7 * (i % 10) for i in range(40)]
    worth = [0.25 if i % 4 == 0 else 1.0 if i % 4 < 3 else 2.0 for i in range(40)]
    one = [(i, "w " * size, weight) for i, (size, weight) in enumerate(zip(sizes, worth))]
    docs = spark.createDataFrame(one, "place long, text string, worth double").crossJoin(spark.range(400).withColumnRenamed("id", "s"))
    docs = docs.select("place", "text", "worth", F.col("s").cast("string").alias("source"), (F.col("s") * 40 + F.col("place")).alias("doc_id"))
    rows = mixing.mix_sources(docs, weights=(1.0,), weight="worth").select("place", "source", "mix.*").collect()
    words, copies = defaultdict(int), defaultdict(list)
    for row in rows:
        words[row.source] += row.taken
        copies[row.place].append(row.copies)
    assert all(abs(taken - sum(sizes)) <= max(sizes) for taken in words.values())
    classes = [(w, sum(s for s, v in zip(sizes, worth) if v == w)) for w in set(worth)]
    level = expected_level(classes, sum(sizes), 3)
    for place, taken in copies.items():
        assert sum(taken) / len(taken) == pytest.approx(min(3, level * worth[place]), abs=0.12)


def test_odd_weights_have_a_defined_meaning(spark):
    rows = [(1, None), (2, 0.0), (3, -5.0), (4, 1e30), (5, float("nan"))]
    found = spark.createDataFrame(rows, "id int, w double").select("id", mixing.document_weight(F.col("w")).alias("w"))
    assert {row.id: row.w for row in found.collect()} == {1: 1.0, 2: 2.0**-10, 3: 2.0**-10, 4: 2.0**10, 5: 2.0**10}
