"""The hash draw: known points, thresholds, NULL keys and its laws."""

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import draw_point, draw_threshold, hash_text, is_drawn
from cohortkit.functions.hashing import check_fraction

# MD5-based points of "seed:key" texts, computed independently.
VECTORS = [
    ("42", None, "0", 2836948935),
    ("42", None, "8", 100639948),
    ("42", None, "a", 4176343661),
    ("42", None, "b", 2243211824),
    ("42", None, "f", 2541736535),
    ("124", None, "8", 3763925983),
    ("42", "click:2024-01-13", "8", 4275019888),
]


def test_known_points(spark):
    rows = spark.createDataFrame([(s, salt, k) for s, salt, k, _ in VECTORS], "seed string, salt string, k string")
    got = rows.select(
        F.when(F.col("salt").isNull(), draw_point(F.col("k"), F.col("seed")))
        .otherwise(draw_point(F.col("k"), F.col("seed"), F.col("salt")))
        .alias("h")
    ).collect()
    assert [r.h for r in got] == [h for *_, h in VECTORS]


def test_thresholds():
    assert draw_threshold(0.05) == 214748364
    assert draw_threshold(0.2) == 858993459
    assert draw_threshold(0.5) == 2147483648
    assert draw_threshold(0.0) == 0
    assert draw_threshold(1.0) == 2**32


@pytest.mark.parametrize("bad", [-0.1, 1.5, float("nan"), None, True])
def test_bad_fraction_is_refused(bad):
    with pytest.raises(ValueError):
        check_fraction(bad)


def test_null_key_is_never_drawn(spark):
    df = spark.createDataFrame([(None,), ("x",)], "k string")
    rows = df.select(hash_text(F.col("k"), 42).alias("t"), is_drawn(F.col("k"), 1.0, 42).alias("d")).collect()
    assert rows[0].t is None and rows[0].d is False
    assert rows[1].t == "42:x" and rows[1].d is True


def test_fraction_zero_draws_nothing_and_smaller_fraction_is_subset(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    sizes = {}
    sets = {}
    for f in (0.0, 0.05, 0.2, 0.5, 1.0):
        ids = {r.k for r in df.where(is_drawn(F.col("k"), f, 7)).collect()}
        sizes[f], sets[f] = len(ids), ids
    assert sizes[0.0] == 0 and sizes[1.0] == 5000
    assert sets[0.05] <= sets[0.2] <= sets[0.5]
    # Within five standard deviations of the expected size.
    for f in (0.05, 0.2, 0.5):
        assert abs(sizes[f] - f * 5000) <= 5 * (f * (1 - f) * 5000) ** 0.5


def test_seed_and_salt_change_the_draw(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k for r in df.where(is_drawn(F.col("k"), 0.2, 42)).collect()}
    b = {r.k for r in df.where(is_drawn(F.col("k"), 0.2, 43)).collect()}
    c = {r.k for r in df.where(is_drawn(F.col("k"), 0.2, 42, "week-2")).collect()}
    assert a != b and a != c
    assert len(a & c) < 0.5 * len(a)


def python_draw(key, fraction, seed, salt=None):
    """The draw rule computed directly with hashlib, as an independent statement."""
    import hashlib
    import math

    if key is None:
        return False
    text = f"{seed}:{salt}:{key}" if salt is not None else f"{seed}:{key}"
    point = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
    return point < math.floor(fraction * 2**32)


def test_draw_matches_hashlib_on_generated_keys(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up keys: any text, including spaces, quotes and non-ASCII letters.
    keys = st.one_of(st.none(), st.text(max_size=40))

    @settings(max_examples=20, deadline=None)
    @given(
        st.lists(keys, min_size=1, max_size=60),
        st.floats(min_value=0.0, max_value=1.0),
        st.integers(min_value=0, max_value=10**6),
        st.one_of(st.none(), st.text(alphabet="abc:-0123456789", max_size=12)),
    )
    def check(batch, fraction, seed, salt):
        frame = spark.createDataFrame([(i, k) for i, k in enumerate(batch)], "i int, k string")
        got = {r.i: r.d for r in frame.select("i", is_drawn(F.col("k"), fraction, seed, salt).alias("d")).collect()}
        assert got == {i: python_draw(k, fraction, seed, salt) for i, k in enumerate(batch)}

    check()


def test_keys_without_a_stable_text_form_are_refused(spark):
    from cohortkit.operators import sample_ids

    # Made-up events keyed by a floating-point value.
    events = spark.createDataFrame([(1.5, "s", None)], "k double, src string, dt date")
    with pytest.raises(TypeError):
        sample_ids(events, "2022-12-11", "2022-12-17", 0.5, source="s", key="k")
    numeric = spark.createDataFrame([(8, "s", None)], "k bigint, src string, dt date")
    assert sample_ids(numeric, "2022-12-11", "2022-12-17", 0.5, source="s", key="k").count() == 0
