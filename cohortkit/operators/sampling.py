"""Drawing cohorts: a fraction of the distinct IDs a source saw in a window.

The population is the set of distinct non-NULL keys, so an ID seen a
thousand times is no likelier to be drawn than one seen once. The default
``hash`` method applies the draw to every row before the de-duplication:
the test is per key, so it commutes with ``distinct`` and only drawn keys
are shuffled. ``bernoulli`` is Spark's seeded ``sample`` over the distinct
keys, which is random per run layout and so not reproducible across
partitionings.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import as_day, check_window, day_text, week_end
from cohortkit.functions.hashing import (
    HASH_SPACE,
    below_threshold,
    check_fraction,
    check_key_type,
    draw_hex,
    draw_point,
    draw_threshold,
    is_drawn,
)
from cohortkit.operators.filters import scoped

METHODS = ("hash", "bernoulli")


def population(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    *,
    source: str | None = None,
    key: str = "did",
    keep_source: bool = False,
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """Distinct non-NULL keys in the window; with the source column when one is named or kept."""
    rows = scoped(events, start, end, source, day_col, source_col).where(F.col(key).isNotNull())
    columns = [key] + ([source_col] if source is not None or keep_source else [])
    return rows.select(*columns).distinct()


def sample_ids(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    fraction: float,
    *,
    source: str | None = None,
    seed: int = 42,
    salt: str | None = None,
    method: str = "hash",
    key: str = "did",
    keep_source: bool = False,
    snapshot_date: str | _dt.date | None = None,
    num_partitions: int | None = None,
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """The cohort: drawn keys of the window, stamped with a snapshot date.

    Returns ``(key, src, dt)`` when a source is named (or kept), else
    ``(key, dt)``. ``dt`` is the window's last day unless ``snapshot_date``
    stamps another (such as the run date); the draw itself is unchanged.
    """
    fraction = check_fraction(fraction)
    first, last = check_window(start, end)
    stamp = as_day(snapshot_date) if snapshot_date is not None else last
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, got {method!r}")
    rows = scoped(events, first, last, source, day_col, source_col).where(F.col(key).isNotNull())
    # With one named source the source column is constant: de-duplicate the key alone.
    group = [key] + ([source_col] if keep_source and source is None else [])
    if method == "hash":
        check_key_type(events.schema, key)
        ids = rows.where(is_drawn(F.col(key), fraction, seed, salt)).select(*group).distinct()
    else:
        ids = rows.select(*group).distinct().sample(False, fraction, seed)
    columns = [key] + ([source_col] if source is not None or keep_source else [])
    if source is not None:
        ids = ids.withColumn(source_col, F.lit(source))
    cohort = ids.withColumn(day_col, F.lit(stamp)).select(*columns, day_col)
    if num_partitions:
        cohort = cohort.repartition(num_partitions)
    return cohort


def weekly_cohorts(
    events: DataFrame,
    source: str,
    first_day: str | _dt.date,
    last_day: str | _dt.date,
    fraction: float,
    *,
    seed: int = 42,
    redraw: bool = True,
    key: str = "did",
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """One cohort per Sunday-to-Saturday week of the range, in a single pass.

    ``redraw=True`` salts each week's draw with ``"<source>:<saturday>"`` so
    consecutive cohorts are nearly independent; ``redraw=False`` is a stable
    panel, where a drawn ID stays drawn in every week it is seen. Rows are
    ``(key, src, dt)`` with ``dt`` the week's Saturday.
    """
    fraction = check_fraction(fraction)
    rows = scoped(events, first_day, last_day, source, day_col, source_col).where(F.col(key).isNotNull())
    rows = rows.select(key, week_end(F.col(day_col)).alias(day_col))
    salt = F.concat(F.lit(f"{source}:"), day_text(F.col(day_col))) if redraw else None
    drawn = rows.where(is_drawn(F.col(key), fraction, seed, salt)).distinct()
    return drawn.select(key, F.lit(source).alias(source_col), day_col)


def sample_tiers(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    fractions: Sequence[float],
    *,
    source: str | None = None,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """Nested cohorts in one pass: each drawn key with the smallest fraction drawing it.

    Rows are ``(key, tier)`` for keys drawn at the largest fraction; the
    cohort at fraction f is exactly the rows with ``tier <= f``.
    """
    levels = sorted({check_fraction(f) for f in fractions})
    if not levels:
        raise ValueError("at least one fraction is needed")
    rows = scoped(events, start, end, source, day_col, source_col).where(F.col(key).isNotNull())
    ids = rows.where(is_drawn(F.col(key), levels[-1], seed, salt)).select(key).distinct()
    point = draw_hex(F.col(key), seed, salt)
    tier: Column | None = None
    for level in levels:
        test = below_threshold(point, draw_threshold(level), F.col(key).isNotNull())
        tier = F.when(test, F.lit(level)) if tier is None else tier.when(test, F.lit(level))
    return ids.select(key, tier.alias("tier"))


def fraction_for_target(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    target: int,
    *,
    source: str | None = None,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    resolution: int = 10_000,
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """The smallest fraction k/resolution whose cohort holds at least ``target`` IDs.

    Each population ID is mapped to the smallest k that draws it, so the
    cohort size at every candidate comes from one aggregation into at most
    ``resolution + 1`` counts. Returns one row ``(fraction, cohort_size)``;
    a population smaller than the target gives fraction 1.0 and its size.
    """
    ids = population(events, start, end, source=source, key=key, source_col=source_col, day_col=day_col)
    h = draw_point(F.col(key), seed, salt)
    res = float(resolution)

    def threshold(k: Column) -> Column:
        return F.floor(k.cast("double") / F.lit(res) * F.lit(float(HASH_SPACE)))

    base = F.floor(h * F.lit(resolution) / F.lit(HASH_SPACE))
    k_min = (
        F.when(threshold(base) > h, base)
        .when(threshold(base + 1) > h, base + 1)
        .otherwise(base + 2)
    )
    points = ids.select(F.least(k_min, F.lit(resolution)).alias("k"))
    counts = points.groupBy("k").count()
    # At most resolution + 1 rows: a single-partition running sum is bounded.
    running = counts.withColumn(
        "cohort_size",
        F.sum("count").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    if target <= 0:
        hits = points.sparkSession.range(1).select(F.lit(0).alias("k"), F.lit(0).alias("cohort_size"))
    else:
        hits = running.where(F.col("cohort_size") >= F.lit(target)).select("k", "cohort_size")
    fallback = ids.agg(F.lit(resolution).alias("k"), F.count(F.lit(1)).alias("cohort_size"))
    best = (
        hits.withColumn("rank", F.lit(0))
        .unionByName(fallback.withColumn("rank", F.lit(1)))
        .orderBy("rank", "k")
        .limit(1)
    )
    return best.select(
        (F.col("k").cast("double") / F.lit(res)).alias("fraction"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
    )


def balanced_cohort(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    per_group: int,
    *,
    source: str,
    group_col: str = "country",
    seed: int = 42,
    key: str = "did",
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """Equally many keys from every group, with the weights that undo it.

    A key belongs to the group (trimmed, upper-cased) that most of its rows
    name, of equals the first in binary order. The ``per_group`` keys with the
    least hash points are drawn from each group, or all if it has fewer;
    ``weight`` is how many keys of the group each stands for. Rows without a
    key or group do not count.

    The rank filter sits directly on its window, so every map task passes on
    no more than ``per_group`` keys of a group, however large the group is.
    """
    first, last = check_window(start, end)
    rows = scoped(events, first, last, source, day_col, source_col).where(F.col(key).isNotNull())
    rows = rows.select(key, F.upper(F.trim(F.col(group_col))).alias(group_col)).where(F.col(group_col).isNotNull())
    named = rows.groupBy(key, group_col).agg((-F.count(F.lit(1))).alias("less"))
    home = named.groupBy(key).agg(F.min(F.struct("less", group_col)).alias("home"))
    home = home.select(key, F.col(f"home.{group_col}").alias(group_col))
    sizes = home.groupBy(group_col).agg(F.count(F.lit(1)).alias("size"))
    ranks = Window.partitionBy(group_col).orderBy("point", key)
    ranked = home.withColumn("point", draw_hex(F.col(key), seed)).withColumn("rank", F.row_number().over(ranks))
    drawn = ranked.where(F.col("rank") <= F.lit(per_group)).join(sizes, group_col)
    return drawn.select(
        key, F.lit(source).alias(source_col), F.lit(last).alias(day_col), group_col,
        (F.col("size") / F.least("size", F.lit(per_group))).alias("weight"),
    )


def volume_weighted_cohort(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    fraction: float,
    *,
    source: str,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    source_col: str = "src",
    day_col: str = "dt",
) -> DataFrame:
    """A cohort in which busy keys are likelier, with the weights that undo it.

    A key with r rows is drawn with the chance min(1, r / t), t being the
    volume at which the chances add up to ``fraction`` of the keys; ``weight`` is
    1 / chance. Summed with these weights, a cohort's rows come much closer to
    the population's than those of an even draw, since no key's share is large.

    t follows from how many keys have each number of rows. These numbers add up
    to the rows, so at most about the square root of twice as many are distinct: the
    running sum over them is short.
    """
    fraction, (first, last) = check_fraction(fraction), check_window(start, end)
    rows = scoped(events, first, last, source, day_col, source_col).where(F.col(key).isNotNull())
    volumes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    sizes = volumes.groupBy("records").agg(F.count(F.lit(1)).alias("keys"))
    busier = Window.orderBy(F.desc("records")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = F.coalesce(F.sum("keys").over(busier), F.lit(0))
    rest = F.sum(F.col("keys") * F.col("records")).over(everywhere) - F.coalesce(F.sum(F.col("keys") * F.col("records")).over(busier), F.lit(0))
    room = F.lit(fraction) * F.sum("keys").over(everywhere) - above
    # If the keys from this volume down share the room left by the busier ones, which are all drawn, t must exceed the volume.
    steps = sizes.select("records", F.when(room > 0, rest / room).alias("t")).where(F.col("t") >= F.col("records"))
    threshold = steps.agg(F.max_by("t", "records").alias("t"))
    # There is no t for a fraction of 0.
    chance = F.when(F.col("t").isNull(), 0.0).otherwise(F.least(F.lit(1.0), F.col("records") / F.col("t")))
    drawn = volumes.join(F.broadcast(threshold)).withColumn("chance", chance)
    drawn = drawn.where(draw_point(F.col(key), seed, salt) < F.col("chance") * F.lit(float(HASH_SPACE)))
    return drawn.select(
        key, F.lit(source).alias(source_col), F.lit(last).alias(day_col), "records", "chance", (1 / F.col("chance")).alias("weight")
    )
