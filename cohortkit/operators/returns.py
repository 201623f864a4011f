"""The chance that a device comes back the week after, from the rates of similar devices in an earlier sample.

Devices are alike when they were seen on equally many days of their week, last
seen equally many days before its end, and had about as many records. There
are some hundreds of such groups whatever the number of devices, so learning
is one aggregation and scoring a broadcast join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import as_day
from cohortkit.functions.hashing import is_drawn
from cohortkit.operators.filters import scoped

# A group's own rate counts as much as that of the wider group once it has this many devices.
PRIOR_DEVICES = 20


def week_activity(
    events: DataFrame, source: str, saturday: str | _dt.date, *, fraction: float = 1.0, seed: int = 42, key: str = "did"
) -> DataFrame:
    """Per device of a feed-week: ``days`` seen, ``quiet`` days since it was last seen, and ``band``, log2 of its records."""
    end = as_day(saturday)
    rows = scoped(events, end - _dt.timedelta(days=6), end, source=source).where(is_drawn(key, fraction, seed))
    # One row per device and day first, so that a busy device is no large group.
    daily = rows.groupBy(key, "dt").agg(F.count(F.lit(1)).alias("n"))
    return daily.groupBy(key).agg(
        F.count(F.lit(1)).alias("days"), F.datediff(F.lit(end), F.max("dt")).alias("quiet"), (F.length(F.bin(F.sum("n"))) - 1).alias("band")
    )


def return_rates(sample: DataFrame, week_after: DataFrame, key: str = "did") -> DataFrame:
    """``rate`` of return per (``days``, ``quiet``, ``band``); null ``quiet`` and ``band`` stand for all of ``days``, null ``days`` for all.

    Small groups lean on the wider one. Without any sampled device the rate is a half.
    """
    back = sample.join(week_after.select(key, F.lit(1).alias("back")), key, "left")
    levels = back.groupingSets([["days", "quiet", "band"], ["days"], []], "days", "quiet", "band")
    counts = levels.agg(F.count(F.lit(1)).alias("n"), F.count("back").alias("back"), F.grouping_id().alias("level")).checkpoint(eager=True)
    lean = lambda wider: (F.col("back") + PRIOR_DEVICES * F.col(wider)) / (F.col("n") + PRIOR_DEVICES)
    total = counts.where("level = 7").agg(F.sum("back"), F.sum("n")).first()
    overall = (total[0] / total[1]) if total[1] else 0.5
    by_days = counts.where("level = 3").withColumn("all", F.lit(overall)).select("days", lean("all").alias("by_days"))
    groups = counts.where("level = 0").join(F.broadcast(by_days), "days").select("days", "quiet", "band", lean("by_days").alias("rate"))
    wider = by_days.select("days", F.lit(None).cast("int").alias("quiet"), F.lit(None).cast("int").alias("band"), F.col("by_days").alias("rate"))
    everyone = counts.sparkSession.range(1).select(*[F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in ("days", "quiet", "band")], F.lit(float(overall)).alias("rate"))
    return groups.unionByName(wider).unionByName(everyone).checkpoint(eager=True)


def return_scores(activity: DataFrame, rates: DataFrame, key: str = "did") -> DataFrame:
    """``key`` and ``probability``: the rate of the device's group, or of the next wider one that the sample held."""
    own = rates.where("band IS NOT NULL")
    wider = rates.where("band IS NULL AND days IS NOT NULL").select("days", F.col("rate").alias("by_days"))
    overall = rates.where("days IS NULL").first()["rate"]
    scored = activity.join(F.broadcast(own), ["days", "quiet", "band"], "left").join(F.broadcast(wider), "days", "left")
    return scored.select(key, F.coalesce("rate", "by_days", F.lit(overall)).alias("probability"))


def ranking_error(scores: DataFrame, week_after: DataFrame, key: str = "did") -> dict[str, float | None]:
    """``ordered``: share of (returned, lost) pairs in which the returned one scores higher, ties by half; ``bias``: mean score less share returned.

    Both come from counts per distinct score, of which there are some hundreds.
    Null where nothing can be compared.
    """
    seen = scores.join(week_after.select(key, F.lit(1).alias("back")), key, "left")
    steps = seen.groupBy("probability").agg(F.count("back").alias("back"), (F.count(F.lit(1)) - F.count("back")).alias("lost"))
    below = F.sum("lost").over(Window.orderBy("probability")) - F.col("lost") / 2
    sums = steps.withColumn("won", F.col("back") * below).agg(
        F.sum("won").alias("won"), F.sum("back").alias("back"), F.sum("lost").alias("lost"),
        F.sum(F.col("probability") * (F.col("back") + F.col("lost"))).alias("mass"),
    )
    back, lost = F.col("back"), F.col("lost")
    return sums.select(
        F.try_divide("won", back.cast("double") * lost).alias("ordered"), F.try_divide(F.col("mass") - back, back + lost).alias("bias")
    ).first().asDict()
