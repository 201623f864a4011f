"""Jobs that keep cohorts over time: a panel of constant size, and stored control devices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.dates import as_day, week_end
from cohortkit.functions.hashing import is_drawn
from cohortkit.operators.filters import scoped
from cohortkit.operators.matching import hash_places
from cohortkit.schema import snapshot_schema
from cohortkit.sources.sinks import replace_partition

WEEK = _dt.timedelta(days=7)


def panel_schema(events: DataFrame, key: str = "did") -> T.StructType:
    """A stored panel: a snapshot with the week in which each member's present stay began."""
    return T.StructType([*snapshot_schema(key, events.schema[key].dataType).fields, T.StructField("joined", T.DateType())])


def start_panel(
    events: DataFrame, root: str, source: str, saturday: str | _dt.date, fraction: float, *, seed: int = 42, key: str = "did"
) -> int:
    """Draw and store the first panel from the week that ends on ``saturday``; return its size."""
    end = as_day(saturday)
    seen = scoped(events, end - WEEK + _dt.timedelta(days=1), end, source=source).select(key)
    drawn = seen.where(is_drawn(key, fraction, seed, f"{source}:{end}")).distinct()
    return replace_partition(drawn.withColumn("joined", F.lit(end)), root, {"src": source, "dt": end})


def replenish_panel(
    events: DataFrame, root: str, source: str, saturday: str | _dt.date, size: int, *, seed: int = 42, key: str = "did"
) -> int:
    """Carry the stored panel of the week before over to the week that ends on ``saturday``; return its size.

    Members seen in neither of the two weeks leave. Devices of the new week
    take their places in the order of that week's draw, until the panel has
    ``size`` members or none is left. Only the stored panel of the week before
    is read, so a rerun stores the same panel again.
    """
    end = as_day(saturday)
    before = events.sparkSession.read.schema(panel_schema(events, key)).parquet(root)
    before = before.where((F.col("src") == F.lit(source)) & (F.col("dt") == F.lit(end - WEEK))).select(key, "joined")
    seen = scoped(events, end - 2 * WEEK + _dt.timedelta(days=1), end, source=source).where(F.col(key).isNotNull())
    seen = seen.groupBy(key).agg(F.max(week_end(F.col("dt"))).alias("last"))
    # Everyone of the two weeks, with the start of a member's stay.
    known = seen.join(before, key, "left").checkpoint(eager=True)
    stay = known.where(F.col("joined").isNotNull()).select(key, "joined")
    fresh = known.where(F.col("joined").isNull() & (F.col("last") == F.lit(end))).select(key)
    places = size - stay.count()
    joining = hash_places(fresh, [], key, seed, f"{source}:{end}").where(F.col("place") <= places)
    panel = stay.unionByName(joining.select(key, F.lit(end).alias("joined")))
    return replace_partition(panel, root, {"src": source, "dt": end})
