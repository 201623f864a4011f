"""Sketch-based profiles: cheap enough to run over the whole feed.

Both aggregates keep fixed-size sketches per group (HyperLogLog++ and a
Greenwald-Khanna summary) that merge map-side, so their cost is one scan
and a shuffle of sketches, not of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_devices(events: DataFrame, key: str = "did", rsd: float = 0.01) -> DataFrame:
    """Per (src, dt): estimated distinct non-NULL IDs (relative std. error ``rsd``)."""
    return events.groupBy("src", "dt").agg(F.approx_count_distinct(key, rsd).alias("devices"))


def approx_quantiles(
    events: DataFrame,
    column: str = "bid_price",
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
    group: str = "src",
) -> DataFrame:
    """Per group with a value: exact count ``n`` and approximate quantiles.

    Each reported quantile is a value of the group whose rank is within
    ``n / accuracy`` of the target rank.
    """
    values = events.where(F.col(column).isNotNull())
    sketch = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    agg = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), sketch.alias("q"))
    return agg.select(
        group, "n", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(names)]
    )
