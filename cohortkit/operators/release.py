"""Preparing records for outside users: keyed pseudonyms and combinations that enough devices share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.ids import canonical_id
from cohortkit.operators.joins import broadcast_if_small

LABELS = ("os", "country", "app_bundle")
HIDDEN = "*"
MAX_COMBINATIONS = 1_000_000


def pseudonym(device: Column, secret: str) -> Column:
    """A keyed SHA-256 of ``device``: the same for equal devices, and out of reach without ``secret``.

    The secret is part of the query's plan. Where plans are logged, have Spark
    hide it with ``spark.sql.redaction.string.regex``.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    inner = F.sha2(F.concat(F.lit(f"inner:{secret}:"), device), 256)
    return F.sha2(F.concat(F.lit(f"outer:{secret}:"), inner), 256)


def _same(names: list[str]) -> list[Column]:
    return [F.col(name).eqNullSafe(F.col(f"{name}__of")) for name in names]


def shown_labels(devices: DataFrame, least: int) -> DataFrame:
    """How many of ``LABELS`` each combination may show, for the combinations that may be released.

    ``devices`` has each device once for each combination. All labels are tried
    first, then one less each time. At each step, combinations that at least
    ``least`` of the devices left share are settled; only the rest goes on.
    Columns are the labels with the suffix ``__of``, and ``shown``.
    """
    left, settled = devices, None
    for shown in range(len(LABELS), 0, -1):
        names = list(LABELS[:shown])
        shared = left.select(*names, "device").distinct().groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
        shared = shared.select(*[F.col(name).alias(f"{name}__of") for name in names]).checkpoint(eager=True)
        shared = broadcast_if_small(shared, MAX_COMBINATIONS)
        found = left.join(shared, _same(names), "left_semi").select(*[F.col(name).alias(f"{name}__of") for name in LABELS]).distinct()
        found = found.withColumn("shown", F.lit(shown))
        settled = found if settled is None else settled.unionByName(found)
        left = left.join(shared, _same(names), "left_anti")
    return settled


def anonymised(records: DataFrame, secret: str, least: int = 10, key: str = "did") -> DataFrame:
    """``device`` (a pseudonym), ``src``, ``dt`` and the labels of the records that may be released, copies kept.

    Labels are trimmed, ``os`` lower-cased and ``country`` upper-cased; null is a
    value like any other. Every combination in the result belongs to at least
    ``least`` devices: labels that would single out fewer become ``*``, from the
    last one on, and records that stay rare even so are withheld. Records
    without a key are left out.
    """
    device = canonical_id(F.col(key)).alias("device")
    labels = [F.lower(F.trim("os")).alias("os"), F.upper(F.trim("country")).alias("country"), F.trim("app_bundle").alias("app_bundle")]
    rows = records.where(F.col(key).isNotNull()).select(device, "src", "dt", *labels)
    shown = shown_labels(rows.select("device", *LABELS).distinct().checkpoint(eager=True), least).checkpoint(eager=True)
    settled = rows.join(broadcast_if_small(shown, MAX_COMBINATIONS), _same(list(LABELS)))
    visible = [F.when(F.col("shown") > place, F.col(name)).otherwise(F.lit(HIDDEN)).alias(name) for place, name in enumerate(LABELS)]
    return settled.select(pseudonym(F.col("device"), secret).alias("device"), "src", "dt", *visible)
