"""The request batch: run every queued sampling request in one set of Spark jobs.

Requests are validated with column expressions. All valid requests are then
drawn together: the requests, expanded to one row per day of their ID
windows (counted, then broadcast), are joined to the events on source and
day, each row is tested with its own request's fraction and seed, and the
drawn ``(request, id)`` pairs are stored. Records follow by an equi-join on
the ID and a filter on each request's record window, so the whole batch
costs a few scans of the feed however many requests it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import strict_day
from cohortkit.functions.hashing import is_drawn_at
from cohortkit.operators.joins import BROADCAST_MAX_IDS, broadcast_if_small, join_by_key
from cohortkit.sources.partitioned import path_exists
from cohortkit.sources.sinks import replace_partitions

# Up to this many requests are broadcast; more are joined by a shuffle.
MAX_REQUESTS = 100_000
MAX_FEEDS = 100_000
MAX_REQUEST_DAYS = 1_000_000
REQUEST_PARTITIONS = ("request_id", "src", "dt")


def validate_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per request ID with parsed days and ``reason`` (NULL when valid).

    A request is valid when its source equals a registered feed exactly,
    all four days are strict ``yyyy-MM-dd``, neither window is reversed, the
    fraction lies in [0, 1] and the seed is set. Verbatim resubmissions of a
    request count once.
    """
    reqs = requests.dropDuplicates(["request_id"])
    known = broadcast_if_small(registry.select(F.col("src").alias("known_src")).distinct(), MAX_FEEDS)
    reqs = reqs.join(known, reqs["src"] == known["known_src"], "left")
    days = {name: strict_day(F.col(name)) for name in ("id_from", "id_to", "record_from", "record_to")}
    fraction = F.col("fraction")
    checks = [
        (F.col("known_src").isNull(), "feed is not registered"),
        *[(days[name].isNull(), f"{name} is not a yyyy-MM-dd day") for name in days],
        (days["id_from"] > days["id_to"], "ID window is reversed"),
        (days["record_from"] > days["record_to"], "record window is reversed"),
        (fraction.isNull() | F.isnan(fraction) | (fraction < 0) | (fraction > 1),
         "fraction is missing or outside [0, 1]"),
        (F.col("seed").isNull(), "seed is missing"),
    ]
    reasons = F.concat_ws("; ", F.array(*[F.when(test, F.lit(text)) for test, text in checks]))
    return reqs.select(
        "request_id", "src", "fraction", "seed", "all_sources",
        *[days[name].alias(name) for name in days],
        F.when(reasons != "", reasons).alias("reason"),
    )


def run_request_batch(
    events: DataFrame,
    requests: DataFrame,
    registry: DataFrame,
    out_root: str,
    *,
    key: str = "did",
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
) -> DataFrame:
    """Validate, draw, extract and store every request; return the per-request report.

    Stores ``<out_root>/snapshots`` and ``<out_root>/records``, both
    partitioned by ``(request_id, src, dt)`` and replaced per request, so a
    rerun of the batch leaves the same stored data, and quarantines rejected
    requests with their reason in ``<out_root>/rejected``. The report has
    one row per request ID: status, cohort size, record count and reason.
    """
    spark = events.sparkSession
    root = out_root.rstrip("/")
    checked = validate_requests(requests, registry).checkpoint(eager=True)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/rejected")
    # One read of the valid requests gives their count and window bounds.
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    n_valid, *bounds = valid.agg(
        F.count(F.lit(1)), F.min("id_from"), F.max("id_to"), F.min("record_from"), F.max("record_to")
    ).first()
    snapshot_root, records_root = f"{root}/snapshots", f"{root}/records"
    if n_valid:
        ids_scope = valid.select("request_id")
        as_side = F.broadcast if n_valid <= MAX_REQUESTS else lambda side: side
        # One row per (request, source, day) of its ID window, so the feed is
        # matched by an equi-join on (src, dt) rather than a range test
        # against every request of the feed. Its size is the sum of the
        # window lengths; it is counted before it is broadcast.
        request_days = valid.select(
            "request_id", "src", "fraction", "seed",
            F.explode(F.sequence(F.col("id_from"), F.col("id_to"))).alias("dt"),
        )
        rows = events.where(F.col(key).isNotNull() & F.col("dt").between(F.lit(bounds[0]), F.lit(bounds[1])))
        drawn = (
            rows.select(key, "src", "dt")
            .join(broadcast_if_small(request_days, MAX_REQUEST_DAYS), ["src", "dt"], "inner")
            .where(is_drawn_at(F.col(key), F.col("fraction"), F.col("seed")))
            .select("request_id", key)
            .distinct()
            .checkpoint(eager=True)
        )
        stamps = as_side(valid.select("request_id", "src", F.col("id_to").alias("dt")))
        replace_partitions(
            drawn.join(stamps, "request_id").select(key, *REQUEST_PARTITIONS),
            snapshot_root, ids_scope, partition_by=REQUEST_PARTITIONS,
        )
        windows = as_side(valid.select(
            "request_id", F.col("src").alias("request_src"), "record_from", "record_to", "all_sources"
        ))
        side = drawn.join(windows, "request_id")
        record_rows = events.where(
            F.col(key).isNotNull() & F.col("dt").between(F.lit(bounds[2]), F.lit(bounds[3]))
        )
        matched = join_by_key(record_rows, side, key, "inner", broadcast_max_rows=broadcast_max_ids).where(
            F.col("dt").between(F.col("record_from"), F.col("record_to"))
            & (F.col("all_sources") | (F.col("src") == F.col("request_src")))
        )
        replace_partitions(
            matched.select(*events.columns, "request_id"), records_root, ids_scope,
            partition_by=REQUEST_PARTITIONS,
        )
    counts = None
    for name, path in (("cohort_size", snapshot_root), ("record_count", records_root)):
        if path_exists(spark, path):
            # Only this batch's own partitions are counted, however many requests are stored.
            stored = spark.read.schema("request_id bigint").parquet(path)
            stored = stored.join(broadcast_if_small(valid.select("request_id"), MAX_REQUESTS), "request_id", "left_semi")
            stored = stored.groupBy("request_id").agg(F.count(F.lit(1)).alias(name))
        else:
            stored = spark.createDataFrame([], f"request_id bigint, {name} bigint")
        counts = stored if counts is None else counts.join(stored, "request_id", "full")
    ok = F.col("reason").isNull()
    report = checked.select("request_id", "reason").join(counts, "request_id", "left")
    return report.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.coalesce("cohort_size", F.lit(0))).cast("bigint").alias("cohort_size"),
        F.when(ok, F.coalesce("record_count", F.lit(0))).cast("bigint").alias("record_count"),
        "reason",
    )
