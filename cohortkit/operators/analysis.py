"""Cohort analysis: retention, reach, activity, realized fractions and estimates.

Cohort membership is always an equi-join on the ID (size-checked, see
``operators.joins``) or, for hash-drawn cohorts, a row-local predicate; no
operator pairs rows within a group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import check_window, day_text, week_end
from cohortkit.functions.hashing import check_fraction, is_drawn
from cohortkit.functions.ids import ZEROED_ID, canonical_id, normalized_label
from cohortkit.operators.extraction import cohort_records
from cohortkit.operators.filters import in_window, scoped
from cohortkit.operators.joins import BROADCAST_MAX_IDS, broadcast_if_small, follow_ids
from cohortkit.operators.raking import RAKE_SCHEMA, rake_cells


def _calendar(spark, start: _dt.date, end: _dt.date, day_col: str = "dt") -> DataFrame:
    return spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(day_col)
    )


def cohort_daily_retention(
    events: DataFrame,
    cohort_ids: DataFrame,
    source: str,
    start: str | _dt.date,
    end: str | _dt.date,
    key: str = "did",
) -> DataFrame:
    """Per day of the range: how many cohort IDs were active in the source, and their share."""
    first, last = check_window(start, end)
    cohort = cohort_ids.where(F.col(key).isNotNull()).select(key).distinct()
    rows = scoped(events, first, last, source).select("dt", key)
    active = (
        follow_ids(rows, cohort, key)
        .distinct()
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = cohort.select(F.count(F.lit(1))).scalar()
    days = _calendar(events.sparkSession, first, last)
    report = days.join(active, "dt", "left").select(
        "dt", size.alias("cohort_size"), F.coalesce("active", F.lit(0)).cast("bigint").alias("active")
    )
    return report.withColumn(
        "share", F.when(F.col("cohort_size") > 0, F.col("active") / F.col("cohort_size"))
    )


def cohort_source_reach(
    events: DataFrame,
    cohort_ids: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    key: str = "did",
) -> DataFrame:
    """Per source: records and distinct IDs of a cohort over a window of all sources."""
    rows = scoped(events, start, end).select("src", key)
    matched = follow_ids(rows, cohort_ids, key)
    per_id = matched.groupBy("src", key).agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("src").agg(F.sum("n").alias("records"), F.count(key).alias("devices"))


def cohort_device_activity(
    events: DataFrame,
    id_window: tuple,
    record_window: tuple,
    fraction: float,
    *,
    source: str | None = None,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
) -> DataFrame:
    """Per drawn ID with records in the second window: rows, active days, first and last event time."""
    records = cohort_records(events, id_window, record_window, fraction, source=source, seed=seed,
                             salt=salt, key=key)
    per_day = records.groupBy(key, "dt").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_day.groupBy(key).agg(
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def id_variant_gap(
    events: DataFrame,
    cohort_ids: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    key: str = "did",
) -> DataFrame:
    """Per source: a cohort's records found by the exact ID match and by the canonical match.

    The canonical match compares IDs with surrounding spaces removed and
    letters lower-cased, so it also finds a device written differently by
    another feed (or later by the same one). ``missed_records`` is what the
    exact extraction leaves out. Both cohorts are counted before they are
    broadcast.
    """
    canonical = "canonical_id"
    cohort = cohort_ids.where(F.col(key).isNotNull())
    rows = scoped(events, start, end).where(F.col(key).isNotNull()).select(
        "src", key, canonical_id(F.col(key)).alias(canonical)
    )
    matched = follow_ids(rows, cohort.select(canonical_id(F.col(key)).alias(canonical)), canonical)
    exact = cohort.select(key).distinct().withColumn("exact", F.lit(True))
    marked = matched.join(broadcast_if_small(exact, BROADCAST_MAX_IDS), key, "left")
    report = marked.groupBy("src").agg(
        F.count_if(F.col("exact").isNotNull()).alias("exact_records"),
        F.count(F.lit(1)).alias("canonical_records"),
    )
    return report.withColumn("missed_records", F.col("canonical_records") - F.col("exact_records"))


def placeholder_share(
    events: DataFrame,
    snapshots: DataFrame,
    placeholder: str,
    key: str = "did",
) -> DataFrame:
    """For stored cohorts holding a placeholder ID: the share of their next week's records it takes.

    A cohort stored for Saturday S is followed into its own feed's records
    of S+1 .. S+7. Each record is keyed to the Saturday before its week, so
    matching is one equi-join on (feed, Saturday, ID) rather than a range
    join; the placeholder, a hot key, is split off by the join.
    """
    stored = snapshots.where(F.col(key).isNotNull()).select("src", "dt", key).distinct()
    holding = stored.where(F.col(key) == F.lit(placeholder)).select("src", "dt")
    cohorts = stored.join(broadcast_if_small(holding, BROADCAST_MAX_IDS), ["src", "dt"], "left_semi")
    rows = events.where(F.col(key).isNotNull()).select(
        "src", key, F.date_sub(week_end(F.col("dt")), 7).alias("cohort_dt")
    )
    matched = follow_ids(rows, cohorts.withColumnRenamed("dt", "cohort_dt"), ["src", "cohort_dt", key])
    report = matched.groupBy("src", F.col("cohort_dt").alias("dt")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(key) == F.lit(placeholder)).alias("placeholder_records"),
    )
    return report.withColumn("placeholder_share", F.col("placeholder_records") / F.col("records"))


def cross_feed_presence(events: DataFrame, key: str = "did") -> DataFrame:
    """Per Sunday-to-Saturday week: how many devices were seen in exactly k feeds.

    Tells whether following a cohort into all feeds finds anything beyond
    its own feed. Counts per (week, ID) first, which combines map-side.
    """
    seen = events.where(F.col(key).isNotNull()).select(
        week_end(F.col("dt")).alias("dt"), key, "src"
    ).distinct()
    per_device = seen.groupBy("dt", key).agg(F.count(F.lit(1)).cast("int").alias("feeds"))
    return per_device.groupBy("dt", "feeds").agg(F.count(F.lit(1)).alias("devices"))


def realized_fraction(events: DataFrame, fraction: float, seed: int = 42, key: str = "did") -> DataFrame:
    """Per source and week: population, cohort size and the fraction actually drawn.

    Each feed-week is drawn with the salt ``"<src>:<saturday>"``, as the
    weekly job does; the hash is computed once per distinct ID.
    """
    fraction = check_fraction(fraction)
    ids = (
        events.where(F.col(key).isNotNull())
        .select("src", week_end(F.col("dt")).alias("dt"), key)
        .distinct()
    )
    salt = F.concat(F.col("src"), F.lit(":"), day_text(F.col("dt")))
    drawn = is_drawn(F.col(key), fraction, seed, salt)
    report = ids.groupBy("src", "dt").agg(
        F.count(F.lit(1)).alias("population"), F.count_if(drawn).alias("cohort_size")
    )
    return report.withColumn("realized", F.col("cohort_size") / F.col("population"))


def sample_representativeness(
    events: DataFrame,
    source: str,
    start: str | _dt.date,
    end: str | _dt.date,
    fraction: float,
    *,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    attribute: str = "os",
) -> DataFrame:
    """Share of each attribute value among all rows and among drawn-ID rows of a feed-week."""
    rows = scoped(events, start, end, source)
    drawn = is_drawn(F.col(key), fraction, seed, salt)
    groups = rows.groupBy(normalized_label(F.col(attribute)).alias(attribute)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(drawn).alias("sample_rows")
    )
    totals = rows.select(
        F.count(F.lit(1)).alias("rows"), F.count_if(drawn).alias("sample_rows")
    )
    all_rows = totals.select("rows").scalar()
    all_sample = totals.select("sample_rows").scalar()
    return groups.select(
        attribute,
        (F.col("rows") / all_rows).alias("population_share"),
        F.when(all_sample > 0, F.col("sample_rows") / all_sample).alias("sample_share"),
    )


def sample_scaled_estimates(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    fraction: float,
    *,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
) -> DataFrame:
    """Per (src, dt): true records and IDs beside estimates scaled up from the drawn IDs."""
    fraction = check_fraction(fraction)
    if fraction == 0:
        raise ValueError("estimates need a positive fraction")
    rows = scoped(events, start, end).where(F.col(key).isNotNull())
    per_id = rows.groupBy("src", "dt", key).agg(F.count(F.lit(1)).alias("n"))
    drawn = is_drawn(F.col(key), fraction, seed, salt)
    report = per_id.groupBy("src", "dt").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum(F.when(drawn, F.col("n"))), F.lit(0)).alias("drawn_records"),
        F.count_if(drawn).alias("drawn_devices"),
    )
    return report.select(
        "src", "dt", "records", "devices",
        (F.col("drawn_records") / F.lit(fraction)).alias("est_records"),
        (F.col("drawn_devices") / F.lit(fraction)).alias("est_devices"),
    )


def calibrated_weights(
    events: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    fraction: float,
    *,
    source: str | None = None,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    max_iter: int = 1000,
) -> DataFrame:
    """Raking weights for a hash-drawn cohort of each feed-week in the window.

    Each device gets one platform and one country: its most frequent
    normalized ``os`` and ``country`` in the week (ties to the smaller
    label), from one ``mode`` aggregation that combines map-side. One pass
    over all devices builds the (platform, country) cell table of
    population and cohort counts, whose size per feed-week is bounded by
    the category vocabularies; each feed-week's cells are raked in one
    Pandas group. The weights then join back to the drawn devices, which
    are found by a second pass over only the drawn rows. Rows:
    ``(did, src, dt, platform, country, weight, converged, margin_error)``
    with ``dt`` the week's Saturday. Where ``converged`` is false, the cohort
    cannot meet both margins of its feed-week, or not within ``max_iter``
    steps; ``margin_error`` is the largest relative error of a category.
    """
    fraction = check_fraction(fraction)
    rows = scoped(events, start, end, source).where(F.col(key).isNotNull())
    drawn = is_drawn(F.col(key), fraction, seed, salt)

    def devices(frame: DataFrame) -> DataFrame:
        labelled = frame.select(
            key, "src", week_end(F.col("dt")).alias("dt"),
            normalized_label(F.col("os")).alias("platform"),
            normalized_label(F.col("country")).alias("country"),
        )
        return labelled.groupBy(key, "src", "dt").agg(
            F.mode("platform", deterministic=True).alias("platform"),
            F.mode("country", deterministic=True).alias("country"),
        )

    week = Window.partitionBy("src", "dt")
    cells = (
        devices(rows)
        .groupBy("src", "dt", "platform", "country")
        .agg(F.count(F.lit(1)).alias("pop_n"), F.count_if(drawn).alias("n"))
        .withColumn("pop_platform", F.sum("pop_n").over(week.partitionBy("src", "dt", "platform")))
        .withColumn("pop_country", F.sum("pop_n").over(week.partitionBy("src", "dt", "country")))
        .withColumn("pop_total", F.sum("pop_n").over(week))
        .where(F.col("n") > 0)
    )
    weights = cells.groupBy("src", "dt").applyInPandas(
        lambda pdf: rake_cells(pdf, max_iter=max_iter), schema=RAKE_SCHEMA
    )
    cohort = devices(rows.where(drawn))
    # One weight per cell, bounded by the category vocabularies: broadcast
    # (counted), so a populous cell never lands on one task.
    cell_weights = broadcast_if_small(weights.checkpoint(eager=True), BROADCAST_MAX_IDS)
    return cohort.join(cell_weights, ["src", "dt", "platform", "country"]).select(
        key, "src", "dt", "platform", "country", "weight", "converged", "margin_error"
    )


def audience_overlap(
    events: DataFrame, start: str | _dt.date, end: str | _dt.date, item: str = "app_bundle", key: str = "did"
) -> DataFrame:
    """For every two items (apps) with a common device in the window: both audiences, the common part and its Jaccard share.

    The all-zero ID stands for many devices and is left out. Each device lists
    its pairs once, and they are counted where they arise, so only one row per
    pair leaves a task.
    """
    rows = in_window(events, start, end).where(F.col(key).isNotNull() & F.col(item).isNotNull())
    used = rows.where(F.trim(F.col(key)) != ZEROED_ID).select(key, item).distinct()
    lists = used.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("items"))
    firsts = lists.select("items", F.posexplode("items").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    common = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    sizes = used.groupBy(item).agg(F.count(F.lit(1)).alias("devices"))
    for end_ in ("a", "b"):
        common = common.join(sizes.select(F.col(item).alias(end_), F.col("devices").alias(f"devices_{end_}")), end_)
    union = F.col("devices_a") + F.col("devices_b") - F.col("common")
    return common.select(
        F.col("a").alias("app_a"), F.col("b").alias("app_b"), "devices_a", "devices_b", "common", (F.col("common") / union).alias("jaccard")
    )
