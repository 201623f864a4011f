"""DataFrame operators: filters, draws, membership joins, extraction and reports."""

from cohortkit.operators.analysis import (
    calibrated_weights,
    cohort_daily_retention,
    cohort_device_activity,
    cohort_source_reach,
    cross_feed_presence,
    id_variant_gap,
    placeholder_share,
    realized_fraction,
    sample_representativeness,
    sample_scaled_estimates,
)
from cohortkit.operators.approx import approx_distinct_devices, approx_quantiles
from cohortkit.operators.extraction import (
    backfill_records,
    cohort_records,
    event_day_records,
    records_for_ids,
    snapshot_for_each_day,
)
from cohortkit.operators.filters import from_source, in_window, normalize_day_column, on_day, scoped
from cohortkit.operators.joins import follow_ids, hot_keys, join_by_key
from cohortkit.operators.raking import rake_cells
from cohortkit.operators.quality import (
    dedup_exact_rows,
    dedup_redeliveries,
    duplicate_event_report,
    feed_daily_volume,
    id_variant_report,
    late_arrival_report,
    read_feed_validated,
    top_devices,
    unknown_source_report,
)
from cohortkit.operators.sampling import (
    balanced_cohort,
    fraction_for_target,
    population,
    sample_ids,
    sample_tiers,
    weekly_cohorts,
)
from cohortkit.operators.snapshots import (
    damaged_snapshots,
    missing_snapshots,
    snapshot_catalog,
    snapshot_dedup,
    snapshot_overlap,
)

__all__ = [
    "approx_distinct_devices",
    "approx_quantiles",
    "backfill_records",
    "balanced_cohort",
    "calibrated_weights",
    "cohort_daily_retention",
    "cohort_device_activity",
    "cohort_records",
    "cohort_source_reach",
    "cross_feed_presence",
    "damaged_snapshots",
    "dedup_exact_rows",
    "dedup_redeliveries",
    "duplicate_event_report",
    "event_day_records",
    "feed_daily_volume",
    "follow_ids",
    "fraction_for_target",
    "from_source",
    "hot_keys",
    "id_variant_gap",
    "id_variant_report",
    "in_window",
    "join_by_key",
    "late_arrival_report",
    "missing_snapshots",
    "normalize_day_column",
    "on_day",
    "placeholder_share",
    "population",
    "rake_cells",
    "read_feed_validated",
    "realized_fraction",
    "records_for_ids",
    "sample_ids",
    "sample_representativeness",
    "sample_scaled_estimates",
    "sample_tiers",
    "scoped",
    "snapshot_catalog",
    "snapshot_dedup",
    "snapshot_for_each_day",
    "snapshot_overlap",
    "top_devices",
    "unknown_source_report",
    "weekly_cohorts",
]
