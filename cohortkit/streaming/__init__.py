"""Structured Streaming jobs over a folder of arriving feed files."""

from cohortkit.streaming.feed_stream import (
    feed_stream,
    first_seen,
    first_seen_stream,
    follow_cohort_stream,
    panel_counts,
    panel_counts_stream,
)
from cohortkit.streaming.two_step import two_step_records, two_step_stream

__all__ = [
    "feed_stream",
    "first_seen",
    "first_seen_stream",
    "follow_cohort_stream",
    "panel_counts",
    "panel_counts_stream",
    "two_step_records",
    "two_step_stream",
]
