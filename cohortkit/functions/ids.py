"""Device-ID helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder ID that opted-out devices report.
ZEROED_ID = "00000000-0000-0000-0000-000000000000"


def canonical_id(did: Column) -> Column:
    """Leading and trailing spaces removed, letters lower-cased."""
    return F.lower(F.trim(did))


def normalized_label(value: Column, missing: str = "unknown") -> Column:
    """A category label trimmed and lower-cased, with NULL mapped to ``missing``."""
    return F.coalesce(F.lower(F.trim(value)), F.lit(missing))
