"""Column-level building blocks: the hash draw, day handling and ID forms."""

from cohortkit.functions.dates import (
    as_day,
    check_window,
    day_text,
    days_between,
    saturday_on_or_after,
    strict_day,
    week_end,
)
from cohortkit.functions.hashing import (
    HASH_SPACE,
    check_fraction,
    draw_hex,
    draw_point,
    draw_threshold,
    hash_text,
    is_drawn,
    is_drawn_at,
)
from cohortkit.functions.ids import ZEROED_ID, canonical_id, normalized_label

__all__ = [
    "HASH_SPACE",
    "ZEROED_ID",
    "as_day",
    "canonical_id",
    "check_fraction",
    "check_window",
    "day_text",
    "days_between",
    "draw_hex",
    "draw_point",
    "draw_threshold",
    "hash_text",
    "is_drawn",
    "is_drawn_at",
    "normalized_label",
    "saturday_on_or_after",
    "strict_day",
    "week_end",
]
