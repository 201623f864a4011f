"""The hash draw: a reproducible per-ID inclusion test.

An ID ``d`` is drawn at fraction ``f`` with seed ``s`` when the first eight hex
digits of ``md5("s:d")`` (or ``md5("s:salt:d")``), read as an unsigned 32-bit
integer, fall below ``floor(f * 2**32)``. The test depends on the ID alone, so
it ignores input order and partitioning, a busy ID is no likelier to be drawn
than a quiet one, and a smaller fraction always draws a subset of a larger one.

Everything here is a built-in column expression, so the draw runs inside
whole-stage code generation and can sit right on top of the scan, before any
shuffle: only drawn IDs ever reach an exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_SPACE = 1 << 32
HEX_DIGITS = 8

# Key types whose text form is the same in every engine; floats and
# timestamps render differently and are refused.
HASHABLE_KEY_TYPES = (T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def check_fraction(fraction: float) -> float:
    """Return the fraction as a float, refusing None, NaN and values outside [0, 1]."""
    if fraction is None or isinstance(fraction, bool):
        raise ValueError("fraction must be a number in [0, 1]")
    value = float(fraction)
    if math.isnan(value) or value < 0.0 or value > 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    return value


def draw_threshold(fraction: float) -> int:
    """floor(fraction * 2**32): hash points below it are drawn."""
    return math.floor(check_fraction(fraction) * HASH_SPACE)


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value))


def hash_text(key: Column | str, seed: int | Column, salt: str | Column | None = None) -> Column:
    """The text that is hashed: ``seed:key`` or ``seed:salt:key``; NULL for a NULL key."""
    key_col = F.col(key) if isinstance(key, str) else key
    parts = [_as_column(seed), F.lit(":")]
    if salt is not None:
        parts += [_as_column(salt), F.lit(":")]
    # concat (not concat_ws) keeps a NULL key NULL, so it can never be drawn.
    return F.concat(*parts, key_col.cast("string"))


def draw_hex(key: Column | str, seed: int | Column, salt: str | Column | None = None) -> Column:
    """First eight lower-case hex digits of the MD5 of the hashed text."""
    return F.substring(F.md5(hash_text(key, seed, salt)), 1, HEX_DIGITS)


def draw_point(key: Column | str, seed: int | Column, salt: str | Column | None = None) -> Column:
    """The hash point as a BIGINT in [0, 2**32)."""
    return F.conv(draw_hex(key, seed, salt), 16, 10).cast("bigint")


def below_threshold(hex_point: Column, threshold: int, not_null: Column) -> Column:
    """hex_point < threshold, compared as fixed-width lower-case hex text.

    Equal-width lower-case hex strings order exactly like the numbers they
    spell, so the comparison needs no base conversion.
    """
    if threshold <= 0:
        return F.lit(False)
    if threshold >= HASH_SPACE:
        return not_null
    return hex_point < F.lit(format(threshold, "08x"))


def is_drawn(
    key: Column | str, fraction: float, seed: int | Column, salt: str | Column | None = None
) -> Column:
    """True when the key is drawn at this fraction; False for a NULL key."""
    key_col = F.col(key) if isinstance(key, str) else key
    threshold = draw_threshold(fraction)
    drawn = below_threshold(draw_hex(key_col, seed, salt), threshold, key_col.isNotNull())
    return F.coalesce(drawn, F.lit(False))


def is_drawn_at(key: Column | str, fraction: Column, seed: Column, salt: Column | None = None) -> Column:
    """Row-wise draw where fraction and seed are columns (one request per row)."""
    key_col = F.col(key) if isinstance(key, str) else key
    threshold = F.floor(fraction * F.lit(float(HASH_SPACE)))
    point = draw_point(key_col, seed.cast("string"), salt)
    return F.coalesce(point < threshold, F.lit(False))


def check_key_type(schema: T.StructType, key: str) -> None:
    """Refuse key columns whose text form is not stable across engines."""
    dtype = schema[key].dataType
    if not isinstance(dtype, HASHABLE_KEY_TYPES):
        raise TypeError(f"cannot hash-sample on {key!r} of type {dtype.simpleString()}")
