"""Number conversions of the EAV tables.

Wire numbers are float32: a value is narrowed to the nearest float32, widened back
exactly, and stored half-up at the table scale (2 decimals for elements, 6 for
materials). JSON numbers are read as doubles first so that values beyond the
float32 range can be rejected instead of turning into infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest magnitude that rounds to infinity as float32: (2 - 2**-24) * 2**127.
FLOAT32_OVERFLOW = 3.4028235677973366e38

ELEMENT_SCALE = 2
MATERIAL_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def beyond_float32(x: Column | str) -> Column:
    """True when a double does not fit float32 (it would round to infinity); null-safe false."""
    x = _col(x)
    return F.coalesce((F.abs(x) >= F.lit(FLOAT32_OVERFLOW)) | F.isnan(x), F.lit(False))


def narrow_float32(x: Column | str) -> Column:
    """Nearest float32 value, widened exactly back to double."""
    return _col(x).cast("float").cast("double")


def to_decimal(x: Column | str, scale: int, precision: int = 18) -> Column:
    """float32-narrowed value rounded half-up to ``scale`` decimals; null if it does not fit."""
    return narrow_float32(x).try_cast(f"decimal({precision},{scale})")


def js_number_text(x: Column | str) -> Column:
    """Shortest decimal text of a double without a trailing '.0' or exponent (3.0 gives '3').

    The digits are those of the double's own text; an exponent moves the decimal point.
    """
    x = _col(x)
    own = x.cast("string")
    whole, fraction = F.regexp_extract(own, r"^-?(\d+)", 1), F.regexp_extract(own, r"\.(\d+)", 1)
    digits = F.concat(whole, fraction)
    point = F.length(whole) + F.regexp_extract(own, r"E(-?\d+)$", 1).try_cast("int")
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), F.rpad(digits, F.greatest(point, F.length(digits)), "0"))
    at = F.greatest(point, F.lit(1))
    moved = F.concat(F.when(x < 0, "-").otherwise(""), F.substring(padded, F.lit(1), at), F.lit("."), F.substring(padded, at + 1, F.length(padded)))
    plain = F.when(own.rlike(r"\dE"), moved).otherwise(own)
    text = F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0*$", "")).otherwise(plain)
    return F.when(x.isNotNull(), F.when(text == "-0", F.lit("0")).otherwise(text))
