"""RFC3339 checks, 100 ms key instants and RFC3339 formatting.

Model versions are keyed by an instant stored at 100 ms precision. Texts must be
strict RFC3339 (date 'T' time, optional fraction, 'Z' or +hh:mm); Spark's own cast
also accepts dates alone or a space separator, so a pattern guards it first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict RFC3339: YYYY-MM-DDThh:mm:ss, optional '.' and 1-9 digits, then Z or +-hh:mm.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Key precision of version timestamps, in microseconds.
KEY_STEP_MICROS = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rfc3339(text: Column | str) -> Column:
    """The instant of a strict RFC3339 text (fraction beyond microseconds truncated), else null."""
    text = _col(text)
    return F.when(text.rlike(RFC3339_PATTERN), text.try_cast("timestamp"))


def is_rfc3339(text: Column | str) -> Column:
    """True when the text is strict RFC3339 and names a real instant; false otherwise (never null)."""
    return F.coalesce(parse_rfc3339(text).isNotNull(), F.lit(False))


def round_to_key(ts: Column | str) -> Column:
    """Round an instant half-up to a multiple of 100 ms (…06.950 gives …07.000)."""
    micros = F.unix_micros(_col(ts)) + F.lit(KEY_STEP_MICROS // 2)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(KEY_STEP_MICROS)))


def key_instant(text: Column | str) -> Column:
    """RFC3339 text to its 100 ms key instant; null when the text is not strict RFC3339.

    Truncating digits beyond microseconds before rounding is exact: a 100 ms
    half-way point is a whole number of microseconds.
    """
    return round_to_key(parse_rfc3339(text))


def format_rfc3339_millis(ts: Column | str) -> Column:
    """Instant as RFC3339 UTC text with milliseconds and 'Z', independent of the session zone."""
    wall_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall_utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def format_rfc3339_micros(ts: Column | str) -> Column:
    """Instant as RFC3339 UTC text with microseconds and 'Z', independent of the session zone."""
    wall_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
