"""Validity rules for the raw text fields of a GPS export.

A field is valid when:
  * user: after stripping surrounding white space, digits only (a decimal integer);
  * time: exactly ``yyyy-MM-dd HH:mm:ss`` and a real calendar time (hour 00-23), UTC;
  * lat / lon: after stripping, a finite decimal number with a point separator
    (``NaN``, infinities, decimal commas, empty and null are invalid).
Ranges are not checked here; range clipping is a separate, explicit step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.params import TIME_FORMAT

_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_DIGITS_RE = r"^\d+$"

# Nearly all fields have these plain forms, which a cast reads right without stripping or a formatter.
_PLAIN_TIME_RE = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_PLAIN_DECIMAL_RE = r"^-?\d{1,9}(\.\d{0,30})?\z"
_PLAIN_DIGITS_RE = r"^\d+\z"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip(col) -> Column:
    """Remove surrounding white space (any kind, not only ASCII spaces)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def parse_user(col="user") -> Column:
    """Parsed user id, or null when the field is not a decimal integer."""
    c, s = _c(col), strip(col)
    return (F.when(c.rlike(_PLAIN_DIGITS_RE), c.try_cast("bigint"))
            .when(s.rlike(_DIGITS_RE), s.try_cast("bigint")))


def parse_time(col="time") -> Column:
    """Parsed UTC timestamp (session time zone must be UTC), null when invalid."""
    s = _c(col)
    return (F.when(s.rlike(_PLAIN_TIME_RE), s.try_cast("timestamp"))
            .when(s.rlike(_TIME_RE), F.try_to_timestamp(s, F.lit(TIME_FORMAT))))


def parse_degrees(col) -> Column:
    """Parsed finite decimal degrees, null when invalid."""
    c, s = _c(col), strip(col)
    v = s.try_cast("double")
    return (F.when(c.rlike(_PLAIN_DECIMAL_RE), c.try_cast("double"))
            .when(s.rlike(_DECIMAL_RE) & (F.abs(v) < F.lit(float("inf"))), v))


def normalise_tag(col) -> Column:
    """Trimmed, lower-cased tag; null when empty or null."""
    s = F.lower(strip(col))
    return F.when(s != "", s)
