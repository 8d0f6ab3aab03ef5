"""Column expressions for parsing numbers and times out of raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with at most one point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Layout of trip times, read in the session time zone (jobs pin UTC).
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_double(text: Column | str) -> Column:
    """A decimal string as a double; null for ``NaN``, ``-73.98x``, ``40.7.5``, empty or null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_number(text: Column | str) -> Column:
    """A string of ASCII digits as a bigint, else null (overflow included)."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def signed_int(text: Column | str) -> Column:
    """A string of ASCII digits with an optional sign as an int, else null (overflow included)."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def money(text: Column | str) -> Column:
    """A decimal string rounded half up to cents, exactly; null if it is no finite number or too large."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(18,2)"))


def trip_time(text: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` string as a timestamp; null if missing or invalid."""
    return F.try_to_timestamp(_col(text), F.lit(TRIP_TIME_FORMAT))
