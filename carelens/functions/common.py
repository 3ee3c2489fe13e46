"""Small column helpers shared across the package."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove white space, Unicode's included, around a text value."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def parse_int(c: str | Column) -> Column:
    """An INT when the text, trimmed, is an optionally signed run of digits; else NULL."""
    s = trim_space(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def ratio(num: Column, den: Column, when_zero: Column | float | None = None) -> Column:
    """num / den as DOUBLE; ``when_zero`` (default NULL) when den is 0 or NULL."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if when_zero is None:
        return q
    return F.coalesce(q, F.lit(when_zero).cast("double") if not isinstance(when_zero, Column) else when_zero)


def pct(num: Column, den: Column, when_zero: float | None = 0.0) -> Column:
    """100 × num / den, ``when_zero`` on a zero denominator."""
    q = F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    return q if when_zero is None else F.coalesce(q, F.lit(float(when_zero)))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP; independent of the session time zone."""
    return F.unix_micros(col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a TIMESTAMP."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a TIMESTAMP in UTC."""
    return F.floor(F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(3600 * MICROS_PER_SECOND)).cast("int")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds, with microsecond fraction, from ``earlier`` to ``later``."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))
