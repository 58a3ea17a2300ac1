"""Column expressions shared by the reports: exact ratios and means, margins, UTC calendar dates.

Numbers: counts are divided as decimals, never as doubles, and rounding is half away from zero on
the exact decimal, so `round(57 / 800, 4)` is 0.0713. A mean of money is `sum / count` on decimals:
Spark's `avg` of a decimal rounds to six places first, which can flip a rounded cent. A zero
divisor gives NULL instead of an error. Results leave as doubles.

Dates: a timestamp is an instant; its calendar date and week are taken in UTC whatever the
session time zone, so the same data gives the same days everywhere.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DAY_MICROS = 86_400_000_000
COUNT = DecimalType(20, 0)
# Wide enough for sums over any table size while keeping 18 digits after the point in quotients.
FINE = DecimalType(20, 2)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(x: Column, places: int | None = None) -> Column:
    """Round a decimal half away from zero (optionally) and hand it out as a double."""
    return (F.round(x, places) if places is not None else x).cast("double")


def ratio(numerator: Column | str, denominator: Column | str, places: int | None = None) -> Column:
    """numerator / denominator of two counts as an exact decimal; NULL when the denominator is 0."""
    q = F.try_divide(col(numerator).cast(COUNT), col(denominator).cast(COUNT))
    return as_double(q, places)


def mean_of(total: Column | str, n: Column | str, places: int | None = None, scale: int | None = 2) -> Column:
    """total / n where `total` is an exact sum: of cents (scale=2), of whole days (scale=0), or
    an already wide decimal left as it is (scale=None)."""
    t = col(total) if scale is None else col(total).cast(DecimalType(22, scale))
    q = F.try_divide(t, col(n).cast(COUNT))
    return as_double(q, places)


def margin(bill: str = "bill_rate", pay: str = "pay_rate") -> Column:
    """Hourly margin in dollars."""
    return F.col(bill) - F.col(pay)


def margin_pct(bill: str = "bill_rate", pay: str = "pay_rate") -> Column:
    """Margin as a fraction of the bill rate (not x100); NULL for a zero bill rate."""
    return F.try_divide(margin(bill, pay).cast(FINE), F.col(bill).cast(FINE))


def count_where(cond: Column) -> Column:
    """Aggregate: rows where `cond` is true (0 on empty input, unlike a sum)."""
    return F.count(F.when(cond, F.lit(1)))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of an instant's UTC calendar date (floor division, so pre-1970 works)."""
    micros = F.unix_micros(col(ts))
    return ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_time_of_day(ts: Column | str) -> Column:
    """Microseconds since UTC midnight."""
    return F.pmod(F.unix_micros(col(ts)), F.lit(DAY_MICROS))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from `earlier` to `later` (both dates); negative when reversed."""
    return F.datediff(col(later), col(earlier))


def week_start(day: Column | str) -> Column:
    """Monday 00:00:00 UTC of the ISO week holding a date, as a timestamp."""
    d = col(day)
    monday = F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
    return F.timestamp_micros(F.unix_date(monday).cast("long") * F.lit(DAY_MICROS))


def instant(value: datetime) -> Column:
    """A timestamp literal for an instant; a naive datetime is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def calendar_age_days(created_at: Column | str, as_of: datetime) -> Column:
    """Age of an instant at `as_of` in days, counting a calendar month as 30 days.

    m months and d days as a calendar age reads them (borrowing a day when as_of's time of day is
    earlier, and a month's length when d is negative), then 30 * m + d. All in UTC.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    as_of = as_of.astimezone(timezone.utc)
    a_tod = (as_of.hour * 3600 + as_of.minute * 60 + as_of.second) * 1_000_000 + as_of.microsecond
    c_day = utc_date(created_at)
    months = F.lit(12 * as_of.year + as_of.month) - (F.year(c_day) * 12 + F.month(c_day))
    days = F.lit(as_of.day) - F.dayofmonth(c_day) - F.when(F.lit(a_tod) < utc_time_of_day(created_at), 1).otherwise(0)
    return F.when(days >= 0, months * 30 + days).otherwise(
        (months - 1) * 30 + days + F.dayofmonth(F.last_day(c_day))
    )
