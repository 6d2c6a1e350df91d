"""Reporting periods (integers of the form ``yyyyMM``) and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.functions.parsing import is_plain_integer

MONTH_STRINGS = [f"{month:02d}" for month in range(1, 13)]

_SECONDS_PER_DAY = 86_400


def reporting_year(year_text: Column) -> Column:
    """Parse a year of exactly four digits, returning null otherwise."""
    has_digits = is_plain_integer(year_text) | year_text.rlike("[0-9]{4}")
    return F.when(
        (F.octet_length(year_text) == 4) & has_digits, year_text.try_cast("int")
    )


def reporting_period(year_text: Column, month_text: Column) -> Column:
    """Build a period from a four-digit year and a month ``01`` to ``12``, or null if invalid."""
    period = reporting_year(year_text) * 100 + month_text.try_cast("int")
    return F.when(month_text.isin(MONTH_STRINGS), period)


def is_valid_period(period: Column) -> Column:
    """Check that a period has six digits and a valid month."""
    return period.between(100_000, 999_999) & (period % 100).between(1, 12)


def period_to_year(period: Column) -> Column:
    """Extract the year from a period, returning null if the month is invalid."""
    return F.when((period % 100).between(1, 12), (period / 100).cast("int"))


def date_to_period(date: Column) -> Column:
    """Convert a date to its ``yyyyMM`` period."""
    return F.year(date) * 100 + F.month(date)


def month_index(period: Column) -> Column:
    """Convert a period to a consecutive month index, so that periods can be subtracted."""
    return period_to_year(period) * 12 + period % 100 - 1


def period_at(index: Column) -> Column:
    """Convert a month index back to a period. Inverse of :func:`month_index`."""
    return (index / 12).cast("int") * 100 + index % 12 + 1


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def weekly_window_starts(date: Column, weeks: int) -> Column:
    """Return an array of the start Mondays of all ``weeks``-week windows containing ``date``."""
    monday = F.date_sub(date, F.weekday(date))
    return F.array(*[F.date_sub(monday, 7 * weeks_back) for weeks_back in range(weeks)])
