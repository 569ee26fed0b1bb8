"""Strict date parsing, UTC arithmetic and accounting periods.

All functions are independent of the session time zone. A *period* encodes a month as the integer
``year * 12 + month - 1``, so that months can be compared, subtracted and enumerated.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.functions.text import zero_pad

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r" \d\d:\d\d:\d\d"
_SECONDS_PER_DAY = 86_400
_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Number of days an accounting period stays open after month end.
CLOSING_DAYS = 5


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    timestamp_ntz = F.when(
        text.rlike(_DATE_PATTERN + _TIME_PATTERN + r"\z"),
        text.try_cast("timestamp_ntz"),
    )
    return F.timestamp_seconds((timestamp_ntz - _epoch()).cast("long"))


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch()).cast("string")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (F.pmod(F.unix_seconds(instant), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_midnight(day: date) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * _SECONDS_PER_DAY))


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date_col) >= 5


def day_name(date_col: Column | str) -> Column:
    """Return the English weekday name. An array lookup is much cheaper than formatting the date."""
    return F.get(F.lit(_DAY_NAMES), F.weekday(date_col))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def fiscal_year_label(year: Column) -> Column:
    """Format a year as a label such as FY2024. Fiscal years match calendar years."""
    return F.concat(F.lit("FY"), year.cast("string"))


def fiscal_quarter_label(date_col: Column | str) -> Column:
    """Format a date's quarter as a label such as Q1-2024."""
    return F.concat(
        F.lit("Q"),
        F.quarter(date_col).cast("string"),
        F.lit("-"),
        F.year(date_col).cast("string"),
    )


def period_number(year: Column | int, month: Column | int) -> Column | int:
    """Return the period for a year and month, given as columns or integers."""
    return year * 12 + month - 1


def date_to_period(date_col: Column | str) -> Column:
    """Return the period that contains a date."""
    return period_number(F.year(date_col), F.month(date_col))


def period_year(period: Column) -> Column:
    """Return the year of a period."""
    return F.floor(period / 12).cast("int")


def period_month(period: Column) -> Column:
    """Return the month (1-12) of a period."""
    return (period % 12 + 1).cast("int")


def period_label(period: Column) -> Column:
    """Format a period as a label such as 2024-03."""
    return F.concat(
        zero_pad(period_year(period), 4), F.lit("-"), zero_pad(period_month(period), 2)
    )


def first_open_period(instant: Column | str) -> Column:
    """Return the earliest period still open as of the given timestamp."""
    return date_to_period(F.date_sub(utc_date(instant), CLOSING_DAYS))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


@dataclass(frozen=True)
class FiscalYears:
    """Inclusive range of fiscal years to report on."""

    first: int
    last: int

    @property
    def first_day(self) -> date:
        """1 January of the first year."""
        return date(self.first, 1, 1)

    @property
    def last_day(self) -> date:
        """31 December of the last year."""
        return date(self.last, 12, 31)

    @property
    def first_period(self) -> int:
        """Period number for January of the first year."""
        return period_number(self.first, 1)

    @property
    def last_period(self) -> int:
        """Period number for December of the last year."""
        return period_number(self.last, 12)

    def cover(self, date_col: Column) -> Column:
        """Return true if the date falls within this range."""
        return F.year(date_col).between(self.first, self.last)

    def since(self, year: Column) -> Column:
        """Explode to one row per year in the range whose closing balance includes postings from ``year``."""
        return F.explode(
            F.when(
                year <= self.last,
                F.sequence(F.greatest(year, F.lit(self.first)), F.lit(self.last)),
            )
        )


# Default year range and as-of date for reports.
REPORTING_YEARS = FiscalYears(2024, 2026)
REPORTING_DATE = date(2026, 8, 31)
