"""Report-day text and calendar helpers.

Landed rows carry the report day as text written month/day/year.  A day is
valid only when it has a one- or two-digit month and day and a four-digit
year and names a real calendar day; anything else (two-digit years, ISO text,
trailing spaces, ``n/a``) reads as NULL.  The regular expression guards the
shape and ``try_to_date`` rejects impossible days such as 30 February.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_TEXT_FORMAT = "M/d/yyyy"


def parse_day(text: Column | str) -> Column:
    """Read month/day/year text as a date, NULL unless it is a real day."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DAY_TEXT_PATTERN), F.try_to_date(col, DAY_TEXT_FORMAT))


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ISO ``yyyy-mm-dd`` text for a day parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_text_variants(day: dt.date | str) -> list[str]:
    """Every accepted spelling of one day: with and without zero padding.

    Filtering the raw text column with these spellings lets the Parquet scan
    skip data before the exact date comparison runs.
    """
    d = as_date(day)
    months = {str(d.month), f"{d.month:02d}"}
    days = {str(d.day), f"{d.day:02d}"}
    return sorted(f"{m}/{x}/{d.year:04d}" for m in months for x in days)


def day_filter(text_col: str, day_col: Column, days: Iterable[dt.date | str]) -> Column:
    """Rows whose parsed day is one of ``days``.

    The text pre-filter reaches the scan as an ``IN`` filter; the parsed
    comparison keeps the result exact.
    """
    wanted = [as_date(d) for d in days]
    spellings = sorted({s for d in wanted for s in day_text_variants(d)})
    return F.col(text_col).isin(spellings) & day_col.isin([F.lit(d) for d in wanted])


def week_start(day: Column) -> Column:
    """The Monday that starts the week holding ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    """The first day of the calendar month of ``day``."""
    return F.trunc(day, "month")


def day_number(day: Column) -> Column:
    """Days since 1970-01-01, for calendar-range windows."""
    return F.unix_date(day)


def monthly_sample_days(first: dt.date | str, year: int, day_of_month: int = 15) -> list[dt.date]:
    """A start day followed by one day in each month of ``year``."""
    return [as_date(first)] + [dt.date(year, m, day_of_month) for m in range(1, 13)]


def lateness_deadline(day: Column, lateness_days: int) -> Column:
    """Midnight UTC at the start of day + lateness + 1: the first instant too late.

    Independent of the session time zone.
    """
    end_day = F.date_add(day, lateness_days + 1)
    return F.timestamp_seconds(F.unix_date(end_day).cast("bigint") * 86400)
