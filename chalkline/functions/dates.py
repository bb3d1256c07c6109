"""Date and timestamp helpers, all independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = date | str

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def as_date(day: Day) -> date:
    """Convert a job argument to a date. Accepts both ``2021-6-4`` and ``2021-06-04``."""
    return datetime.strptime(day, "%Y-%m-%d").date() if isinstance(day, str) else day


def parse_date(column: str) -> Column:
    """Parse a year-month-day string column, returning null for invalid dates or other formats."""
    well_formed = F.col(column).rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(well_formed, F.col(column).try_cast("date"))


def in_date_range(
    first_day: Day | None, last_day: Day | None, season: str | None = None
) -> Column:
    """Check whether ``game_date`` is in an inclusive range. ``None`` leaves that end unbounded.

    ``season`` names a year column to filter on as well, which enables partition pruning on tables
    partitioned by that column.
    """
    predicate = F.lit(True)
    if first_day is not None:
        predicate &= F.col("game_date") >= as_date(first_day)
        if season:
            predicate &= F.col(season) >= as_date(first_day).year
    if last_day is not None:
        predicate &= F.col("game_date") <= as_date(last_day)
        if season:
            predicate &= F.col(season) <= as_date(last_day).year
    return predicate


def lookback_bounds(column: str, days: int) -> tuple[Column, Column]:
    """Return the inclusive bounds of the ``days``-day window ending the day before ``column``."""
    return F.date_sub(column, days), F.date_sub(column, 1)


def time_bucket(column: str, seconds: int) -> Column:
    """Return the index of a timestamp's ``seconds``-wide bucket, counted from the epoch."""
    micros = F.unix_micros(column)
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(column, SECONDS_PER_DAY).cast("int"))


def is_on_or_after(column: str, day: Day) -> Column:
    """Check whether a timestamp is on or after a UTC date. Supports predicate pushdown."""
    return F.col(column) >= datetime.combine(as_date(day), time.min, timezone.utc)


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(column, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)
