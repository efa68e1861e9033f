"""Helpers for dates and epoch seconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"
EPOCH = date(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# The last second of the year 9999; later dates cannot be formatted as yyyy-MM-dd.
MAX_EPOCH_SECONDS = 253_402_300_799


def to_local_seconds(epoch_seconds: Column, tz: str = UTC) -> Column:
    """Shift epoch seconds to local time in `tz`, a zone name or an offset such as +08:00."""
    if tz == UTC:
        return epoch_seconds
    timestamp = F.timestamp_seconds(
        F.when(epoch_seconds.between(0, MAX_EPOCH_SECONDS), epoch_seconds)
    )
    return F.unix_seconds(F.from_utc_timestamp(timestamp, tz))


def seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def seconds_to_hour(seconds: Column) -> Column:
    """Extract the hour of day (0-23) from epoch seconds."""
    return (F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def slot_start(seconds: Column, slot_seconds: int) -> Column:
    """Round `seconds` down to the start of its tumbling window of length `slot_seconds`."""
    return seconds - F.pmod(seconds, F.lit(slot_seconds))


def date_to_epoch_seconds(day: date) -> int:
    """Return the epoch seconds at the start of `day` in UTC."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def add_days(day: date, num_days: int) -> date:
    """Add `num_days`, which may be negative, to a date."""
    return day + timedelta(days=num_days)


def day_range(first: date, last: date) -> list[date]:
    """Return all dates from `first` to `last`, inclusive."""
    return [add_days(first, offset) for offset in range((last - first).days + 1)]


def shift_days(days: Iterable[date], offsets: Iterable[int]) -> list[date]:
    """Add each offset to each of `days` and return the distinct dates, sorted."""
    day_offsets = tuple(offsets)
    return sorted({add_days(day, offset) for day in days for offset in day_offsets})


def between_days(first: date | None = None, last: date | None = None) -> Column:
    """Build an inclusive date range filter on `dt`. Pass None to leave either end unbounded."""
    condition = F.lit(True)
    if first is not None:
        condition &= F.col("dt") >= F.lit(first)
    if last is not None:
        condition &= F.col("dt") <= F.lit(last)
    return condition


def on_days(days: Iterable[date]) -> Column:
    """Build a filter for `dt` in `days`. This enables partition pruning on stored tables."""
    dates_sql = _date_literals(days)
    return F.expr(f"dt IN ({dates_sql})") if dates_sql else F.lit(False)


def create_dates_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a single `dt` column containing `days`."""
    return spark.sql(
        f"SELECT explode(CAST(array({_date_literals(days)}) AS array<date>)) AS dt"
    )


def _date_literals(days: Iterable[date]) -> str:
    """Format dates as a SQL list, which is much faster to pass to Spark than individual literals."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
