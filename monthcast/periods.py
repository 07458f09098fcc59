"""Run timestamps and the date ranges that jobs derive from them.

Jobs take their run time as an argument instead of reading the wall clock, so every run is reproducible.
"""

from __future__ import annotations

from collections.abc import Set
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, expr, lit, sequence, unix_date

DEFAULT_RUN_TS = datetime(2024, 11, 14, 12)
DEFAULT_RUN_DAY = DEFAULT_RUN_TS.date()

EPOCH = date(1970, 1, 1)
MAX_MONTH_DAYS = 31

# The extract's lookback window covers any full month and four previous occurrences of a weekday.
EXTRACT_DAYS = 32

# The daily job's start hour, which is also the load deadline for the previous day's facts.
DEADLINE_HOUR = 6


def run_ts_to_rank(run_ts: datetime) -> int:
    """Convert a run timestamp to an integer used to order writes from different runs."""
    return (run_ts - datetime.min) // timedelta(microseconds=1)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of ``day``'s month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def collect_epoch_days(df: DataFrame, column: str) -> set[int]:
    """Collect a column's distinct dates as epoch days, which also support years outside Python's date range."""
    return {
        epoch_day
        for (epoch_day,) in df.select(unix_date(column)).dropna().distinct().collect()
    }


def build_day_filter(column: str, epoch_days: Set[int]) -> Column:
    """Build a filter for ``epoch_days``. Consecutive days become literal ranges to allow predicate pushdown."""
    starts, ends = (
        sorted(day for day in epoch_days if day + step not in epoch_days)
        for step in (-1, 1)
    )
    ranges = [
        f"`{column}` BETWEEN date_from_unix_date({start}) AND date_from_unix_date({end})"
        for start, end in zip(starts, ends)
    ]
    return expr(" OR ".join(ranges) or "false")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def before(cls, run_day: date, n_days: int = EXTRACT_DAYS) -> DayRange:
        """Return the ``n_days`` days ending the day before ``run_day``."""
        return cls(run_day - timedelta(n_days), run_day - timedelta(1))

    @classmethod
    def month_of(cls, day: date, month_offset: int = 0) -> DayRange:
        """Return the calendar month containing ``day``, shifted by ``month_offset`` months."""
        return cls(
            month_start(day, month_offset),
            month_start(day, month_offset + 1) - timedelta(1),
        )

    @classmethod
    def months_before(cls, run_day: date, n_months: int = 12) -> DayRange:
        """Return the last ``n_months`` complete calendar months before ``run_day``."""
        return cls(month_start(run_day, -n_months), month_start(run_day) - timedelta(1))

    @classmethod
    def rest_of_month(cls, run_day: date) -> DayRange:
        """Return the range from ``run_day`` through the end of its month."""
        return cls(run_day, cls.month_of(run_day).last)

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, column: str) -> Column:
        """Build a range filter on a date column. The bounds are literals to allow predicate pushdown."""
        return col(column).between(self.first, self.last)

    def offset(self, column: str) -> Column:
        """Return the number of days from the start of the range to the date in ``column``."""
        return datediff(column, lit(self.first))

    def each_day(self) -> Column:
        """Return an expression that explodes the range into one row per day."""
        return explode(sequence(lit(self.first), lit(self.last)))

    def to_frame(self, spark: SparkSession, column: str) -> DataFrame:
        """Return the dates as a single-column DataFrame."""
        return spark.range(1, numPartitions=1).select(self.each_day().alias(column))
