"""Date arithmetic, parsing and formatting."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_dt_interval,
    pmod,
    trunc,
    try_to_date,
    weekday,
    when,
)

from monthcast.periods import DEADLINE_HOUR

US_FORMAT = "M/d/yyyy"
ISO_FORMAT = "yyyy-MM-dd"

# Spark's parsers accept spaces, signs and trailing text, so validate the format with a regex first.
_US_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_us_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date with optional zero padding. Return null for invalid input."""
    return when(text.rlike(_US_DATE_PATTERN), try_to_date(text, US_FORMAT))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``M/d/yyyy`` date. Return null for invalid input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")).otherwise(
        parse_us_date(text)
    )


def format_date(day: Column | str, date_format: str = ISO_FORMAT) -> Column:
    """Format a date as a string. Null becomes an empty string."""
    return coalesce(F.date_format(day, date_format), lit(""))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_end(day: Column | str) -> Column:
    """Return midnight at the start of the next day."""
    return date_add(day, 1).cast("timestamp_ntz")


def load_deadline(day: Column | str) -> Column:
    """Return the latest time a day's facts can be loaded to be included in the next morning's run."""
    return day_end(day) + make_dt_interval(hours=lit(DEADLINE_HOUR))


def is_same_weekday(day: Column | str, other_day: Column | str) -> Column:
    return weekday(day) == weekday(other_day)


def weeks_between(end: Column | str, start: Column | str) -> Column:
    """Count the whole weeks from ``start`` to ``end``, i.e. how many times the weekday of ``start`` recurs."""
    return floor(datediff(end, start) / 7).cast("int")


def source_day(day: Column | str, anchor: Column | str) -> Column:
    """Return the date with the same weekday as ``day`` in the seven-day window ending on ``anchor``."""
    return date_sub(anchor, pmod(datediff(anchor, day), lit(7)))


def period_end(day: Column | str, period: str = "month") -> Column:
    """Return the last day of the calendar ``month`` or ``quarter``."""
    month_offset = {"month": 0, "quarter": 2}[period]
    return last_day(add_months(trunc(day, period), month_offset))


def month_position(day: Column | str) -> dict[str, Column]:
    """Return columns for the total, elapsed and remaining days in the month as of the end of ``day``."""
    return {
        "days_in_month": dayofmonth(last_day(day)),
        "days_elapsed": dayofmonth(day),
        "days_left": datediff(last_day(day), day),
    }


def month_phase(day: Column) -> Column:
    """Return ``EOM`` on the last day of the month, ``first_7_days`` on days 2 to 7, and ``mid_month`` otherwise."""
    return (
        when(day == last_day(day), "EOM")
        .when(dayofmonth(day).between(2, 7), "first_7_days")
        .otherwise("mid_month")
    )


def day_of_month_bit(day: Column | str) -> Column:
    """Encode the day of month as a single bit (bit 0 for day 1), so ``bit_or`` builds a bitmask of a month's days."""
    return call_function("shiftleft", lit(1).cast("long"), dayofmonth(day) - 1)
