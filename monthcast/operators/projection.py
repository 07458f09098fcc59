"""The run-rate projection: the rest of the month repeats the last seven days, weekday for weekday.

Joining the last week to the future on the weekday would put all rows under seven keys. The days are laid out
first instead, in a *schedule* that says for each day of the month which day supplies its figures. The data
then meets the schedule in one join on that day, which filters and copies at once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    sequence,
    trunc,
    when,
)

from monthcast.functions.dates import period_end, source_day
from monthcast.operators.frames import join_null_safe, broadcast_if_fits
from monthcast.operators.holidays import scale_measures, with_holiday_factor
from monthcast.operators.rollup import trailing_days
from monthcast.periods import MAX_MONTH_DAYS, DayRange

ACTUAL = "Actual"
FORECAST = "Forecast"


def anchor_days(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per input: its ``anchor_day``, and in ``latest_days`` its newest day of each weekday."""
    latest = [
        expr(f"max(if(weekday(day_date) = {weekday}, day_date, NULL))")
        for weekday in range(7)
    ]
    days = daily.groupBy(*by).agg(array(*latest).alias("latest_days"))
    return days.withColumn("anchor_day", array_max("latest_days"))


def anchor_date(daily: DataFrame) -> date | None:
    """The newest day, or None without rows. This runs a job; use it where the date must prune a scan."""
    return daily.agg(F.max("day_date")).first()[0]


def record_type(day: Column, anchor: Column) -> Column:
    return when(day > anchor, FORECAST).otherwise(ACTUAL)


def build_schedule(anchors: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row per anchor and ``day_date`` from ``first`` to ``last``.

    ``source_day`` supplies the day's figures. Up to the anchor that is the day itself. After it, it is the
    same weekday of the last week, which is also given as ``mapped_from``.
    """
    day = col("day_date")
    anchor = col("anchor_day")
    mapped_from = when(day > anchor, source_day(day, anchor))
    return anchors.withColumn("day_date", explode(sequence(first, last))).withColumns(
        {
            "mapped_from": mapped_from,
            "source_day": coalesce(mapped_from, day),
            "record_type": record_type(day, anchor),
        }
    )


def period_schedule(anchors: DataFrame, period: str = "month") -> DataFrame:
    """The schedule of the calendar ``month`` or ``quarter`` in which each ``anchor_day`` lies."""
    return build_schedule(
        anchors, trunc("anchor_day", period), period_end("anchor_day", period)
    )


def future_dates(anchors: DataFrame) -> DataFrame:
    """The schedule from the day after each anchor to the end of its month; nothing on a month's last day."""
    return period_schedule(anchors).filter(col("record_type") == FORECAST)


def apply_schedule(
    daily: DataFrame,
    schedule: DataFrame,
    by: Sequence[str] = (),
    n_inputs: int | None = None,
) -> DataFrame:
    """Give every scheduled day the rows of its source day.

    The schedule is broadcast for a single input, or if ``n_inputs`` is known to be small. Otherwise both sides
    are shuffled, and the day in the key spreads a large input over many tasks.
    """
    sources = daily.withColumnRenamed("day_date", "source_day")
    if not by:
        return sources.join(broadcast(schedule), "source_day")
    n_rows = None if n_inputs is None else n_inputs * MAX_MONTH_DAYS
    return join_null_safe(
        sources, broadcast_if_fits(schedule, n_rows), [*by, "source_day"]
    )


def with_placeholders(projection: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add a row without a series for each future day whose source day has no rows at all.

    This shows a hole in the input. A single series that is absent on a source day just gets no row.
    """
    unsourced = col("mapped_from").isNotNull() & (
        array_position("latest_days", col("mapped_from")) == 0
    )
    placeholders = schedule.filter(unsourced).drop("mapped_from")
    return projection.unionByName(placeholders, allowMissingColumns=True)


def zero_fill_measures(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Null and NaN measures become 0. Dimensions stay as they are."""
    return rows.fillna(0, subset=list(measures))


def select_output_columns(
    rows: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """The published form: day, source day, record type, dimensions and zero-filled measures."""
    laid_out = rows.select(
        *by, "day_date", "mapped_from", "record_type", *dimensions, *measures
    )
    return zero_fill_measures(laid_out, measures)


def weekday_projection(
    daily: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """The month's actuals and the last week repeated to month end, unscaled, with their ``anchor_day``."""
    schedule = period_schedule(anchor_days(daily, by))
    rows = apply_schedule(
        daily.select(*by, "day_date", *dimensions, *measures), schedule, by
    )
    return select_output_columns(
        with_placeholders(rows, schedule), ["anchor_day", *dimensions], measures, by
    )


def forecast_month(
    daily: DataFrame,
    holidays: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    *,
    adjust_anchor: bool = True,
    placeholders: bool = True,
    anchors: DataFrame | None = None,
    n_inputs: int | None = None,
) -> DataFrame:
    """The whole month of every series: actuals, then the last week repeated and adjusted for holidays.

    Rows are copied, never merged, and the measures come back as unrounded doubles. The holiday factors are
    looked up once per scheduled day, not once per row. ``n_inputs``, if known, is the number of ``by`` keys.
    If ``daily`` is costly to read, pass its stored ``anchor_days`` as ``anchors``, and it is read just once more.
    """
    schedule = period_schedule(anchor_days(daily, by) if anchors is None else anchors)
    factors = with_holiday_factor(schedule, holidays, adjust_anchor)
    rows = apply_schedule(
        daily.select(*by, "day_date", *dimensions, *measures), factors, by, n_inputs
    )
    rows = scale_measures(rows, measures, col("holiday_factor"))
    return select_output_columns(
        with_placeholders(rows, schedule) if placeholders else rows,
        dimensions,
        measures,
        by,
    )


def compute_source_weights(anchors: DataFrame, holidays: DataFrame) -> DataFrame:
    """How much each day counts in the month total that is projected from each ``anchor_day``.

    The projection is linear, so a month total is the sum of ``weight`` times the figure of ``day_date``.
    Reports that need only totals use this and never build the projected rows.
    """
    return (
        with_holiday_factor(period_schedule(anchors), holidays)
        .groupBy("anchor_day", col("source_day").alias("day_date"))
        .agg(F.sum("holiday_factor").alias("weight"))
    )


def with_month_weight(
    rows: DataFrame, holidays: DataFrame, run_day: date
) -> tuple[DataFrame, date]:
    """Add each row's ``weight`` in the projected month, null if it plays no part, and give the anchor.

    Without an anchor there is no month to speak of, and no rows come back.
    """
    anchor = anchor_date(trailing_days(rows, run_day))
    if anchor is None:
        rows, anchor = rows.limit(0), run_day
    weights = compute_source_weights(
        DayRange(anchor, anchor).to_frame(rows.sparkSession, "anchor_day"), holidays
    )
    # One row per day of the extract at most.
    return (
        rows.join(broadcast(trailing_days(weights, run_day)), "day_date", "left"),
        anchor,
    )
