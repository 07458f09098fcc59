"""Forecasting stages, from the extract to the published output."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday

from monthcast.operators import holidays, projection, reconciliation
from monthcast.operators.extract import MEASURES, SERIES, extract
from monthcast.operators.rollup import trailing_days
from monthcast.periods import DEFAULT_RUN_DAY, DEFAULT_RUN_TS
from monthcast.plans.daily_run import month_forecast
from monthcast.sinks.snapshots import with_audit_columns
from monthcast.sinks.text_export import format_for_export
from monthcast.sources.feeds import parse_feed_rows
from monthcast.sources.tables import Tables

_ROW_KEYS = ("day_date", "mapped_from", *SERIES)


def _build_scheduled_rows(
    spark: SparkSession, data_dir: str, run_day: date
) -> DataFrame:
    daily_df = extract(Tables(spark, data_dir).facts, run_day)
    return projection.apply_schedule(
        daily_df, projection.period_schedule(projection.anchor_days(daily_df))
    )


def month_to_date(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the month-to-date actuals: the extract rows in the anchor date's month."""
    actuals_df = _build_scheduled_rows(spark, data_dir, run_day).filter(
        col("record_type") == projection.ACTUAL
    )
    return actuals_df.select("day_date", *SERIES, *MEASURES)


def last_seven_days(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the source week: the extract rows for the seven days ending on the anchor date."""
    daily_df = extract(Tables(spark, data_dir).facts, run_day)
    return trailing_days(
        daily_df, (projection.anchor_date(daily_df) or run_day) + timedelta(1), 7
    )


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining dates to forecast for each feed, with their weekday and source date."""
    anchors_df = projection.anchor_days(
        parse_feed_rows(Tables(spark, data_dir).feeds), ["feed_id"]
    )
    future_dates_df = projection.future_dates(anchors_df)
    return future_dates_df.select(
        "feed_id", "day_date", weekday("day_date").alias("dow"), "source_day"
    )


def weekday_map_join(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each future date joined to its source rows, or a placeholder if there are none."""
    projection_df = weekday_projection(spark, data_dir, run_day=run_day)
    return projection_df.filter(col("record_type") == projection.FORECAST).select(
        *_ROW_KEYS, *MEASURES
    )


def union_actual_forecast(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the union of actual and forecast rows, before placeholders are added."""
    return _build_scheduled_rows(spark, data_dir, run_day).select(*_ROW_KEYS, *MEASURES)


def weekday_projection(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the full-month projection before holiday adjustment."""
    return projection.weekday_projection(
        extract(Tables(spark, data_dir).facts, run_day), SERIES, MEASURES
    )


def record_type(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each row's record type: actual or forecast."""
    return weekday_projection(spark, data_dir, run_day=run_day).select(
        *_ROW_KEYS, "anchor_day", "record_type"
    )


def softener_join(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Add ``softener``, the holiday factor for each row's own date."""
    keys_df = weekday_projection(spark, data_dir, run_day=run_day).select(*_ROW_KEYS)
    return holidays.with_softener(keys_df, Tables(spark, data_dir).holidays)


def magnifier_join(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Add ``magnifier``, the factor that removes the holiday effect of each row's source date."""
    keys_df = weekday_projection(spark, data_dir, run_day=run_day).select(*_ROW_KEYS)
    return holidays.with_magnifier(keys_df, Tables(spark, data_dir).holidays)


def holiday_adjustment(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the holiday-adjusted projection, including the adjustment factor columns."""
    projection_df = weekday_projection(spark, data_dir, run_day=run_day)
    return holidays.holiday_adjustment(
        projection_df, Tables(spark, data_dir).holidays, MEASURES
    )


def scale_measures(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the rows affected by a holiday, with their holiday factor and scaled measures."""
    adjusted_df = holiday_adjustment(spark, data_dir, run_day=run_day).filter(
        col("holiday_factor") != 1
    )
    return adjusted_df.select(*_ROW_KEYS, "holiday_factor", *MEASURES)


def zero_fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with missing or unparseable measures filled with 0, as in the forecast."""
    parsed_df = parse_feed_rows(Tables(spark, data_dir).feeds).select(
        "feed_id", "day_date", *SERIES, *MEASURES
    )
    return projection.zero_fill_measures(parsed_df, MEASURES)


def output_layout(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the final forecast built by chaining these stages. It must match the daily job's output."""
    return projection.select_output_columns(
        holiday_adjustment(spark, data_dir, run_day=run_day), SERIES, MEASURES
    )


def date_text(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the forecast's date and series columns formatted for export."""
    return format_for_export(
        month_forecast(spark, data_dir, run_day=run_day), SERIES
    ).select(*_ROW_KEYS)


def audit_columns(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Build a run's forecast snapshot, including audit columns, without writing it."""
    return with_audit_columns(
        month_forecast(spark, data_dir, run_day=run_ts.date()), run_ts
    )


def dimension_totals(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the forecast's monthly totals per vertical, as used for reconciliation."""
    forecast_df = month_forecast(spark, data_dir, run_day=run_day)
    return reconciliation.sum_by_dimensions(forecast_df, ["vertical"], MEASURES)
