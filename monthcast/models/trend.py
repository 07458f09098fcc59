"""Linear trend with one intercept per weekday, fitted to each campaign by least squares."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from monthcast.functions.amounts import sum_columns
from monthcast.operators.extract import REVENUE, campaign_revenue
from monthcast.operators.holidays import remove_holiday_effect, with_modifier
from monthcast.operators.rollup import trailing_days
from monthcast.periods import DEFAULT_RUN_DAY, DayRange
from monthcast.sources.tables import Tables


def fit_trends(daily_df: DataFrame, run_day: date, min_days: int) -> DataFrame:
    """Fit each campaign's daily ``slope`` and its seven ``intercepts`` at the run day, starting with Monday.

    With a separate intercept per weekday, the slope is the within-weekday covariance divided by the within-weekday
    variance, so a few aggregates give the exact fit. A campaign needs at least ``min_days`` days of data, covering
    every weekday and at least one day in the last week.
    """
    t = datediff("day_date", lit(run_day))
    y = col("revenue")
    weekday_conditions = [F.weekday("day_date") == weekday for weekday in range(7)]
    moments_df = daily_df.groupBy("campaign_id").agg(
        count("*").cast("int").alias("n_days"),
        F.max(t).alias("last_t"),
        F.sum(t * y).alias("sum_ty"),
        F.sum(t * t).alias("sum_tt"),
        array(*(count_if(condition) for condition in weekday_conditions)).alias("n"),
        array(*(avg(when(condition, t)) for condition in weekday_conditions)).alias(
            "mean_t"
        ),
        array(*(avg(when(condition, y)) for condition in weekday_conditions)).alias(
            "mean_y"
        ),
    )
    n = col("n")
    mean_t = col("mean_t")
    mean_y = col("mean_y")
    covariance = col("sum_ty") - sum_columns(
        n[day] * mean_t[day] * mean_y[day] for day in range(7)
    )
    variance = col("sum_tt") - sum_columns(
        n[day] * mean_t[day] * mean_t[day] for day in range(7)
    )
    intercepts = array(*(mean_y[day] - col("slope") * mean_t[day] for day in range(7)))
    return (
        moments_df.filter(
            (col("n_days") >= min_days) & (array_min(n) > 0) & (col("last_t") >= -7)
        )
        .withColumn("slope", covariance / variance)
        .select("campaign_id", "n_days", "slope", intercepts.alias("intercepts"))
    )


def trend_weekday_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    n_weeks: int = 13,
    min_days: int = 28
) -> DataFrame:
    """Forecast the rest of the month from each campaign's recent holiday-adjusted trend and weekday effects."""
    tables = Tables(spark, data_dir)
    horizon = DayRange.rest_of_month(run_day)
    daily_df = trailing_days(campaign_revenue(tables.facts), run_day, 7 * n_weeks)
    trends_df = fit_trends(
        remove_holiday_effect(daily_df, tables.holidays, REVENUE), run_day, min_days
    )
    base_forecast = col("intercepts")[F.weekday("day_date")] + col(
        "slope"
    ) * horizon.offset("day_date")
    return with_modifier(
        trends_df.withColumn("day_date", horizon.each_day()), tables.holidays
    ).select(
        "campaign_id",
        "day_date",
        "n_days",
        F.round("slope", 6).alias("slope"),
        F.round(base_forecast * col("modifier"), 6).alias("forecast_revenue"),
    )
