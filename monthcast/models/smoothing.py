"""Exponential smoothing with weekly seasonality and smoothing parameters selected per channel."""

import itertools
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pandas_udf

from monthcast.models.series import to_dense_matrix, collect_series
from monthcast.operators.extract import REVENUE, channel_revenue
from monthcast.operators.holidays import remove_holiday_effect, with_modifier
from monthcast.periods import DEFAULT_RUN_DAY, DayRange
from monthcast.sources.tables import Tables

HISTORY_DAYS = 52 * 7

# Search grid of level (alpha) and seasonal (gamma) smoothing parameters. Ties go to the earlier pair.
WEIGHTS = tuple(itertools.product((0.05, 0.2, 0.5), (0.05, 0.2)))

_RELATIVE_TIE = 1e-9


def fit_smoothing(series: np.ndarray) -> pd.DataFrame:
    """Run a vectorized grid search over the smoothing parameters and return the best fit for each row of ``series``.

    ``week`` holds the final level plus the seasonal component for each weekday, indexed from the series' first day.
    """
    alpha, gamma = np.array(WEIGHTS).T
    observed = series.T[:, :, np.newaxis]
    level = np.repeat(observed[:7].mean(axis=0), len(WEIGHTS), axis=1)
    seasonal = observed[:7] - level
    squared_error = np.zeros_like(level)
    for day in range(7, len(observed)):
        error = observed[day] - level - seasonal[day % 7]
        squared_error += error * error
        level += alpha * error
        seasonal[day % 7] += gamma * error
    best_index = np.argmax(
        squared_error <= squared_error.min(axis=1, keepdims=True) * (1 + _RELATIVE_TIE),
        axis=1,
    )
    week_forecast = (level + seasonal)[:, np.arange(len(series)), best_index].T
    return pd.DataFrame(
        {
            "alpha": alpha[best_index],
            "gamma": gamma[best_index],
            "week": week_forecast.tolist(),
        }
    )


def _fit_batch(slots: pd.Series, amounts: pd.Series) -> pd.DataFrame:
    return fit_smoothing(to_dense_matrix(slots, amounts, HISTORY_DAYS))


def smoothing_forecast(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Forecast the rest of the month for each channel from its last 52 weeks of holiday-adjusted revenue."""
    tables = Tables(spark, data_dir)
    lookback = DayRange.before(run_day, HISTORY_DAYS)
    daily_df = channel_revenue(tables.facts).where(lookback.contains("day_date"))
    adjusted_df = remove_holiday_effect(daily_df, tables.holidays, REVENUE)
    fit_udf = pandas_udf(_fit_batch, "alpha double, gamma double, week array<double>")
    df = (
        collect_series(
            adjusted_df, "media_channel", lookback.offset("day_date"), "revenue"
        )
        .select("media_channel", fit_udf("slots", "amounts").alias("fit"))
        .withColumn("day_date", DayRange.rest_of_month(run_day).each_day())
    )
    base_forecast = greatest(col("fit.week")[lookback.offset("day_date") % 7], lit(0.0))
    forecast = F.round(base_forecast * col("modifier"), 4).alias("forecast_revenue")
    return with_modifier(df, tables.holidays).select(
        "media_channel", "day_date", "fit.alpha", "fit.gamma", forecast
    )
