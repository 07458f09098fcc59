"""Change point detection on weekly revenue using binary segmentation."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, inline, lit, pandas_udf

from monthcast.models.series import to_dense_matrix, collect_series
from monthcast.operators.extract import REVENUE, clean_facts
from monthcast.periods import DEFAULT_RUN_DAY, DayRange
from monthcast.sources.tables import Tables

HISTORY_WEEKS = 52

# Minimum segment length. Shorter deviations are treated as load failures or spikes, not level shifts.
MIN_WEEKS = 4

# A split must reduce the squared error by more than this fraction of the year's total sum of squares.
MIN_GAIN_FRACTION = 0.1

_RELATIVE_TIE = 1e-9


def find_stable_segments(series: np.ndarray) -> list[tuple[int, int]]:
    """Recursively split a series where the squared error drops most and return each segment's start and end offsets."""
    centered = series - series[0]
    prefix_sums = np.concatenate([[0.0], centered.cumsum()])
    min_gain = MIN_GAIN_FRACTION * centered.var() * len(centered)

    def split_segment(start: int, end: int) -> Iterator[tuple[int, int]]:
        splits = np.arange(start + MIN_WEEKS, end - MIN_WEEKS + 1)
        n_left, n_right = splits - start, end - splits
        shift = (prefix_sums[splits] - prefix_sums[start]) / n_left - (
            prefix_sums[end] - prefix_sums[splits]
        ) / n_right
        gains = shift * shift * n_left * n_right / (end - start)
        if gains.max(initial=0.0) <= min_gain:
            yield start, end
        else:
            best_split = int(
                splits[np.argmax(gains >= gains.max() * (1 - _RELATIVE_TIE))]
            )
            yield from split_segment(start, best_split)
            yield from split_segment(best_split, end)

    return list(split_segment(0, len(series)))


def _segment_batch(slots: pd.Series, amounts: pd.Series) -> pd.Series:
    def summarize_segments(series: np.ndarray) -> list[dict]:
        return [
            {
                "first_week": start,
                "n_weeks": end - start,
                "weekly_revenue": series[start:end].mean(),
            }
            for start, end in find_stable_segments(series)
        ]

    return pd.Series(
        [
            summarize_segments(series)
            for series in to_dense_matrix(slots, amounts, HISTORY_WEEKS)
        ]
    )


def level_shift_detection(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Segment each channel's last 52 weeks by revenue level to distinguish level shifts from load failures."""
    lookback = DayRange.before(run_day, 7 * HISTORY_WEEKS)
    weekly_df = (
        clean_facts(Tables(spark, data_dir).facts, REVENUE)
        .where(lookback.contains("day_date"))
        .groupBy("media_channel", floor(lookback.offset("day_date") / 7).alias("week"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    segment_udf = pandas_udf(
        _segment_batch,
        "array<struct<first_week: int, n_weeks: int, weekly_revenue: double>>",
    )
    first_day = date_add(lit(lookback.first), 7 * col("first_week"))
    return (
        collect_series(weekly_df, "media_channel", col("week"), "revenue")
        .select("media_channel", inline(segment_udf("slots", "amounts")))
        .select(
            "media_channel",
            first_day.alias("first_day"),
            date_add(first_day, 7 * col("n_weeks") - 1).alias("last_day"),
            "n_weeks",
            "weekly_revenue",
        )
    )
