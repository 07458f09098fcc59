"""Data completeness check that tests whether the latest day appears fully loaded.

A partially loaded anchor would propagate into every forecast week, so it is compared with earlier days on the same
weekday, the *comparators*. The *baseline* is the smallest comparator total above the anchor's, and the *shortfall*
is the anchor's relative gap to that baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    try_divide,
    when,
)

from monthcast.functions.amounts import round_for_comparison
from monthcast.functions.dates import is_same_weekday
from monthcast.operators.frames import stack
from monthcast.operators.holidays import remove_holiday_effect
from monthcast.operators.rollup import daily_rollup

BLOCKING_STATUSES = ("FAIL", "NO_BASELINE")


@dataclass(frozen=True)
class Thresholds:
    """Shortfall ratios at or above which the completeness check warns or fails."""

    warn: float = 0.40
    fail: float = 0.60

    def grade(self, shortfall: Column) -> Column:
        """Classify a shortfall as ``FAIL``, ``WARN`` or ``PASS``. A null shortfall passes."""
        rounded = round_for_comparison(shortfall, 9)
        return (
            when(rounded >= self.fail, "FAIL")
            .when(rounded >= self.warn, "WARN")
            .otherwise("PASS")
        )


DEFAULT_THRESHOLDS = Thresholds()


def daily_totals(
    daily_df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum each measure across all series, per input and day."""
    return daily_rollup(daily_df, by, measures)


def same_weekday_totals(
    daily_df: DataFrame,
    holidays: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``day_total`` per measure for the anchor and each comparator, along with ``anchor_total``.

    Totals are holiday-adjusted after aggregation, which keeps the sums exact. Each window partition holds one
    row per day, regardless of the size of its input.
    """
    totals_df = remove_holiday_effect(
        daily_totals(daily_df, measures, by), holidays, measures
    )
    same_weekday = is_same_weekday("day_date", "anchor_day")
    if by:
        totals_df = totals_df.withColumn(
            "anchor_day", F.max("day_date").over(Window.partitionBy(*by))
        ).filter(same_weekday)
    measure_window = Window.partitionBy(*by, "measure_name")
    # Avoid ``unpivot``: Spark loses track of the partitioning by input and adds another shuffle by measure.
    projections = [
        {"measure_name": lit(name), "day_total": col(name)} for name in measures
    ]
    return (
        stack(totals_df, [*by, "day_date", "is_holiday"], projections)
        .withColumns(
            {
                "anchor_day": F.max("day_date").over(measure_window),
                "anchor_total": max_by("day_total", "day_date").over(measure_window),
            }
        )
        .filter(same_weekday)
    )


def total_if_above_anchor(candidate: Column, anchor_total: Column) -> Column:
    """Return ``candidate`` if it is strictly above ``anchor_total``, else null. The smallest result is the baseline."""
    return when(
        round_for_comparison(candidate) > round_for_comparison(anchor_total), candidate
    )


def positive_baseline(anchor_total: Column, prior_totals: Sequence[Column]) -> Column:
    """Return the smallest prior total above both ``anchor_total`` and 0. Use for series that can have empty days."""
    lower_bound = greatest(anchor_total, lit(0.0))
    return array_min(
        array(
            *(
                total_if_above_anchor(candidate, lower_bound)
                for candidate in prior_totals
            )
        )
    )


def shortfall_ratio(anchor_total: Column, baseline: Column) -> Column:
    """Return the absolute gap as a fraction of the baseline, or null if the baseline is null or 0."""
    return F.abs(try_divide(baseline - anchor_total, baseline))


def check_completeness(
    daily_df: DataFrame,
    holidays: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per input and measure, with a ``status`` of ``PASS``, ``WARN``, ``FAIL`` or ``NO_BASELINE``.

    An anchor passes if no comparator exceeds it, and fails if it is below a baseline of 0. Without comparators
    the check is inconclusive and returns ``NO_BASELINE``, which is also a blocking status.
    """
    anchor_total = col("anchor_total")
    baseline = col("baseline")
    status = (
        when(col("n_comparators") == 0, "NO_BASELINE")
        .when(round_for_comparison(baseline) == 0, "FAIL")
        .otherwise(thresholds.grade(col("shortfall")))
    )
    return (
        same_weekday_totals(daily_df, holidays, measures, by)
        .groupBy(*by, "measure_name", "anchor_day")
        .agg(
            (count("*") - 1).cast("int").alias("n_comparators"),
            F.max(anchor_total).alias("anchor_total"),
            F.min(total_if_above_anchor(col("day_total"), anchor_total)).alias(
                "baseline"
            ),
        )
        .withColumn("shortfall", shortfall_ratio(anchor_total, baseline))
        .withColumn("status", status)
    )


def count_statuses(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the measures with a warning (``n_warned``) or a blocking status (``n_failed``) per input."""
    status = col("status")
    return results_df.groupBy(*by).agg(
        count_if(status == "WARN").cast("int").alias("n_warned"),
        count_if(status.isin(*BLOCKING_STATUSES)).cast("int").alias("n_failed"),
    )
