"""Completeness gate diagnostics: baseline comparisons, per-channel checks and threshold tuning."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    date_sub,
    explode,
    lit,
    row_number,
    when,
)

from monthcast.functions.amounts import round_for_comparison, or_zero, total
from monthcast.functions.dates import load_deadline
from monthcast.operators.completeness import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    total_if_above_anchor,
    positive_baseline,
    same_weekday_totals,
    shortfall_ratio,
)
from monthcast.operators.extract import MEASURES, SERIES, covered_facts, extract
from monthcast.operators.frames import stack
from monthcast.operators.holidays import remove_holiday_effect
from monthcast.operators.projection import anchor_date
from monthcast.operators.rollup import daily_rollup
from monthcast.periods import DEFAULT_RUN_DAY, EXTRACT_DAYS, DayRange
from monthcast.sources.tables import Tables

# Lags in days from the anchor to each comparator day within the extract window.
COMPARATOR_LAGS = tuple(range(7, EXTRACT_DAYS, 7))


def get_comparator_days(
    daily: DataFrame, holidays: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per comparator day, listing the measures it is the baseline for. Ties go to the latest day."""
    day = col("day_date")
    total_above_anchor = round_for_comparison(
        total_if_above_anchor(col("day_total"), col("anchor_total"))
    )
    baseline_window = Window.partitionBy("measure_name").orderBy(
        total_above_anchor.asc_nulls_last(), day.desc()
    )
    return (
        same_weekday_totals(daily, holidays, measures)
        .filter(day < col("anchor_day"))
        .withColumn(
            "is_baseline",
            total_above_anchor.isNotNull() & (row_number().over(baseline_window) == 1),
        )
        .groupBy(day.alias("comparator_day"), "anchor_day", "is_holiday")
        .agg(
            collect_set(when(col("is_baseline"), col("measure_name"))).alias(
                "baseline_of"
            )
        )
    )


def comparator_deltas(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Break down the holiday-normalized difference between the anchor day and each comparator day by series."""
    tables = Tables(spark, data_dir)
    daily = extract(tables.facts, run_day)
    # Two rows for each of at most four comparators: the comparator day and the anchor day.
    comparison_days = get_comparator_days(daily, tables.holidays, MEASURES).withColumn(
        "day_date", explode(array("comparator_day", "anchor_day"))
    )
    is_anchor_day = col("day_date") == col("anchor_day")
    paired_totals = (
        remove_holiday_effect(daily, tables.holidays, MEASURES)
        .drop("is_holiday")
        .join(broadcast(comparison_days), "day_date")
        .groupBy("comparator_day", *SERIES, "is_holiday", "baseline_of")
        .agg(
            *(
                total(when(~is_anchor_day, col(name))).alias(f"comparator_{name}")
                for name in MEASURES
            ),
            *(
                total(when(is_anchor_day, col(name))).alias(f"anchor_{name}")
                for name in MEASURES
            ),
        )
    )
    columns_per_measure = [
        {
            "measure_name": lit(name),
            "comparator_amount": col(f"comparator_{name}"),
            "anchor_amount": col(f"anchor_{name}"),
            "delta": F.round(col(f"comparator_{name}") - col(f"anchor_{name}"), 6),
            "is_holiday": col("is_holiday"),
            "is_baseline": array_contains("baseline_of", name),
        }
        for name in MEASURES
    ]
    return stack(paired_totals, ["comparator_day", *SERIES], columns_per_measure)


def channel_completeness_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check each channel's completeness on the latest day across all channels.

    A channel that has a baseline but no data for that day is ``MISSING``.
    """
    tables = Tables(spark, data_dir)
    daily = extract(tables.facts, run_day, dimensions=["media_channel"])
    anchor = lit(anchor_date(daily)).cast("date")
    anchor_total, *comparator_totals = (
        F.max(when(col("day_date") == date_sub(anchor, lag), col("day_total")))
        for lag in (0, *COMPARATOR_LAGS)
    )
    is_missing = col("baseline").isNotNull() & col("is_absent")
    return (
        remove_holiday_effect(daily, tables.holidays, MEASURES)
        .unpivot(
            ["media_channel", "day_date"], list(MEASURES), "measure_name", "day_total"
        )
        .groupBy("media_channel", "measure_name")
        .agg(
            anchor.alias("anchor_day"),
            or_zero(anchor_total).alias("anchor_total"),
            positive_baseline(anchor_total, comparator_totals).alias("baseline"),
            anchor_total.isNull().alias("is_absent"),
        )
        .withColumn("shortfall", shortfall_ratio(col("anchor_total"), col("baseline")))
        .withColumn(
            "status",
            when(is_missing, "MISSING").otherwise(thresholds.grade(col("shortfall"))),
        )
        .drop("is_absent")
    )


def compute_morning_shortfalls(
    facts: DataFrame, holidays: DataFrame, days: DayRange, partial_pct: int
) -> DataFrame:
    """Compute the next-morning ``shortfall`` and the ground-truth ``is_partial`` flag per measure and day."""
    scan_range = DayRange(days.first - timedelta(max(COMPARATOR_LAGS)), days.last)
    facts_in_range = covered_facts(facts).filter(scan_range.contains("day_date"))
    facts_in_range = facts_in_range.withColumn(
        "on_time", col("loaded_at") <= load_deadline("day_date")
    )
    date_spine = scan_range.to_frame(facts.sparkSession, "day_date")
    on_time_total = col("seen")
    final_total = col("final")
    totals = (
        daily_rollup(facts_in_range, ["on_time"], MEASURES)
        .unionByName(date_spine, allowMissingColumns=True)
        .unpivot(["day_date", "on_time"], list(MEASURES), "measure_name", "amount")
        .groupBy("measure_name", "day_date")
        .agg(
            total(when(col("on_time"), col("amount"))).alias("seen"),
            total("amount").alias("final"),
        )
        .withColumn(
            "is_partial",
            (final_total > 0) & (on_time_total * 100 < final_total * partial_pct),
        )
    )
    measure_window = Window.partitionBy("measure_name").orderBy("day_date")
    baseline = positive_baseline(
        on_time_total,
        [F.lag(on_time_total, lag).over(measure_window) for lag in COMPARATOR_LAGS],
    )
    return (
        remove_holiday_effect(totals, holidays, ["seen"])
        .withColumn("seen", round_for_comparison(on_time_total))
        .withColumn("baseline", baseline)
        .filter(days.contains("day_date"))
        .select(
            "measure_name",
            "day_date",
            "is_partial",
            shortfall_ratio(on_time_total, col("baseline")).alias("shortfall"),
        )
    )


def gate_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    thresholds_pct: Sequence[int] = range(10, 100, 10),
    partial_pct: int = 80,
) -> DataFrame:
    """Compute the gate's confusion matrix per measure and threshold over twelve months of daily runs.

    A day is partial if less than ``partial_pct`` percent of its final total was loaded by the deadline.
    """
    tables = Tables(spark, data_dir)
    is_partial = col("is_partial")
    is_flagged = coalesce(
        round_for_comparison(100 * col("shortfall")) >= col("threshold_pct"), lit(False)
    )
    outcomes = {
        "n_caught": is_partial & is_flagged,
        "n_missed": is_partial & ~is_flagged,
        "n_false_alarms": ~is_partial & is_flagged,
        "n_quiet": ~is_partial & ~is_flagged,
    }
    return (
        compute_morning_shortfalls(
            tables.facts, tables.holidays, DayRange.months_before(run_day), partial_pct
        )
        .withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .groupBy("measure_name", "threshold_pct")
        .agg(
            *(
                count_if(condition).cast("int").alias(name)
                for name, condition in outcomes.items()
            )
        )
    )
