"""Reports on the effect of holiday adjustments and the accuracy of the calendar's modifiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, weekday, when

from monthcast.functions.amounts import safe_ratio
from monthcast.operators.extract import (
    MEASURES,
    REVENUE,
    REVENUE_AND_COST,
    SERIES,
    extract,
    extract_history,
)
from monthcast.operators.holidays import (
    remove_holiday_effect,
    with_holiday_factor,
    with_modifier,
)
from monthcast.operators.projection import anchor_days, apply_schedule, period_schedule
from monthcast.periods import DEFAULT_RUN_DAY
from monthcast.sinks.monthly import MonthlyTable
from monthcast.sources.tables import Tables
from monthcast.storage import new_temp_path


def holiday_adjustment_trace(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return both holiday factors and pre- and post-adjustment revenue and cost per forecast row from the anchor on."""
    tables = Tables(spark, data_dir)
    daily = extract(tables.facts, run_day, REVENUE_AND_COST)
    schedule = period_schedule(anchor_days(daily)).filter(
        col("day_date") >= col("anchor_day")
    )
    return apply_schedule(daily, with_holiday_factor(schedule, tables.holidays)).select(
        "day_date",
        "mapped_from",
        *SERIES,
        "softener",
        "magnifier",
        *(col(name).alias(f"{name}_before") for name in REVENUE_AND_COST),
        *(
            (col(name) * col("holiday_factor")).alias(f"{name}_after")
            for name in REVENUE_AND_COST
        ),
    )


def holiday_normalized_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the full holiday-normalized daily history, partitioned by month, and return the stored table."""
    tables = Tables(spark, data_dir)
    normalized = remove_holiday_effect(
        extract_history(tables.facts, run_day), tables.holidays, MEASURES
    ).select(
        "day_date",
        *SERIES,
        "is_holiday",
        (1 / col("modifier")).alias("magnifier"),
        *MEASURES,
    )
    table = MonthlyTable(
        spark, output_dir or new_temp_path(spark, "normalized-history")
    )
    table.replace(normalized)
    return table.read()


def holiday_modifier_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    reference_weeks: int = 2,
) -> DataFrame:
    """Estimate each past holiday's revenue modifier per vertical, for comparison with the calendar's modifier.

    ``normal_revenue`` is the mean over non-holidays on the same weekday, within ``reference_weeks`` on either side.
    """
    tables = Tables(spark, data_dir)
    daily = extract_history(tables.facts, run_day, REVENUE, ["vertical"])
    reference_window = (
        Window.partitionBy("vertical", weekday("day_date"))
        .orderBy(unix_date("day_date"))
        .rangeBetween(-7 * reference_weeks, 7 * reference_weeks)
    )
    non_holiday_revenue = when(~col("is_holiday"), col("revenue"))
    return (
        with_modifier(
            daily, tables.holidays, name="calendar_modifier", flag="is_holiday"
        )
        .withColumns(
            {
                "n_reference_days": count(non_holiday_revenue)
                .over(reference_window)
                .cast("int"),
                "normal_revenue": F.sum(non_holiday_revenue).over(reference_window),
            }
        )
        .filter("is_holiday")
        .withColumn(
            "normal_revenue", safe_ratio(col("normal_revenue"), col("n_reference_days"))
        )
        .select(
            "day_date",
            "vertical",
            "n_reference_days",
            "revenue",
            "normal_revenue",
            safe_ratio(col("revenue"), col("normal_revenue")).alias(
                "estimated_modifier"
            ),
            "calendar_modifier",
        )
    )
