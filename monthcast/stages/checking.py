"""Validation stages, from the extract to the data quality check results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, weekday

from monthcast.functions import amounts, dates
from monthcast.operators import completeness, findings, projection, sufficiency
from monthcast.operators.extract import MEASURES, SERIES, extract, extract_history
from monthcast.operators.holidays import remove_holiday_effect
from monthcast.operators.rollup import get_column_types
from monthcast.periods import DEFAULT_RUN_DAY
from monthcast.plans.daily_run import REVENUE_SPEC, conform_input, completeness_gate
from monthcast.sources.feeds import filter_valid_dates, parse_feed_rows
from monthcast.sources.tables import Tables


def _compute_gate_totals(tables: Tables, run_day: date) -> DataFrame:
    return completeness.same_weekday_totals(
        extract(tables.facts, run_day, dimensions=()), tables.holidays, MEASURES
    )


def _get_feed_anchors(tables: Tables) -> DataFrame:
    return projection.anchor_days(
        filter_valid_dates(parse_feed_rows(tables.feeds)), ["feed_id"]
    ).drop("latest_days")


def validate_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job's input validation on all feeds, treated as a single input."""
    feeds_df = Tables(spark, data_dir).feeds
    violations = findings.find_schema_violations(
        get_column_types(feeds_df), REVENUE_SPEC
    )
    return findings.input_findings(
        conform_input(feeds_df, REVENUE_SPEC), SERIES, violations
    )


def row_and_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows and the nulls in their date and dimension columns."""
    return findings.row_and_null_counts(
        Tables(spark, data_dir).facts, ["created_day", *SERIES, "campaign_id"]
    )


def anchor_date(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the extract's latest date. If it is not the day before ``run_day``, a full day of data is missing."""
    return projection.anchor_days(
        extract(Tables(spark, data_dir).facts, run_day)
    ).select("anchor_day")


def distinct_days(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the distinct day count and latest date for each series in the extract."""
    return sufficiency.count_distinct_days(
        extract(Tables(spark, data_dir).facts, run_day), SERIES
    )


def day_of_week(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the weekday (Monday = 0) used to compare and project each date of each series."""
    daily_df = extract_history(Tables(spark, data_dir).facts, run_day)
    return daily_df.select("day_date", weekday("day_date").alias("dow"), *SERIES)


def month_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each feed's anchor date within its month."""
    return _get_feed_anchors(Tables(spark, data_dir)).withColumns(
        dates.month_position("anchor_day")
    )


def month_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's month phase, which determines how much history it requires."""
    return _get_feed_anchors(Tables(spark, data_dir)).withColumn(
        "phase", dates.month_phase(col("anchor_day"))
    )


def history_sufficiency(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compare the extract's required and available days of history."""
    return sufficiency.history_sufficiency(
        extract(Tables(spark, data_dir).facts, run_day, dimensions=())
    )


def same_weekday_rows(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the rows for the anchor date and the comparison dates used by the completeness gate."""
    daily_df = extract(Tables(spark, data_dir).facts, run_day)
    day = col("day_date")
    anchor = lit(projection.anchor_date(daily_df)).cast("date")
    return daily_df.filter(dates.is_same_weekday(day, anchor)).withColumn(
        "is_anchor", day == anchor
    )


def holiday_semi_join(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the holiday calendar entries that affect the completeness gate."""
    tables = Tables(spark, data_dir)
    return tables.holidays.join(
        _compute_gate_totals(tables, run_day), "day_date", "left_semi"
    )


def holiday_date_intersect(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the comparison dates that are holidays."""
    tables = Tables(spark, data_dir)
    comparison_df = _compute_gate_totals(tables, run_day).filter(
        col("day_date") < col("anchor_day")
    )
    return comparison_df.select("day_date").intersect(
        tables.holidays.select("day_date")
    )


def deholiday_join(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the extract with holiday effects removed."""
    tables = Tables(spark, data_dir)
    return remove_holiday_effect(
        extract(tables.facts, run_day), tables.holidays, MEASURES
    )


def daily_totals(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the extract's unadjusted daily totals."""
    return completeness.daily_totals(
        extract(Tables(spark, data_dir).facts, run_day, dimensions=()), MEASURES
    )


def anchor_deltas(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each comparison date's total minus the anchor date's total."""
    comparison_df = _compute_gate_totals(Tables(spark, data_dir), run_day).filter(
        col("day_date") < col("anchor_day")
    )
    return comparison_df.select(
        "measure_name",
        "day_date",
        (col("day_total") - col("anchor_total")).alias("delta"),
    )


def min_positive_delta(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each measure's smallest positive delta from the anchor total, or null if no comparison total is higher."""
    gap = col("baseline") - col("anchor_total")
    return completeness_gate(spark, data_dir, run_day=run_day).select(
        "measure_name", gap.alias("gap")
    )


def shortfall_ratio(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute the completeness gate's shortfall ratio using each comparison date as the baseline."""
    comparison_df = _compute_gate_totals(Tables(spark, data_dir), run_day).filter(
        col("day_date") < col("anchor_day")
    )
    shortfall = completeness.shortfall_ratio(col("anchor_total"), col("day_total"))
    return comparison_df.select(
        "measure_name", "day_date", shortfall.alias("shortfall")
    )


def round_to_tens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round Finance's control totals to tens, the precision used for reconciliation."""
    rounded_measures = {name: amounts.round_to_tens(col(name)) for name in MEASURES}
    return Tables(spark, data_dir).control_totals.withColumns(rounded_measures)
