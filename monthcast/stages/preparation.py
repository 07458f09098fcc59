"""Data preparation stages, from the raw tables to the extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from monthcast.functions import labels
from monthcast.operators import frames, rollup
from monthcast.operators.extract import (
    COMPONENTS,
    COVERED_VERTICAL_KEYWORD,
    MEASURES,
    SERIES,
    VERTICAL_ALIASES,
    extract,
    extract_history,
)
from monthcast.periods import DEFAULT_RUN_DAY
from monthcast.plans.daily_run import run_revenue_extract
from monthcast.plans.feeds import load_control_totals
from monthcast.sources.tables import Tables

_FACT_KEYS = ("fact_id", "created_day", *SERIES)


def sql_source(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the result of the SQL extract query, before the job spec is applied."""
    return run_revenue_extract(Tables(spark, data_dir), run_day)


def golden_totals_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals as loaded from files for reconciliation."""
    return load_control_totals(Tables(spark, data_dir))


def upper_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds with the uppercase column names used in specs and exports."""
    return frames.upper_case_columns(Tables(spark, data_dir).feeds)


def bind_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw date string and parsed date."""
    dated_df = rollup.bind_date_column(Tables(spark, data_dir).feeds, "created_day")
    return dated_df.select("feed_id", "created_day", "day_date", *SERIES)


def trailing_days_filter(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Filter the facts to the extract's 32-day lookback window, across all verticals."""
    dated_df = rollup.bind_date_column(Tables(spark, data_dir).facts, "created_day")
    return rollup.trailing_days(dated_df, run_day).select(*_FACT_KEYS)


def like_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the facts to the covered verticals, across all dates."""
    return rollup.filter_by_pattern(
        Tables(spark, data_dir).facts, "vertical", f"%{COVERED_VERTICAL_KEYWORD}%"
    ).select(*_FACT_KEYS)


def blank_to_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's channel, both raw and with blanks replaced by a sentinel value."""
    clean_channel = labels.blank_to_sentinel(col("media_channel"))
    return Tables(spark, data_dir).facts.select(
        "fact_id", "media_channel", clean_channel.alias("clean_channel")
    )


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's raw vertical and its canonical label."""
    clean_vertical = labels.canonical_labels(col("vertical"), VERTICAL_ALIASES)
    return Tables(spark, data_dir).facts.select(
        "fact_id", "vertical", clean_vertical.alias("clean_vertical")
    )


def additive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the six measures for each fact."""
    return rollup.derive_measures(Tables(spark, data_dir).facts, COMPONENTS).select(
        "fact_id", *MEASURES
    )


def daily_rollup(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Aggregate the measures by day and series over the full history."""
    return extract_history(Tables(spark, data_dir).facts, run_day)


def ordered_extract(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the extract sorted by series and date."""
    return rollup.sort_by_series(
        extract(Tables(spark, data_dir).facts, run_day), SERIES
    )
