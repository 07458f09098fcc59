"""Incrementally refresh the daily table from each morning's extract so late-arriving facts restate recent days."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from monthcast.operators.extract import (
    MEASURES,
    SERIES,
    extract,
    extract_history,
    facts_as_of,
)
from monthcast.periods import DEFAULT_RUN_TS, DayRange, run_ts_to_rank
from monthcast.sinks.monthly import MonthlyTable
from monthcast.sources.tables import Tables
from monthcast.storage import new_temp_path

KEYS = ["day_date", *SERIES]


def classify_changes(
    current_df: DataFrame, previous_df: DataFrame, restatement_start: date
) -> DataFrame:
    """Add ``change_type``: ``INSERTED``, ``UPDATED``, ``UNCHANGED``, or ``FROZEN`` before the extract window.

    Only the restated days are joined; the frozen history passes through without a shuffle.
    """
    is_restated = col("day_date") >= restatement_start
    measure_values = struct(*MEASURES)
    change_type = (
        when(col("earlier").isNull(), "INSERTED")
        .when(col("earlier") == measure_values, "UNCHANGED")
        .otherwise("UPDATED")
    )
    return (
        current_df.filter(is_restated)
        .join(
            previous_df.filter(is_restated).select(
                *KEYS, measure_values.alias("earlier")
            ),
            KEYS,
            "left",
        )
        .select(*KEYS, *MEASURES, change_type.alias("change_type"))
        .unionByName(
            current_df.filter(~is_restated).withColumn("change_type", lit("FROZEN"))
        )
    )


def daily_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = DEFAULT_RUN_TS,
    built_at: datetime = datetime(2024, 11, 7, 6),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the run's extract into the daily table and return the table with each row's change type.

    If the table does not exist, it is first initialized from the full history as of ``built_at``.
    """
    facts_df = Tables(spark, data_dir).facts
    rank = run_ts_to_rank(run_ts)
    table = MonthlyTable(spark, output_dir or new_temp_path(spark, "daily-table"))
    if not table.partitions():
        table.replace(
            extract_history(facts_as_of(facts_df, built_at), built_at.date()),
            rank=run_ts_to_rank(built_at),
        )
    table.upsert(extract(facts_df, run_ts.date()), KEYS, rank)
    current_df = table.read()
    previous_df = table.read(
        version=table.version(before=rank), schema=current_df.schema
    )
    return classify_changes(
        current_df, previous_df, DayRange.before(run_ts.date()).first
    )
