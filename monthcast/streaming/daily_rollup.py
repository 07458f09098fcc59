"""Incrementally maintain the cleaned daily rollup, including facts that arrive arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from monthcast.operators.extract import MEASURES, SERIES, covered_facts
from monthcast.operators.rollup import build_measure_sums
from monthcast.sinks.layers import LayeredTable
from monthcast.sources.tables import Tables
from monthcast.storage import new_temp_path
from monthcast.streaming.runner import replay_facts


def _aggregate_by_day_and_series(rows: DataFrame) -> DataFrame:
    audit_aggs = F.sum("n_facts").alias("n_facts"), F.max("last_loaded_at").alias(
        "last_loaded_at"
    )
    return rows.groupBy("day_date", *SERIES).agg(
        *build_measure_sums(rows, MEASURES), *audit_aggs
    )


class DailyRollup:
    """Appends each batch's partial aggregates by day and series. These are merged on read."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.daily = LayeredTable(spark, f"{path}/daily", _aggregate_by_day_and_series)

    def prepare(self, facts_df: DataFrame) -> DataFrame:
        audit_cols = lit(1).alias("n_facts"), col("loaded_at").alias("last_loaded_at")
        return covered_facts(facts_df).select(
            "day_date", *SERIES, *MEASURES, *audit_cols
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.daily.append(_aggregate_by_day_and_series(rows), batch_id)

    def read(self) -> DataFrame:
        return self.daily.merged()


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream all facts into the daily rollup table and return it."""
    job = DailyRollup(spark, output_dir or new_temp_path(spark, "stream-rollup"))
    replay_facts(Tables(spark, data_dir), job)
    return job.read()
