"""Impact of duplicate deliveries and late-arriving facts on the projection.

The completeness gate detects neither, and projecting the source week forward amplifies both.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from monthcast.functions.amounts import safe_ratio
from monthcast.operators.extract import (
    REVENUE,
    SERIES,
    covered_facts,
    deduplicate_deliveries,
)
from monthcast.operators.projection import with_month_weight
from monthcast.operators.rollup import trailing_days
from monthcast.periods import DEFAULT_RUN_DAY, DEFAULT_RUN_TS
from monthcast.reports.arrivals import late_revenue_nowcast
from monthcast.sources.tables import Tables
from monthcast.storage import materialize


def repeated_delivery_impact(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compare projected monthly revenue before and after deduplication for series with duplicate deliveries.

    For each ``fact_id`` in the extract, a single row from the earliest delivery counts as the original.
    """
    tables = Tables(spark, data_dir)
    recent_facts = trailing_days(covered_facts(tables.facts, REVENUE), run_day)
    weighted_facts, _ = with_month_weight(recent_facts, tables.holidays, run_day)

    def aggregate_by_series(
        df: DataFrame, count_alias: str, revenue_alias: str
    ) -> DataFrame:
        return df.groupBy(*SERIES).agg(
            count("weight").alias(count_alias),
            F.sum(col("revenue") * col("weight")).alias(revenue_alias),
        )

    overstatement = col("projected") - col("deduplicated")
    return (
        aggregate_by_series(weighted_facts, "n_rows", "projected")
        .join(
            aggregate_by_series(
                deduplicate_deliveries(weighted_facts), "n_originals", "deduplicated"
            ),
            list(SERIES),
            "left",
        )
        .fillna(0)
        .withColumn("n_extra", col("n_rows") - col("n_originals"))
        .filter(col("n_extra") > 0)
        .select(
            *SERIES,
            "n_extra",
            "projected",
            "deduplicated",
            overstatement.alias("inflation")
        )
    )


def late_fact_correction(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Return projected monthly revenue per vertical, before and after correcting each day for late-arriving facts.

    The source week is the least complete week, so the uncorrected projection underestimates revenue.
    """
    nowcast = late_revenue_nowcast(spark, data_dir, run_ts=run_ts)
    weighted_nowcast, _ = with_month_weight(
        materialize(nowcast, "nowcast"), Tables(spark, data_dir).holidays, run_ts.date()
    )
    return (
        weighted_nowcast.filter(col("weight").isNotNull())
        .groupBy("vertical")
        .agg(
            F.sum(col("loaded_revenue") * col("weight")).alias("projected"),
            F.sum(col("expected_revenue") * col("weight")).alias("corrected"),
        )
        .withColumn(
            "uplift", safe_ratio(col("corrected") - col("projected"), col("projected"))
        )
    )
