"""Reports on fact load latency and the effect of late-arriving data on recent days."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    weekday,
    when,
)

from monthcast.functions.amounts import sum_money, safe_ratio
from monthcast.functions.dates import day_end
from monthcast.operators.extract import REVENUE, clean_facts, covered_facts
from monthcast.operators.frames import fill_slots
from monthcast.periods import DEFAULT_RUN_DAY, DEFAULT_RUN_TS, EXTRACT_DAYS, DayRange
from monthcast.sources.tables import Tables

# Overflow lag bucket for facts that arrive too late for any extract.
TOO_LATE = EXTRACT_DAYS + 1


def load_completion_curve(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return row counts, revenue and their cumulative shares per channel and load lag in days.

    Only days before the extract window are included, since more recent days are still incomplete.
    """
    facts = clean_facts(Tables(spark, data_dir).facts, REVENUE)
    lag = least(greatest(datediff("loaded_at", "day_date"), lit(0)), lit(TOO_LATE))
    totals_by_lag = (
        facts.filter(col("day_date") < DayRange.before(run_day).first)
        .groupBy("media_channel", lag.alias("lag_days"))
        .agg(count("*").alias("n_rows"), sum_money("revenue").alias("revenue"))
    )
    channel_window = Window.partitionBy("media_channel")
    cumulative_shares = {
        name: safe_ratio(
            F.sum(amount).over(channel_window.orderBy("lag_days")),
            F.sum(amount).over(channel_window),
        )
        for name, amount in {"row_share": "n_rows", "revenue_share": "revenue"}.items()
    }
    lags = sequence(lit(0), lit(TOO_LATE))
    return fill_slots(
        totals_by_lag, ["media_channel"], "lag_days", lags, ["n_rows", "revenue"]
    ).withColumns(cumulative_shares)


def approx_load_delay_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate load delay quantiles per channel and weekday, in hours after the end of the fact's day.

    Useful for choosing the job's start time. The quantiles come from mergeable sketches with a rank error of
    ``1 / accuracy``.
    """
    facts = clean_facts(Tables(spark, data_dir).facts, ()).filter(
        col("day_date").isNotNull()
    )
    delay_hours = (col("loaded_at") - day_end("day_date")).cast("decimal(18,6)").cast(
        "double"
    ) / 3600
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        facts.withColumn("hours", delay_hours)
        .groupBy("media_channel", weekday("day_date").alias("dow"))
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[i].alias(f"p{percentile}_hours")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("hours").alias("max_hours"),
        )
    )


def late_revenue_nowcast(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Estimate final revenue per vertical and recent day, allowing for late-arriving facts.

    Each day's loaded revenue is divided by the share that settled days (those before the extract window) had
    reached at the same age.
    """
    run_day = run_ts.date()
    is_recent = DayRange.before(run_day).contains("day_date")
    revenue = col("revenue")
    # A fact's arrival age is the number of days until it is first visible to a run at this time of day.
    load_day = col("loaded_at").cast("date")
    loaded_after_run = col("loaded_at") > load_day.cast("timestamp_ntz") + (
        run_ts - datetime.combine(run_day, time())
    )
    arrival_age = datediff(load_day, "day_date") + loaded_after_run.cast("int")
    day_age = datediff(lit(run_day), "day_date")
    age = when(is_recent, day_age).otherwise(greatest(arrival_age, lit(1)))

    vertical_window = Window.partitionBy("vertical")
    running_total, final_total = (
        F.sum("settled").over(window)
        for window in (vertical_window.orderBy("age_days"), vertical_window)
    )
    return (
        covered_facts(Tables(spark, data_dir).facts, REVENUE)
        .filter((col("day_date") < run_day) & (age <= EXTRACT_DAYS))
        .groupBy("vertical", age.alias("age_days"))
        .agg(
            sum_money(when(~is_recent, revenue)).alias("settled"),
            sum_money(when(is_recent & (arrival_age <= day_age), revenue)).alias(
                "loaded_revenue"
            ),
            F.max(when(is_recent, col("day_date"))).alias("day_date"),
        )
        .withColumn(
            "loaded_share",
            when(running_total > 0, safe_ratio(running_total, final_total)),
        )
        .filter(col("day_date").isNotNull())
        .select("vertical", "day_date", "age_days", "loaded_revenue", "loaded_share")
        .withColumn(
            "expected_revenue",
            col("loaded_revenue") / coalesce("loaded_share", lit(1.0)),
        )
    )
