"""Apply the weekday projection to other series, horizons, anchors and tables."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    last_day,
    lit,
    sequence,
    struct,
    trunc,
    weekday,
    when,
)

from monthcast.functions.amounts import sum_money, total
from monthcast.functions.dates import weeks_between
from monthcast.operators.extract import (
    REVENUE,
    REVENUE_AND_COST,
    channel_revenue,
    clean_facts,
)
from monthcast.operators.holidays import (
    holiday_adjustment,
    holidays_of,
    with_holiday_factor,
)
from monthcast.operators.projection import (
    FORECAST,
    anchor_date,
    forecast_month,
    period_schedule,
    record_type,
    weekday_projection,
)
from monthcast.operators.rollup import (
    bind_date_column,
    cast_measures,
    daily_rollup,
    trailing_days,
)
from monthcast.periods import DEFAULT_RUN_DAY, DayRange, month_start
from monthcast.sources.tables import Tables

SHIPPING_RUN_DAY = date(2000, 11, 14)

# Shipping holiday modifiers, as a fraction of a normal day's volume.
SHIPPING_HOLIDAYS = {
    date(2000, 11, 10): 0.8,
    date(2000, 11, 22): 0.8,
    date(2000, 11, 23): 0.5,
    date(2000, 11, 24): 0.5,
}


def campaign_weekday_projection(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Project each campaign's last week to month end, using exact monetary amounts and no holiday scaling."""
    recent_df = trailing_days(
        clean_facts(Tables(spark, data_dir).facts, REVENUE_AND_COST), run_day
    )
    daily_df = daily_rollup(recent_df, ["campaign_id"], REVENUE_AND_COST)
    dow = weekday("day_date").alias("dow")
    return weekday_projection(daily_df, ["campaign_id"], REVENUE_AND_COST).select(
        "campaign_id", "day_date", dow, "mapped_from", "record_type", *REVENUE_AND_COST
    )


def shipment_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = SHIPPING_RUN_DAY,
    modifiers: Mapping[date, float] = SHIPPING_HOLIDAYS,
) -> DataFrame:
    """Forecast shipped revenue and quantity per return flag and line status from order line items."""
    dimensions = ["l_returnflag", "l_linestatus"]
    measures = ["revenue", "quantity"]
    line_items_df = Tables(spark, data_dir).read("lineitem")
    line_items_df = line_items_df.withColumnsRenamed(
        {"l_extendedprice": "revenue", "l_quantity": "quantity"}
    )
    recent_df = trailing_days(
        bind_date_column(cast_measures(line_items_df, measures), "l_shipdate"), run_day
    )
    daily_df = daily_rollup(recent_df, dimensions, measures)
    return forecast_month(daily_df, holidays_of(spark, modifiers), dimensions, measures)


def quarter_end_forecast(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Project each campaign's last week to quarter end and return actual and forecast totals per month.

    Each day of the last week gets one weight per month, so facts can be aggregated directly by campaign.
    """
    tables = Tables(spark, data_dir)
    actuals_df = clean_facts(tables.facts, REVENUE_AND_COST).filter(
        col("day_date") < run_day
    )
    # The latest date is almost always in the trailing window, so look there first to avoid a full scan.
    anchor = (
        anchor_date(trailing_days(actuals_df, run_day))
        or anchor_date(actuals_df)
        or run_day
    )
    months = [month_start(anchor, index - (anchor.month - 1) % 3) for index in range(3)]
    month_filters = [trunc("day_date", "month") == month for month in months]

    schedule_df = period_schedule(
        DayRange(anchor, anchor).to_frame(spark, "anchor_day"), "quarter"
    )
    weights_df = (
        with_holiday_factor(
            schedule_df.filter(col("record_type") == FORECAST), tables.holidays
        )
        .groupBy("source_day")
        .agg(
            array(
                *(
                    F.sum(when(in_month, col("holiday_factor")))
                    for in_month in month_filters
                )
            ).alias("weights")
        )
        .withColumnRenamed("source_day", "day_date")
    )
    monthly_totals = [
        struct(
            lit(month).alias("month_start"),
            *(
                sum_money(when(in_month, col(name))).alias(f"actual_{name}")
                for name in REVENUE_AND_COST
            ),
            *(
                total(col(name) * col("weights")[index]).alias(f"forecast_{name}")
                for name in REVENUE_AND_COST
            ),
        )
        for index, (month, in_month) in enumerate(zip(months, month_filters))
    ]
    return (
        actuals_df.filter(col("day_date") >= min(months[0], anchor - timedelta(6)))
        .join(broadcast(weights_df), "day_date", "left")
        .groupBy("campaign_id")
        .agg(array(*monthly_totals).alias("months"))
        .select("campaign_id", inline("months"))
    )


def project_from_series_anchors(
    daily_df: DataFrame, holidays_df: DataFrame, series: str
) -> DataFrame:
    """Project revenue to the end of the latest month, anchoring each series on its own latest date.

    A series with no rows in the dataset's last week is treated as inactive and keeps only its actuals.
    """
    latest_day = lit(anchor_date(daily_df)).cast("date")
    source_day = col("day_date")
    anchor = col("anchor_day")
    week_offset = col("week")
    is_forecast_source = (anchor > date_sub(latest_day, 7)) & (
        source_day > date_sub(anchor, 7)
    )
    n_forecast_weeks = when(
        is_forecast_source, weeks_between(last_day(latest_day), source_day)
    ).otherwise(0)
    projected_df = (
        daily_df.withColumn(
            "anchor_day", F.max(source_day).over(Window.partitionBy(series))
        )
        .withColumn("week", explode(sequence(lit(0), n_forecast_weeks)))
        .withColumns(
            {
                "day_date": date_add(source_day, 7 * week_offset),
                "mapped_from": when(week_offset > 0, source_day),
            }
        )
        .filter(col("day_date") >= trunc(latest_day, "month"))
        .withColumn("record_type", record_type(col("day_date"), anchor))
    )
    return holiday_adjustment(
        projected_df, holidays_df, REVENUE, adjust_anchor=False
    ).select(series, "day_date", "anchor_day", "mapped_from", "record_type", "revenue")


def lagging_channel_forecast(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Forecast each channel from its own latest date so a lagging channel is not projected from missing days."""
    tables = Tables(spark, data_dir)
    daily_df = trailing_days(channel_revenue(tables.facts), run_day)
    return project_from_series_anchors(daily_df, tables.holidays, "media_channel")
