"""Campaign-level anomalies that propagate into the projection: date gaps, outliers and falling campaign counts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    size,
    transform,
    trunc,
    unix_date,
    when,
)

from monthcast.functions.amounts import (
    sum_columns,
    array_median,
    round_for_comparison,
    sum_by_slot,
)
from monthcast.functions.dates import day_of_month_bit, source_day, weeks_between
from monthcast.operators.extract import REVENUE, campaign_facts, covered_facts
from monthcast.operators.holidays import remove_holiday_effect
from monthcast.operators.rollup import trailing_days
from monthcast.periods import DEFAULT_RUN_DAY, DayRange
from monthcast.sources.tables import Tables


def _lowest_set_bit(bitmask: Column) -> Column:
    """Return the index of the lowest set bit, or null if no bit is set."""
    return when(bitmask != 0, bit_count(bitwise_not(bitmask).bitwiseAND(bitmask - 1)))


def find_date_gaps(df: DataFrame, key: str, last_day: date) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each range of missing days from a key's first day to ``last_day``.

    The days present in each month are packed into a bitmask before the shuffle, so the window processes one row
    per month instead of one per day.
    """
    month = col("month")
    day_mask = col("present")
    bit_index = col("place")
    next_day_in_later_month = lead(date_add(month, _lowest_set_bit(day_mask))).over(
        Window.partitionBy(key).orderBy(month)
    )
    gap_start = date_add(month, bit_index + 1)
    next_day_in_month = date_add(
        gap_start, _lowest_set_bit(call_function("shiftright", day_mask, bit_index + 1))
    )
    gap_end = coalesce(
        date_sub(coalesce(next_day_in_month, "back_later"), 1), lit(last_day)
    )
    return (
        df.filter(col("day_date") <= last_day)
        .groupBy(key, trunc("day_date", "month").alias("month"))
        .agg(bit_or(day_of_month_bit("day_date")).alias("present"))
        .withColumn("back_later", next_day_in_later_month)
        .withColumn("place", explode(sequence(lit(0), lit(30))))
        .filter(
            (getbit(day_mask, bit_index) == 1) & (getbit(day_mask, bit_index + 1) == 0)
        )
        .select(key, gap_start.alias("gap_start"), gap_end.alias("gap_end"))
        .filter(col("gap_start") <= col("gap_end"))
    )


def campaign_gaps(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each campaign's reporting gaps and the number of forecast days lost to each gap."""
    facts = campaign_facts(Tables(spark, data_dir).facts)
    source_week = [run_day - timedelta(days_back) for days_back in range(1, 8)]
    month_end = DayRange.month_of(run_day).last
    start, end = col("gap_start"), col("gap_end")
    lost_days = sum_columns(
        when(lit(day).between(start, end), (month_end - day).days // 7)
        for day in source_week
    )
    return find_date_gaps(facts, "campaign_id", source_week[0]).withColumns(
        {
            "n_days": datediff(end, start) + 1,
            "still_open": end == source_week[0],
            "lost_forecast_days": lost_days,
        }
    )


def source_week_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    history_weeks: int = 8,
    min_history: int = 4,
    n_spreads: float = 5.0,
) -> DataFrame:
    """Detect revenue outliers in the source week and count the forecast days mapped from each.

    A day is an outlier if its holiday-normalized revenue deviates from the historical median for its weekday by
    more than both ``n_spreads`` median absolute deviations and half that median.
    """
    tables = Tables(spark, data_dir)
    recent_facts = trailing_days(
        campaign_facts(tables.facts), run_day, 7 * (history_weeks + 1)
    )
    anchor = lit(run_day - timedelta(1))
    revenue = col("revenue")
    median = col("usual")
    deviation = round_for_comparison(F.abs(col("normalized_revenue") - median))
    return (
        remove_holiday_effect(recent_facts, tables.holidays, REVENUE)
        .withColumn("weeks_back", weeks_between(anchor, "day_date"))
        .groupBy("campaign_id", source_day("day_date", anchor).alias("judged_day"))
        .agg(
            F.sum(when(col("weeks_back") == 0, revenue)).alias("normalized_revenue"),
            array_compact(
                sum_by_slot("revenue", "weeks_back", range(1, history_weeks + 1))
            ).alias("past_weeks"),
        )
        .filter(
            col("normalized_revenue").isNotNull() & (size("past_weeks") >= min_history)
        )
        .withColumn("usual", array_median(col("past_weeks")))
        .withColumn("distances", transform("past_weeks", lambda x: F.abs(x - median)))
        .withColumn("spread", array_median(col("distances")))
        .filter(
            (deviation > round_for_comparison(F.abs(median) / 2))
            & (deviation > round_for_comparison(n_spreads * col("spread")))
        )
        .select(
            "campaign_id",
            col("judged_day").alias("day_date"),
            size("past_weeks").alias("n_history"),
            "normalized_revenue",
            "usual",
            "spread",
            weeks_between(F.last_day(lit(run_day)), "judged_day").alias("n_copies"),
        )
    )


def approx_active_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    sketch_bits: int = 14,
) -> DataFrame:
    """Estimate daily, trailing 7-day and month-to-date distinct campaign counts per day and vertical.

    Each day gets one fixed-size HyperLogLog sketch, with an error of about 0.8% at 14 bits. Weekly and monthly
    counts are unions of the daily sketches, so the facts are scanned only once.
    """
    facts = covered_facts(Tables(spark, data_dir).facts, ()).filter(
        col("day_date") < run_day
    )
    epoch_day = unix_date("day_date")
    windows = {
        "week": Window.partitionBy("vertical").orderBy(epoch_day).rangeBetween(-6, 0),
        "month": Window.partitionBy("vertical", trunc("day_date", "month")).orderBy(
            epoch_day
        ),
    }
    return (
        facts.groupBy("day_date", "vertical")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("campaign_id", sketch_bits).alias("sketch"),
        )
        .select(
            "day_date",
            "vertical",
            "n_rows",
            hll_sketch_estimate("sketch").alias("campaigns_day"),
            *(
                hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
                    f"campaigns_{name}"
                )
                for name, window in windows.items()
            ),
        )
    )
