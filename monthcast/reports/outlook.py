"""Month-end projections and comparisons against prior periods and budgets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    grouping_id,
    last_day,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    trunc,
    when,
    xxhash64,
)

from monthcast.functions.amounts import (
    sum_columns,
    round_for_comparison,
    sum_money,
    safe_ratio,
    total,
)
from monthcast.operators.extract import (
    MEASURES,
    REVENUE,
    REVENUE_AND_COST,
    REVENUE_MEASURES,
    SERIES,
    clean_vertical,
    covered_facts,
    filter_covered_verticals,
    extract,
)
from monthcast.operators.frames import fill_slots
from monthcast.operators.projection import (
    ACTUAL,
    FORECAST,
    anchor_date,
    anchor_days,
    forecast_month,
    record_type,
    compute_source_weights,
    with_month_weight,
)
from monthcast.operators.rollup import trailing_days
from monthcast.periods import DEFAULT_RUN_DAY, DayRange
from monthcast.sources.tables import Tables
from monthcast.storage import materialize


def projected_month_totals(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return month totals by series, vertical, channel and overall, with revenue split into actual and forecast."""
    tables = Tables(spark, data_dir)
    forecast_df = forecast_month(
        extract(tables.facts, run_day),
        tables.holidays,
        SERIES,
        MEASURES,
        placeholders=False,
    )
    revenue = sum_columns(REVENUE_MEASURES)
    amounts = {name: col(name) for name in MEASURES} | {
        "actual_revenue": when(col("record_type") == ACTUAL, revenue),
        "forecast_revenue": when(col("record_type") == FORECAST, revenue),
    }
    grain = lit(["series", "vertical", "channel", "total"])[grouping_id().cast("int")]
    return (
        forecast_df.groupBy(*SERIES)
        .agg(*(total(amount).alias(name) for name, amount in amounts.items()))
        .cube(*SERIES)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in amounts))
        .select("grain", *SERIES, *amounts)
    )


def cumulative_month_curve(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return cumulative revenue and cost per series for every day of the month, across actuals and forecast."""
    tables = Tables(spark, data_dir)
    daily_df = extract(tables.facts, run_day, REVENUE_AND_COST)
    anchor = lit(anchor_date(daily_df)).cast("date")
    forecast_df = forecast_month(
        daily_df, tables.holidays, SERIES, REVENUE_AND_COST, placeholders=False
    )
    month_dates = sequence(trunc(anchor, "month"), last_day(anchor))
    cumulative_window = Window.partitionBy(*SERIES).orderBy("day_date")
    return fill_slots(
        forecast_df, SERIES, "day_date", month_dates, REVENUE_AND_COST
    ).select(
        *SERIES,
        "day_date",
        record_type(col("day_date"), anchor).alias("record_type"),
        "revenue",
        *(
            F.sum(name).over(cumulative_window).alias(f"running_{name}")
            for name in REVENUE_AND_COST
        ),
    )


def period_comparison(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compare each series' projected revenue with the prior month and the same month of the prior year."""
    tables = Tables(spark, data_dir)
    weighted_df, anchor = with_month_weight(
        covered_facts(tables.facts, REVENUE), tables.holidays, run_day
    )
    in_month_to_date = DayRange(anchor.replace(day=1), anchor).contains("day_date")
    in_prior_month, in_prior_year_month = (
        DayRange.month_of(anchor, -lag).contains("day_date") for lag in (1, 12)
    )
    period_filters = {
        "month_to_date": in_month_to_date,
        "prior_month": in_prior_month,
        "prior_month_to_date": in_prior_month & (dayofmonth("day_date") <= anchor.day),
        "prior_year_month": in_prior_year_month,
    }
    revenue = col("revenue")
    projected = col("projected")
    return (
        weighted_df.filter(in_month_to_date | in_prior_month | in_prior_year_month)
        .groupBy(*SERIES)
        .agg(
            total(revenue * col("weight")).alias("projected"),
            *(
                sum_money(when(in_period, revenue)).alias(name)
                for name, in_period in period_filters.items()
            ),
            bool_or(col("weight").isNotNull() | ~in_month_to_date).alias("is_compared"),
        )
        .filter("is_compared")
        .drop("is_compared")
        .withColumn("vs_prior_month", safe_ratio(projected, col("prior_month")))
        .withColumn("vs_prior_year", safe_ratio(projected, col("prior_year_month")))
    )


def top_margin_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    n_places: int = 10,
) -> DataFrame:
    """Return each vertical's channels with the largest projected month-over-month margin increases and decreases.

    Spark applies the limit on ``place`` before the ranking shuffle, so a large vertical does not cause skew.
    """
    tables = Tables(spark, data_dir)
    weighted_df, anchor = with_month_weight(
        covered_facts(tables.facts, REVENUE_AND_COST), tables.holidays, run_day
    )
    prior_month = DayRange.month_of(anchor, -1)
    margin = col("revenue") - col("cost")
    change = col("margin_change")
    rank_window = Window.partitionBy("vertical", "direction").orderBy(
        round_for_comparison(F.abs(change)).desc(), "media_channel"
    )
    return (
        weighted_df.filter(DayRange(prior_month.first, anchor).contains("day_date"))
        .groupBy(*SERIES)
        .agg(
            round_for_comparison(total(margin * col("weight"))).alias(
                "projected_margin"
            ),
            sum_money(when(prior_month.contains("day_date"), margin)).alias(
                "prior_margin"
            ),
        )
        .withColumn("margin_change", col("projected_margin") - col("prior_margin"))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "UP").otherwise("DOWN"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n_places)
        .select(
            "vertical",
            "direction",
            "place",
            "media_channel",
            "projected_margin",
            "prior_margin",
            change,
        )
    )


def month_target_pacing(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compare each vertical's projected revenue with its monthly budget and compute the required daily run rate.

    ``status`` is ``NO_BUDGET``, ``REACHED`` (booked revenue meets the budget), ``ON_TRACK`` (projected revenue
    meets the budget) or ``BEHIND``.
    """
    tables = Tables(spark, data_dir)
    daily_df = materialize(
        extract(tables.facts, run_day, REVENUE, ["vertical"]), "vertical-days"
    )
    anchor = lit(anchor_date(daily_df)).cast("date")
    month_start = trunc(anchor, "month")
    month_end = last_day(anchor)
    revenue, budget, booked, projected = map(
        col, ["revenue", "budget", "booked", "projected"]
    )

    forecast_df = forecast_month(
        daily_df, tables.holidays, ["vertical"], REVENUE, placeholders=False
    )
    booked_df = daily_df.filter(col("day_date") >= month_start).select(
        "vertical", revenue.alias("booked")
    )
    budgets_df = filter_covered_verticals(
        tables.budgets.filter(col("budget_month").between(month_start, month_end))
    )
    totals_df = (
        forecast_df.unionByName(booked_df, allowMissingColumns=True)
        .unionByName(
            budgets_df.select(
                clean_vertical(col("vertical")).alias("vertical"), "amount"
            ),
            True,
        )
        .groupBy("vertical")
        .agg(
            when(count("amount") > 0, sum_money("amount")).alias("budget"),
            sum_money(booked).alias("booked"),
            total(revenue).alias("projected"),
            total(when(col("record_type") == FORECAST, revenue)).alias("ahead"),
        )
    )
    gap = round_for_comparison(projected - budget)
    days_left = datediff(month_end, anchor)
    remaining_target = when(booked >= budget, 0).otherwise(budget - booked)
    status = (
        when(budget.isNull(), "NO_BUDGET")
        .when(booked >= budget, "REACHED")
        .when(gap >= 0, "ON_TRACK")
        .otherwise("BEHIND")
    )
    return totals_df.select(
        "vertical",
        budget,
        booked,
        projected,
        gap.alias("gap"),
        safe_ratio(projected, budget).alias("attainment"),
        days_left.alias("days_left"),
        safe_ratio(col("ahead"), days_left).alias("projected_daily"),
        safe_ratio(remaining_target, days_left).alias("needed_daily"),
        status.alias("status"),
    )


def sampled_forecast_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    rate: float = 0.1,
) -> DataFrame:
    """Estimate each vertical's projected month revenue from a sample of the facts, with a standard error.

    Rows are sampled by a hash of their ID, file name and row index. Duplicates are therefore sampled independently
    without a shuffle, and the same files produce the same sample regardless of how Spark partitions them.
    """
    tables = Tables(spark, data_dir)
    hash_fraction = shiftrightunsigned(
        xxhash64("fact_id", "_metadata.file_name", "_metadata.row_index"), 11
    ) / float(2**53)
    recent_df = trailing_days(
        covered_facts(
            tables.facts.withColumn("is_chosen", hash_fraction < rate), REVENUE
        ),
        run_day,
    )
    weights_df = compute_source_weights(anchor_days(recent_df), tables.holidays)
    contribution = when(col("is_chosen"), col("revenue") * col("weight"))
    return (
        recent_df.join(broadcast(weights_df), "day_date")
        .groupBy("vertical")
        .agg(
            count("*").alias("n_facts"),
            count_if("is_chosen").alias("n_sampled"),
            (total(contribution) / rate).alias("estimate"),
            (sqrt(total(contribution * contribution) * (1 - rate)) / rate).alias(
                "std_error"
            ),
        )
    )
