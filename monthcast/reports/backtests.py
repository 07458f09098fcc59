"""Backtests of projection accuracy over the last twelve complete months."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    last_day,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from monthcast.functions.amounts import (
    sum_columns,
    sum_cents,
    round_for_comparison,
    from_cents,
    sum_money,
    or_zero,
    safe_ratio,
    to_cents,
    total,
    sum_by_slot,
)
from monthcast.functions.dates import (
    load_deadline,
    month_position,
    source_day,
    weeks_between,
)
from monthcast.operators.extract import (
    REVENUE,
    SERIES,
    channel_revenue,
    clean_facts,
    covered_facts,
)
from monthcast.operators.holidays import with_holiday_factor
from monthcast.operators.projection import future_dates, compute_source_weights
from monthcast.periods import DEFAULT_RUN_DAY, MAX_MONTH_DAYS, DayRange
from monthcast.sources.tables import Tables

# The source week for a month's first day extends this many days into the previous month.
_LOOKBACK_DAYS = 6


def _day_index(day: str) -> Column:
    return datediff(day, "month") + _LOOKBACK_DAYS


def _with_lookback_days(months: DayRange) -> DayRange:
    return DayRange(months.first - timedelta(_LOOKBACK_DAYS), months.last)


def build_month_vectors(
    facts: DataFrame, keys: Sequence[str], months: DayRange
) -> DataFrame:
    """Build a ``cents`` array of daily revenue per key and ``month``, covering every possible source day.

    The array starts six days before the month and holds null for days without facts. This lets all of a month's
    anchors be backtested from one row, so the facts are shuffled only once.
    """
    target_months = array_distinct(
        array(
            *(
                trunc(date_add("day_date", offset), "month")
                for offset in (0, _LOOKBACK_DAYS)
            )
        )
    )
    return (
        facts.filter(_with_lookback_days(months).contains("day_date"))
        .select(*keys, "day_date", to_cents("revenue").alias("cents"))
        .withColumn("month", explode(target_months))
        .withColumn("slot", _day_index("day_date"))
        .groupBy(*keys, "month")
        .agg(
            sum_by_slot("cents", "slot", range(_LOOKBACK_DAYS + MAX_MONTH_DAYS)).alias(
                "cents"
            ),
            F.max("day_date").alias("last_seen"),
            sum_cents(F.abs("cents")).alias("turnover"),
        )
        # Force the overflow check on turnover: if the sum of absolute values fits, no sum of slots can overflow.
        .filter(col("turnover") >= 0)
        .drop("turnover")
    )


def backtest(
    facts: DataFrame,
    holidays: DataFrame,
    months: DayRange,
    series: Sequence[str] = SERIES,
) -> DataFrame:
    """Return ``projected`` and ``actual`` monthly revenue per series and anchor day in the given complete months.

    A projection is the revenue booked before the source week plus a weighted sum of that week, so no daily forecast
    rows are generated. ``in_week`` flags series with facts in the source week, and ``seen_later`` flags those with
    facts later in the month.
    """
    # One row per anchor.
    anchors = (
        compute_source_weights(
            months.to_frame(facts.sparkSession, "anchor_day"), holidays
        )
        .withColumn("age", datediff("anchor_day", "day_date"))
        .groupBy("anchor_day", trunc("anchor_day", "month").alias("month"))
        .agg(sum_by_slot("weight", "age", range(7)).alias("weights"))
        .withColumns({"slot": _day_index("anchor_day"), **month_position("anchor_day")})
    )
    # prefix_sums[n] is the revenue of the month's first n days.
    prefix_sums = aggregate(
        F.slice("cents", _LOOKBACK_DAYS + 1, MAX_MONTH_DAYS),
        lit([0]).cast("array<bigint>"),
        lambda acc, cents: array_append(acc, element_at(acc, -1) + or_zero(cents)),
    )
    cents_before_week = col("running")[greatest(col("days_elapsed") - 7, lit(0))]
    source_week = [col("cents")[col("slot") - age] for age in range(7)]
    weighted_week_cents = sum_columns(
        cents * col("weights")[age] for age, cents in enumerate(source_week)
    )
    return (
        build_month_vectors(facts, series, months)
        .withColumn("running", prefix_sums)
        .withColumn("actual", from_cents(element_at("running", -1)))
        .join(broadcast(anchors), "month")
        .filter(col("last_seen") >= least("month", date_sub("anchor_day", 6)))
        .select(
            "anchor_day",
            *series,
            "days_left",
            ((cents_before_week + weighted_week_cents) / 100).alias("projected"),
            "actual",
            coalesce(*source_week).isNotNull().alias("in_week"),
            (col("last_seen") > col("anchor_day")).alias("seen_later"),
        )
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Backtest the projection against monthly actuals from every day of the last twelve complete months."""
    tables = Tables(spark, data_dir)
    results = backtest(
        covered_facts(tables.facts, REVENUE),
        tables.holidays,
        DayRange.months_before(run_day),
    )
    return results.drop("in_week", "seen_later").withColumn(
        "ratio", try_divide("projected", "actual")
    )


def compute_late_revenue(
    facts: DataFrame, holidays: DataFrame, months: DayRange
) -> DataFrame:
    """Compute ``late_facts`` per anchor and vertical: projected revenue from facts that missed the anchor's deadline."""
    load_day = col("loaded_at").cast("date")
    day_before_load = date_sub(load_day, 1)
    first_anchor = when(
        col("loaded_at") <= load_deadline(day_before_load), day_before_load
    ).otherwise(load_day)
    # Fewer than forty rows per anchor.
    weights = compute_source_weights(
        months.to_frame(facts.sparkSession, "anchor_day"), holidays
    )
    return (
        facts.filter(
            _with_lookback_days(months).contains("day_date")
            & (col("loaded_at") > load_deadline("day_date"))
        )
        .groupBy("vertical", "day_date", first_anchor.alias("first_anchor"))
        .agg(sum_money("revenue").alias("revenue"))
        .join(broadcast(weights), "day_date")
        .filter(col("anchor_day") < col("first_anchor"))
        .groupBy("anchor_day", "vertical")
        .agg(F.sum(col("revenue") * col("weight")).alias("late_facts"))
    )


def forecast_miss_attribution(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Decompose the forecast error of each past anchor and vertical into four additive components.

    ``late_facts`` is the error from facts not yet loaded at run time. The rest is attributed to campaigns that
    ``started`` after the source week, ``stopped`` by the end of it, or were ``continuing``.
    """
    tables = Tables(spark, data_dir)
    months = DayRange.months_before(run_day)
    facts = covered_facts(tables.facts, REVENUE)
    in_week = col("in_week")
    seen_later = col("seen_later")
    error = col("actual") - col("projected")
    started = seen_later & ~in_week
    stopped = in_week & ~seen_later & (col("days_left") > 0)
    causes = {"started": started, "stopped": stopped, "continuing": ~started & ~stopped}
    return (
        backtest(facts, tables.holidays, months, ["vertical", "campaign_id"])
        .groupBy("anchor_day", "vertical")
        .agg(
            F.sum("projected").alias("with_all_facts"),
            *(
                total(when(condition, error)).alias(name)
                for name, condition in causes.items()
            ),
            sum_money("actual").alias("actual"),
        )
        .join(
            compute_late_revenue(facts, tables.holidays, months),
            ["anchor_day", "vertical"],
            "left",
        )
        .fillna(0.0, ["late_facts"])
        .withColumn("projected", col("with_all_facts") - col("late_facts"))
        .withColumns(
            {
                name: round_for_comparison(name)
                for name in ("projected", "late_facts", *causes)
            }
        )
        .select("anchor_day", "vertical", "projected", "late_facts", *causes, "actual")
    )


def forecast_error_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    accuracy: int = 1000,
) -> DataFrame:
    """Return the multipliers for a projection's 80% prediction interval, per vertical and days left.

    They are quantiles of actual / projected revenue in the backtest, with a rank error of ``1 / accuracy``.
    """
    factors = percentile_approx(
        col("actual") / col("projected"), [0.1, 0.5, 0.9], accuracy
    )
    return (
        forecast_backtest(spark, data_dir, run_day=run_day)
        .filter(round_for_comparison("projected") > 0)
        .groupBy("vertical", "days_left")
        .agg(
            count("*").alias("n_cases"),
            *(
                factors[i].alias(f"{name}_factor")
                for i, name in enumerate(["low", "mid", "high"])
            ),
        )
    )


def compute_day_mapping_errors(
    facts: DataFrame, holidays: DataFrame, months: DayRange
) -> DataFrame:
    """Compute forecast errors for each source-to-target day mapping, summed across campaigns.

    Up to seven anchors share a mapping, so it is scored once and ``horizons`` lists their forecast horizons in days.
    """
    holiday_involved = (col("softener") != 1) | (col("magnifier") != 1)
    # At most five rows per target day: one for each earlier week it can be mapped from.
    day_mappings = (
        with_holiday_factor(
            future_dates(months.to_frame(facts.sparkSession, "anchor_day")), holidays
        )
        .withColumns(
            {
                "month": trunc("anchor_day", "month"),
                "holiday_involved": holiday_involved,
            }
        )
        .withColumns(
            {"target": _day_index("day_date"), "source": _day_index("mapped_from")}
        )
        .groupBy("month", "target", "source", "holiday_factor", "holiday_involved")
        .agg(collect_list(datediff("day_date", "anchor_day")).alias("horizons"))
    )
    target_cents, source_cents = (
        col("cents")[col(slot)] for slot in ("target", "source")
    )
    actual = or_zero(target_cents)
    unadjusted = or_zero(source_cents)
    projected = unadjusted * col("holiday_factor")
    return (
        build_month_vectors(facts, ["campaign_id"], months)
        .join(broadcast(day_mappings), "month")
        .filter(target_cents.isNotNull() | source_cents.isNotNull())
        .groupBy("month", "target", "source")
        .agg(
            count("*").alias("n_cases"),
            from_cents(sum_cents(actual)).alias("actual"),
            from_cents(sum_cents(F.abs(actual))).alias("abs_actual"),
            (F.sum(projected) / 100).alias("projected"),
            (F.sum(F.abs(projected - actual)) / 100).alias("abs_error"),
            from_cents(sum_cents(F.abs(unadjusted - actual))).alias(
                "abs_error_unadjusted"
            ),
        )
        .join(broadcast(day_mappings), ["month", "target", "source"])
    )


def forecast_error_by_horizon(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Aggregate daily campaign-level error by forecast horizon, with and without the holiday adjustment."""
    tables = Tables(spark, data_dir)
    return (
        compute_day_mapping_errors(
            clean_facts(tables.facts, REVENUE),
            tables.holidays,
            DayRange.months_before(run_day),
        )
        .withColumn("days_ahead", explode("horizons"))
        .groupBy("days_ahead", "holiday_involved")
        .agg(
            F.sum("n_cases").alias("n_cases"),
            sum_money("actual").alias("actual"),
            F.sum("projected").alias("projected"),
            F.sum("abs_error").alias("abs_error"),
            sum_money("abs_error_unadjusted").alias("abs_error_unadjusted"),
            safe_ratio(F.sum("abs_error"), F.sum("abs_actual")).alias("error_share"),
        )
    )


def predict_by_method(daily_revenue: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return each method's rest-of-month prediction and the ``actual`` revenue, per channel and anchor.

    A channel with no facts in any anchor's date range gets one row of zeros with a null anchor.
    """
    day = col("day_date")
    anchor = col("anchor_day")
    revenue = col("revenue")
    month_start = trunc(anchor, "month")
    age = datediff(anchor, day)
    # Fewer than sixty rows per anchor.
    anchor_date_spine = anchors.withColumn(
        "day_date",
        explode(sequence(least(month_start, date_sub(anchor, 27)), last_day(anchor))),
    )
    projected_revenue = revenue * weeks_between(
        last_day(anchor), source_day(day, anchor)
    ).cast("decimal(1,0)")
    position = month_position(anchor)
    month_to_date = total(when(day.between(month_start, anchor), revenue)).cast(
        "double"
    )
    return (
        daily_revenue.join(broadcast(anchor_date_spine), "day_date", "left")
        .groupBy("media_channel", "anchor_day")
        .agg(
            total(when(age.between(0, 6), projected_revenue))
            .cast("double")
            .alias("last_week"),
            (
                total(when(age.between(0, 27), projected_revenue)).cast("double") / 4
            ).alias("four_weeks"),
            or_zero(
                month_to_date / position["days_elapsed"] * position["days_left"]
            ).alias("daily_average"),
            sum_money(when(day > anchor, revenue)).alias("actual"),
        )
    )


def best_method_per_channel(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    n_months: int = 12,
) -> DataFrame:
    """Forecast the rest of the month for each channel using the method with the lowest backtest error.

    Methods are scored from the same day of previous months. Ties are broken in this order: ``last_week``,
    ``four_weeks`` (weekday means), ``daily_average``.
    """
    current_anchor = lit(run_day - timedelta(1))
    anchors = spark.range(n_months + 1, numPartitions=1).select(
        add_months(current_anchor, -col("id").cast("int")).alias("anchor_day")
    )
    candidates = []
    for priority, method in enumerate(["last_week", "four_weeks", "daily_average"]):
        error = total(
            when(col("anchor_day") < current_anchor, F.abs(col(method) - col("actual")))
        )
        candidates.append(
            struct(
                round_for_comparison(error).alias("rounded_error"),
                lit(priority).alias("place"),
                lit(method).alias("best_method"),
                error.alias("total_error"),
                total(when(col("anchor_day") == current_anchor, col(method))).alias(
                    "rest_of_month"
                ),
            )
        )
    return (
        predict_by_method(channel_revenue(Tables(spark, data_dir).facts), anchors)
        .groupBy("media_channel")
        .agg(least(*candidates).alias("best"))
        .select(
            "media_channel",
            "best.best_method",
            "best.total_error",
            "best.rest_of_month",
        )
    )
