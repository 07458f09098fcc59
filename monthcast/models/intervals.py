"""Month-end forecast distributions that are coherent from the campaign level up to the business total.

Quantiles are not additive, so intervals estimated separately for each level are inconsistent. Uncertainty is
instead modeled as a set of joint *scenarios*. Each replays the projection errors from one past week across all
campaigns at once, preserving their correlation. Every level aggregates the same *leaves* (combinations of
campaign, channel and vertical), so the levels reconcile in every scenario.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    greatest,
    grouping,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from monthcast.functions.amounts import safe_ratio, total
from monthcast.operators.extract import REVENUE, clean_facts
from monthcast.operators.frames import join_null_safe, broadcast_if_fits, stack
from monthcast.operators.holidays import with_holiday_factor
from monthcast.operators.projection import build_schedule
from monthcast.periods import DEFAULT_RUN_DAY, EPOCH, DayRange, collect_epoch_days
from monthcast.sources.tables import Tables
from monthcast.storage import materialize, scratch_table

LEVELS = {"campaign": "campaign_id", "channel": "media_channel", "vertical": "vertical"}
LEAF = tuple(LEVELS.values())
PERCENTS = (10, 25, 50, 75, 90)


def scenario_day_weights(
    holidays: DataFrame, anchors: list[date], days_left: int
) -> DataFrame:
    """Return each day's weight in each scenario's ``projected`` and ``actual`` revenue over the remaining days.

    Scenario 0 is the current period. Its remaining days are not yet observed, so its ``actual`` is month-to-date.
    """
    scenario = col("scenario")
    day = col("day_date")
    anchor = col("anchor_day")
    scenario_anchors = holidays.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(anchors)).alias("scenario", "anchor_day")
    )
    first_day = when(scenario == 0, trunc(anchor, "month")).otherwise(anchor)
    schedule = with_holiday_factor(
        build_schedule(scenario_anchors, first_day, date_add(anchor, days_left)),
        holidays,
    )
    is_after_anchor = day > anchor
    null_weight = lit(None).cast("double")
    weight_rows = [
        {
            "day_date": col("source_day"),
            "projected": when(is_after_anchor, col("holiday_factor")),
            "actual": null_weight,
        },
        {
            "day_date": day,
            "projected": null_weight,
            "actual": when(is_after_anchor == (scenario > 0), 1.0),
        },
    ]
    return (
        stack(schedule, ["scenario"], weight_rows)
        .dropna(how="all", subset=["projected", "actual"])
        .groupBy("scenario", "day_date")
        .agg(total("projected").alias("projected"), total("actual").alias("actual"))
    )


def _positive_part(amount: Column) -> Column:
    return greatest(amount, lit(0.0))


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return coalesce(safe_ratio(numerator, denominator), lit(1.0))


def leaf_draws(scenario_revenue: DataFrame, n_scenarios: int) -> DataFrame:
    """Compute monthly revenue per leaf and scenario: booked revenue plus the projection times a historical ratio.

    The ratio is the leaf's actual-to-projected revenue for the scenario's week. Any growth in the leaf since then
    uses its vertical's ratio. Leaves are then rescaled to match the vertical's ratio, which, unlike the leaf
    ratios, accounts for campaigns that started or ended.
    """
    keys = ["vertical", "scenario"]
    historical = scenario_revenue.filter(col("scenario") > 0)
    current = scenario_revenue.filter(col("scenario") == 0).withColumnsRenamed(
        {"actual": "booked", "projected": "remaining"}
    )
    n_ratios = current.select("vertical").distinct().count() * n_scenarios
    ratios = historical.groupBy(*keys).agg(
        safe_ratio(F.sum("actual"), F.sum("projected")).alias("vertical_ratio")
    )

    current_projection = _positive_part(col("remaining"))
    past_projection = _positive_part(col("projected"))
    growth = _positive_part(current_projection - past_projection)
    leaf_ratio = _ratio_or_one(
        _positive_part(col("actual")) + growth * col("vertical_ratio"),
        past_projection + growth,
    )
    unscaled = (
        current.withColumn("scenario", explode(sequence(lit(1), lit(n_scenarios))))
        .transform(join_null_safe, historical, [*LEAF, "scenario"], "left")
        .join(broadcast_if_fits(ratios, n_ratios), keys, "left")
        .fillna(1.0, ["vertical_ratio"])
        .withColumn("ahead", current_projection * leaf_ratio)
    )
    scale = _ratio_or_one(
        F.sum(current_projection * col("vertical_ratio")), F.sum("ahead")
    )
    scales = unscaled.groupBy(*keys).agg(scale.alias("scale"))

    # A negative projection is a refund carried forward, so no ratio is applied to it.
    booked = col("booked")
    remaining = col("remaining")
    draw = booked + (remaining - current_projection) + col("ahead") * col("scale")
    return unscaled.join(broadcast_if_fits(scales, n_ratios), keys).select(
        *LEAF,
        "scenario",
        booked,
        (booked + remaining).alias("projected"),
        draw.alias("draw"),
    )


def _quantile(sorted_draws: Column, n_draws: int, percent: int) -> Column:
    """Return the value a new draw falls below with ``percent``% probability, interpolating between ranks."""
    rank = min(max(percent / 100 * (n_draws + 1) - 1, 0), n_draws - 1)
    lower = sorted_draws[math.floor(rank)]
    upper = sorted_draws[math.ceil(rank)]
    return lower + (upper - lower) * (rank % 1)


def sum_to_levels(draws: DataFrame, n_scenarios: int) -> DataFrame:
    """Aggregate to one row per campaign, channel and vertical, plus a total row, with ``draws`` in scenario order."""
    level = coalesce(
        *(when(grouping(key) == 0, name) for name, key in LEVELS.items()), lit("total")
    )
    draws_by_scenario = sort_array(collect_list(struct("scenario", "draw")))["draw"]
    return (
        draws.groupingSets(
            [["scenario"], *(["scenario", key] for key in LEAF)], "scenario", *LEAF
        )
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in ("booked", "projected", "draw")),
        )
        .groupBy("level", *LEAF)
        .agg(
            F.max("booked").alias("booked"),
            F.max("projected").alias("projected"),
            avg("draw").alias("mean"),
            draws_by_scenario.alias("draws"),
        )
        .withColumn("ordered", sort_array("draws"))
        .withColumns(
            {
                f"p{percent}": _quantile(col("ordered"), n_scenarios, percent)
                for percent in PERCENTS
            }
        )
        .drop("ordered")
    )


def past_anchors(epoch_days: set[int], days_left: int) -> list[date]:
    """Return the eligible past anchor dates on the same weekday as the latest of ``epoch_days``, newest first.

    An anchor needs ``days_left`` days of history after it, and a source week that is within the history and has facts.
    """
    max_day = max(epoch_days, default=0)
    min_day = min(epoch_days, default=0)
    anchors = range(max_day - 7 * math.ceil(days_left / 7), min_day + 5, -7)
    return [
        EPOCH + timedelta(anchor)
        for anchor in anchors
        if not epoch_days.isdisjoint(range(anchor - 6, anchor + 1))
    ]


def coherent_interval_forecast(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Forecast the monthly revenue distribution for every campaign, channel and vertical, and the business total.

    ``projected`` is the run-rate projection and ``draws`` holds one outcome per historical week. At each ``level``,
    these columns, ``booked`` and ``mean`` sum to the total row; ``p10`` to ``p90`` are quantiles of the draws.
    """
    tables = Tables(spark, data_dir)
    facts = clean_facts(tables.facts, REVENUE).filter(col("day_date") < run_day)
    epoch_days = collect_epoch_days(facts, "day_date")
    anchor = EPOCH + timedelta(max(epoch_days)) if epoch_days else run_day
    days_left = (DayRange.month_of(anchor).last - anchor).days
    historical_anchors = past_anchors(epoch_days, days_left)
    first_day = min(
        anchor.replace(day=1), min([anchor, *historical_anchors]) - timedelta(6)
    )
    # Small enough to broadcast: fewer than 40 rows per scenario.
    weights = broadcast(
        scenario_day_weights(tables.holidays, [anchor, *historical_anchors], days_left)
    )
    scenario_revenue = (
        facts.filter(col("day_date") >= first_day)
        .select(*LEAF, "day_date", col("revenue").cast("double"))
        .join(weights, "day_date")
        .groupBy(*LEAF, "scenario")
        .agg(
            *(
                F.sum(col("revenue") * col(name)).alias(name)
                for name in ("projected", "actual")
            )
        )
    )
    n_scenarios = max(len(historical_anchors), 1)
    with scratch_table(scenario_revenue, "interval-cases") as materialized:
        return materialize(
            sum_to_levels(leaf_draws(materialized, n_scenarios), n_scenarios),
            "intervals",
        )
