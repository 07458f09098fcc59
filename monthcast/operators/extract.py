"""Business definitions for the revenue fact table: measures, series dimensions and the standard extract."""

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from monthcast.functions.dates import timestamp_ntz_literal
from monthcast.functions.labels import blank_to_sentinel, canonical_labels
from monthcast.operators.rollup import (
    derive_measures,
    daily_rollup,
    filter_by_pattern,
    trailing_days,
)

SERIES = ("vertical", "media_channel")

# The fact columns that make up each measure.
COMPONENTS = {
    "call_cost": ("call_cost_media", "call_cost_center"),
    "call_revenue": ("call_revenue_net", "call_revenue_center"),
    "click_cost": (
        "click_cost_media",
        "click_cost_cpa",
        "click_cost_ppc",
        "click_cost_cpc",
        "click_cost_display",
    ),
    "click_revenue": (
        "click_revenue_net",
        "click_revenue_cpa",
        "click_revenue_cpc",
        "click_revenue_display",
    ),
    "lead_cost": ("lead_cost_commission",),
    "lead_revenue": ("lead_revenue_net",),
}
MEASURES = tuple(COMPONENTS)
REVENUE_MEASURES = ("call_revenue", "click_revenue", "lead_revenue")
COST_MEASURES = ("call_cost", "click_cost", "lead_cost")
AMOUNT_COLUMNS = tuple(column for columns in COMPONENTS.values() for column in columns)

# Reports can also request ``revenue`` and ``cost``, each the sum of three measures.
REVENUE = ("revenue",)
REVENUE_AND_COST = ("revenue", "cost")
_AMOUNT_COMPONENTS = COMPONENTS | {
    "revenue": tuple(
        column for measure in REVENUE_MEASURES for column in COMPONENTS[measure]
    ),
    "cost": tuple(
        column for measure in COST_MEASURES for column in COMPONENTS[measure]
    ),
}

# The forecast covers the verticals whose raw label contains this keyword.
COVERED_VERTICAL_KEYWORD = "Insurance"

# Maps alternate spellings of verticals to their canonical labels.
VERTICAL_ALIASES = {
    "Auto Insurance": "Insurance, Auto",
    "Home Insurance": "Insurance, Home",
    "Motorcycle Insurance": "Insurance, Motorcycle",
    "Small Business Insurance": "Insurance, Small Business",
    "Health Insurance": "Insurance, Health",
    "Life Insurance": "Insurance, Life",
}

# Limits aggregation state to tens of megabytes per task, even if every fact has a distinct campaign and day.
FACTS_PER_TASK = 500_000


def clean_vertical(vertical: Column) -> Column:
    return canonical_labels(blank_to_sentinel(vertical), VERTICAL_ALIASES)


def facts_as_of(facts: DataFrame, as_of_ts: datetime) -> DataFrame:
    """Return the facts loaded at or before ``as_of_ts``."""
    return facts.filter(col("loaded_at") <= timestamp_ntz_literal(as_of_ts))


def deduplicate_deliveries(facts: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per ``fact_id``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("fact_id").orderBy("loaded_at"))
    return facts.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def clean_facts(facts: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Normalize labels and add ``day_date`` and the requested measures, without filtering any facts."""
    normalized = facts.withColumns(
        {
            "day_date": col("created_day"),
            "vertical": clean_vertical(col("vertical")),
            "media_channel": blank_to_sentinel(col("media_channel")),
        }
    )
    return derive_measures(
        normalized, {name: _AMOUNT_COMPONENTS[name] for name in measures}
    )


def filter_covered_verticals(df: DataFrame) -> DataFrame:
    """Keep rows whose raw vertical label is covered by the forecast."""
    return filter_by_pattern(df, "vertical", f"%{COVERED_VERTICAL_KEYWORD}%")


def covered_facts(facts: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return cleaned facts for the covered verticals, excluding those with a null date."""
    return clean_facts(
        filter_covered_verticals(facts).filter(col("created_day").isNotNull()), measures
    )


def extract(
    facts: DataFrame,
    run_day: date,
    measures: Sequence[str] = MEASURES,
    dimensions: Sequence[str] = SERIES,
) -> DataFrame:
    """Build the standard extract: the covered verticals' last 32 days, aggregated by day and series."""
    return daily_rollup(
        trailing_days(covered_facts(facts, measures), run_day), dimensions, measures
    )


def extract_history(
    facts: DataFrame,
    run_day: date,
    measures: Sequence[str] = MEASURES,
    dimensions: Sequence[str] = SERIES,
) -> DataFrame:
    """Like ``extract``, but with every day before the run day."""
    return daily_rollup(
        covered_facts(facts, measures).filter(col("day_date") < run_day),
        dimensions,
        measures,
    )


def campaign_facts(facts: DataFrame) -> DataFrame:
    """Return cleaned facts with a non-null ``campaign_id`` across all verticals, with ``revenue`` added."""
    return clean_facts(facts.filter(col("campaign_id").isNotNull()), REVENUE)


def campaign_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by day and non-null campaign. Date filters are still pushed down to the scan.

    A campaign has about one fact per day, so map-side aggregation would buffer a sum for nearly every fact.
    Instead, the facts are counted and repartitioned to about ``FACTS_PER_TASK`` per task, regardless of table size.
    Partitioning by campaign and month lets later per-campaign aggregations reduce rows before their own shuffle.
    """
    n_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(facts.count() / FACTS_PER_TASK),
    )
    keys = ["campaign_id", "month"]
    partitioned = (
        campaign_facts(facts)
        .withColumn("month", trunc("day_date", "month"))
        .repartition(n_partitions, *keys)
    )
    return daily_rollup(partitioned, keys, REVENUE).drop("month")


def channel_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by day and channel across all verticals. Date filters are still pushed down to the scan."""
    return daily_rollup(clean_facts(facts, REVENUE), ["media_channel"], REVENUE)
