"""Holiday adjustments.

A calendar assigns each date a ``modifier``: the expected fraction of a normal day's volume. The ``softener`` column
applies it to a projected day. The ``magnifier`` column, its reciprocal, removes a source day's holiday effect.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    get,
    lit,
    sort_array,
    try_divide,
    when,
)

from monthcast.functions.dates import parse_us_date

# A calendar is stale when it has fewer future dates than this.
HORIZON_ENTRIES = 8


def is_valid_modifier(modifier: Column) -> Column:
    """Check that the modifier is positive and finite. Spark orders NaN above infinity, so NaN is also rejected."""
    return (modifier > 0) & (modifier < float("inf"))


def calendar_horizon(day: Column, n_entries: int = HORIZON_ENTRIES) -> Column:
    """Return an aggregate for the date a calendar becomes stale, or null if it has too few distinct dates."""
    return get(sort_array(collect_set(day), asc=False), n_entries - 1)


def holiday_modifiers(calendar: DataFrame) -> DataFrame:
    """Deduplicate a manually maintained calendar to one ``modifier`` per ``day_date``.

    Duplicate dates resolve to their smallest valid modifier. Dates without a valid modifier default to 1.
    """
    modifier = col("holiday_pct_modifier")
    return (
        calendar.groupBy(parse_us_date(col("day_date")).alias("day_date"))
        .agg(
            coalesce(
                F.min(when(is_valid_modifier(modifier), modifier)), lit(1.0)
            ).alias("modifier")
        )
        .filter(col("day_date").isNotNull())
    )


def holidays_of(spark: SparkSession, modifiers: Mapping[date, float]) -> DataFrame:
    """Create a holidays DataFrame from a date-to-modifier mapping. An empty mapping means no holidays."""
    modifier_map = create_map(
        *(lit(item) for entry in modifiers.items() for item in entry)
    )
    exploded = explode(modifier_map.cast("map<date,double>")).alias(
        "day_date", "modifier"
    )
    return spark.range(1, numPartitions=1).select(exploded)


def with_modifier(
    df: DataFrame,
    holidays: DataFrame,
    day: str = "day_date",
    name: str = "modifier",
    flag: str | None = None,
) -> DataFrame:
    """Add the modifier for each row's ``day``, defaulting to 1. ``flag`` names an optional holiday indicator column.

    The modifiers are broadcast. Their size is bounded by twelve bytes per date with a four-digit year,
    regardless of the input size.
    """
    lookup = holidays.select(
        col("day_date").alias("listed_day"), col("modifier").alias("listed_modifier")
    )
    new_columns = {name: coalesce("listed_modifier", lit(1.0))}
    if flag:
        new_columns[flag] = col("listed_day").isNotNull()
    joined = df.join(broadcast(lookup), col(day) == col("listed_day"), "left")
    return joined.withColumns(new_columns).drop("listed_day", "listed_modifier")


def with_softener(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``softener``, the factor that applies the holiday effect of the row's ``day_date``."""
    return with_modifier(df, holidays, name="softener")


def with_magnifier(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``magnifier``, which removes the holiday effect of ``mapped_from``. Actuals, where that is null, get 1."""
    joined = with_modifier(df, holidays, day="mapped_from", name="magnifier")
    return joined.withColumn("magnifier", 1 / col("magnifier"))


def holiday_factor(
    softener: Column, magnifier: Column, adjust_anchor: bool = True
) -> Column:
    """Return ``softener * magnifier`` from ``anchor_day`` onward, and 1 for earlier days.

    By default, the anchor day's actuals are adjusted like a projected day. ``adjust_anchor=False`` leaves
    all actuals unchanged.
    """
    day = col("day_date")
    anchor = col("anchor_day")
    return when(
        day >= anchor if adjust_anchor else day > anchor, softener * magnifier
    ).otherwise(1.0)


def with_holiday_factor(
    projection: DataFrame, holidays: DataFrame, adjust_anchor: bool = True
) -> DataFrame:
    """Add ``softener``, ``magnifier`` and ``holiday_factor`` to projected or scheduled days."""
    factor = holiday_factor(col("softener"), col("magnifier"), adjust_anchor)
    return with_magnifier(with_softener(projection, holidays), holidays).withColumn(
        "holiday_factor", factor
    )


def scale_measures(df: DataFrame, measures: Sequence[str], factor: Column) -> DataFrame:
    """Multiply the measures by a double-typed ``factor``, which promotes them to doubles."""
    return df.withColumns({name: col(name) * factor for name in measures})


def holiday_adjustment(
    projection: DataFrame,
    holidays: DataFrame,
    measures: Sequence[str],
    adjust_anchor: bool = True,
) -> DataFrame:
    """Scale projected days down when they are holidays, and up when their source day is a holiday."""
    with_factors = with_holiday_factor(projection, holidays, adjust_anchor)
    return scale_measures(with_factors, measures, col("holiday_factor"))


def remove_holiday_effect(
    daily: DataFrame, holidays: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Divide measures by the holiday modifier to make days comparable. Adds ``modifier`` and ``is_holiday``."""
    normalized_measures = {name: try_divide(name, "modifier") for name in measures}
    return with_modifier(daily, holidays, flag="is_holiday").withColumns(
        normalized_measures
    )
