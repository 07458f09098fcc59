"""Check whether an input has enough days of history to forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from monthcast.functions.dates import month_phase, month_position


def count_distinct_days(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-empty input with its ``anchor_day`` and exact ``distinct_days`` count."""
    return (
        daily.groupBy(*by)
        .agg(
            F.max("day_date").alias("anchor_day"),
            count_distinct("day_date").cast("int").alias("distinct_days"),
        )
        .filter(col("anchor_day").isNotNull())
    )


def history_sufficiency(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each input's anchor position within the month and whether its history is ``sufficient``.

    Anchors on days 2 to 7 require a full source week; others require as many days as have elapsed in the month.
    Dates from any month count, so this detects a short extract but not a gap in a long one.
    """
    anchor = col("anchor_day")
    phase = month_phase(anchor)
    position = month_position(anchor)
    days_needed = when(phase == "first_7_days", 7).otherwise(position["days_elapsed"])
    return count_distinct_days(daily, by).select(
        *by,
        anchor,
        phase.alias("phase"),
        *(column.alias(name) for name, column in position.items()),
        days_needed.alias("days_needed"),
        "distinct_days",
        (col("distinct_days") >= days_needed).alias("sufficient"),
    )
