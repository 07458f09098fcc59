"""Reconcile projected month totals against independently computed control totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from monthcast.functions.amounts import round_to_tens, total
from monthcast.operators.frames import stack


def sum_by_dimensions(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per key, excluding rows with a null key, such as placeholders."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in measures))
    )


def reconcile(
    forecast: DataFrame,
    control: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compare totals rounded to the nearest ten, returning one row per measure for each key on either side.

    ``status`` is ``MATCH`` or ``DIFFERENT``, or ``NO_CONTROL`` or ``NO_FORECAST`` if one side is missing the key.
    """

    def compute_rounded_totals(df: DataFrame, alias: str) -> DataFrame:
        rounded = struct(*(round_to_tens(col(name)).alias(name) for name in measures))
        return sum_by_dimensions(df, keys, measures).select(*keys, rounded.alias(alias))

    joined = compute_rounded_totals(forecast, "projected").join(
        compute_rounded_totals(control, "control"), list(keys), "full"
    )
    per_measure = [
        {
            "measure_name": lit(name),
            "projected_tens": col("projected")[name],
            "control_tens": col("control")[name],
        }
        for name in measures
    ]
    projected = col("projected_tens")
    expected = col("control_tens")
    status = (
        when(expected.isNull(), "NO_CONTROL")
        .when(projected.isNull(), "NO_FORECAST")
        .when(projected == expected, "MATCH")
        .otherwise("DIFFERENT")
    )
    return stack(joined, keys, per_measure).withColumn("status", status)


def summarize_reconciliation(
    reconciled: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the number of totals compared, the mismatch count and an ``all_match`` flag for each input."""
    n_mismatches = count_if(col("status") != "MATCH")
    return reconciled.groupBy(*by).agg(
        count("*").alias("n_totals"),
        n_mismatches.alias("n_mismatches"),
        (n_mismatches == 0).alias("all_match"),
    )
