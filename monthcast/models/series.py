"""Convert short, fixed-length time series from Spark to NumPy."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct


def collect_series(
    df: DataFrame, key_col: str, slot: Column, amount_col: str
) -> DataFrame:
    """Collect each key's series into one row with parallel ``slots`` and ``amounts`` arrays.

    ``df`` must be aggregated to one row per key and slot, so that group size is bounded by the number of slots.
    """
    points = collect_list(
        struct(slot.alias("slots"), col(amount_col).cast("double").alias("amounts"))
    )
    return (
        df.groupBy(key_col)
        .agg(points.alias("points"))
        .select(key_col, "points.slots", "points.amounts")
    )


def to_dense_matrix(slots: pd.Series, amounts: pd.Series, n_slots: int) -> np.ndarray:
    """Convert a batch of ``collect_series`` output to a matrix with one series per row, zero-filling missing slots."""
    matrix = np.zeros((len(slots), n_slots))
    for row, indices, values in zip(matrix, slots, amounts):
        row[indices] = values
    return matrix
