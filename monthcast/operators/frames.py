"""Generic DataFrame helpers shared by the forecast operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructType

from monthcast.functions.amounts import or_zero

# At most tens of megabytes, assuming a few fixed-width columns per row.
MAX_BROADCAST_ROWS = 500_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def upper_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.upper() for name in df.columns))


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def fits_broadcast(n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_fits(df: DataFrame, n_rows: int | None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is known to be within the broadcast limit.

    Otherwise Spark chooses the join strategy; its sort-merge join can spill to disk and split skewed partitions.
    """
    return broadcast(df) if fits_broadcast(n_rows) else df


def counted_lookup(df: DataFrame) -> DataFrame:
    """Apply ``broadcast_if_fits`` to a cheap-to-count lookup, to avoid shuffling the large side on skewed keys."""
    return broadcast_if_fits(df, df.count())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def stack(
    df: DataFrame, id_columns: Sequence[str], row_specs: Sequence[dict[str, Column]]
) -> DataFrame:
    """Unpivot each row into one row per entry in ``row_specs``. All entries must define the same columns."""
    structs = [
        struct(*(column.alias(name) for name, column in row_spec.items()))
        for row_spec in row_specs
    ]
    return df.select(*id_columns, inline(array(*structs)))


def fill_slots(
    df: DataFrame,
    keys: Sequence[str],
    slot: str,
    slots: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Densify to one row per key and value in the ``slots`` array, zero-filling missing measures.

    ``df`` must be aggregated to one row per key and slot, so the group size is bounded by the number of slots.
    """
    entries = collect_list(struct(slot, struct(*measures)))
    return (
        df.groupBy(*keys)
        .agg(map_from_entries(entries).alias("filled"))
        .withColumn(slot, explode(slots))
        .withColumn("found", try_element_at("filled", slot))
        .select(
            *keys, slot, *(or_zero(col("found")[name]).alias(name) for name in measures)
        )
    )
