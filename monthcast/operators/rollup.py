"""Aggregate any fact table to daily grain."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, try_to_date
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from monthcast.functions.amounts import (
    COMPACT_DECIMAL_DIGITS,
    sum_columns,
    sum_money,
    sum_compact_money,
    total,
)
from monthcast.functions.dates import parse_date
from monthcast.periods import EXTRACT_DAYS, DayRange

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


def get_column_types(df: DataFrame) -> dict[str, DataType]:
    """Return data types keyed by lowercase column name, for case-insensitive lookup."""
    return {field.name.lower(): field.dataType for field in df.schema}


def bind_date_column(
    df: DataFrame, column: str, date_format: str | None = None
) -> DataFrame:
    """Add ``day_date`` from a date, timestamp or string column. Unparseable values become null.

    Strings are parsed as ``yyyy-MM-dd`` or ``M/d/yyyy``, unless ``date_format`` specifies another pattern.
    """
    if isinstance(get_column_types(df).get(column.lower()), DATE_TYPES):
        return df.withColumn("day_date", col(column).cast("date"))
    date_str = col(column).cast("string")
    return df.withColumn(
        "day_date",
        try_to_date(date_str, date_format) if date_format else parse_date(date_str),
    )


def cast_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Cast measures for summing: NaN and unparseable strings become null, and integers widen to avoid overflow."""
    types = get_column_types(df)
    cast_columns = {}
    for name in measures:
        data_type = types.get(name.lower())
        amount = col(name)
        if isinstance(data_type, DecimalType):
            cast_columns[name] = amount
        elif isinstance(data_type, IntegralType):
            cast_columns[name] = amount.cast("decimal(20,0)")
        elif isinstance(data_type, (FractionalType, StringType)):
            cast_columns[name] = nanvl(amount.try_cast("double"), lit(None))
        else:
            cast_columns[name] = amount.cast("string").try_cast("double")
    return df.withColumns(cast_columns)


def trailing_days(
    df: DataFrame, run_day: date, n_days: int = EXTRACT_DAYS
) -> DataFrame:
    """Keep the ``n_days`` days before the run day. The run day is excluded because it is still being loaded."""
    return df.filter(DayRange.before(run_day, n_days).contains("day_date"))


def filter_by_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where ``column`` matches a case-sensitive SQL ``LIKE`` pattern. Nulls never match."""
    return df.filter(col(column).like(pattern))


def derive_measures(
    df: DataFrame, components: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one column per measure by summing its component columns, treating nulls as 0."""
    return df.withColumns(
        {measure: sum_columns(columns) for measure, columns in components.items()}
    )


def build_measure_sums(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Build one sum per measure, aliased to its name. Decimals with scale 2 are summed exactly as the money type."""
    types = get_column_types(df)

    def sum_measure(name: str) -> Column:
        data_type = types.get(name.lower())
        if not (
            isinstance(data_type, DecimalType)
            and data_type.scale == 2
            and data_type.precision <= 28
        ):
            return total(name)
        return (
            sum_compact_money(name)
            if data_type.precision <= COMPACT_DECIMAL_DIGITS
            else sum_money(name)
        )

    return [sum_measure(name).alias(name) for name in measures]


def daily_rollup(
    df: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per day and series. Map-side aggregation reduces skewed series before the shuffle."""
    return df.groupBy("day_date", *dimensions).agg(*build_measure_sums(df, measures))


def sort_by_series(daily: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sort by series and then by day to make output files readable. No forecast step depends on this order."""
    return daily.orderBy(*dimensions, "day_date")
