"""Parse the daily text feeds delivered by other business units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from monthcast.functions.amounts import MISSING_AMOUNTS, sum_columns, parse_amount
from monthcast.operators.extract import MEASURES
from monthcast.operators.frames import lower_case_columns
from monthcast.operators.rollup import bind_date_column


def parse_feed_rows(
    raw_df: DataFrame,
    date_column: str = "created_day",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Parse the date and measures of each feed row, matching column names case-insensitively.

    Unparseable values become null. ``n_bad_amounts`` counts the measures that were present but unparseable,
    and the ``delivered`` struct preserves the raw strings.
    """
    df = lower_case_columns(raw_df)
    date_column = date_column.lower()
    measures = [name.lower() for name in measures]
    if missing := [name for name in (date_column, *measures) if name not in df.columns]:
        raise ValueError(f"the feed lacks the columns {', '.join(missing)}")
    raw_values = col("delivered")
    parse_error_flags = [
        col(name).isNull() & ~raw_values[name].isin(*MISSING_AMOUNTS)
        for name in measures
    ]
    return (
        bind_date_column(
            df.withColumn("delivered", struct(date_column, *measures)), date_column
        )
        .withColumns({name: parse_amount(col(name)) for name in measures})
        .withColumn(
            "n_bad_amounts", sum_columns(flag.cast("int") for flag in parse_error_flags)
        )
    )


def filter_valid_dates(parsed_df: DataFrame) -> DataFrame:
    """Keep the parsed rows with a valid date. Only these are used for completeness checks and forecasting."""
    return parsed_df.filter(col("day_date").isNotNull())
