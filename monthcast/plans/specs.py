"""Validate user-defined job specs against the shared fact table and run forecasts for the valid ones."""

import re
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    explode_outer,
    lit,
    split,
    transform,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType

from monthcast.operators.extract import COMPONENTS
from monthcast.operators.findings import ERROR, WARN, row_and_null_counts
from monthcast.operators.frames import empty_frame, stack
from monthcast.operators.projection import forecast_month
from monthcast.operators.rollup import (
    DATE_TYPES,
    derive_measures,
    bind_date_column,
    cast_measures,
    get_column_types,
    daily_rollup,
    trailing_days,
)
from monthcast.periods import DEFAULT_RUN_DAY
from monthcast.session import run_concurrently
from monthcast.sinks.versioned import publish_table
from monthcast.sources.tables import Tables
from monthcast.spec import JobSpec
from monthcast.storage import new_temp_path

LIST_FIELDS = ("dimension_list", "measure_list")
NAME_FIELDS = ("date_col_name", "target_table")

LONG_FORECAST_SCHEMA = (
    "spec_id bigint, day_date date, mapped_from date, record_type string, "
    "dimension_values array<string>, measure_name string, amount double"
)


def build_spec_source(tables: Tables) -> DataFrame:
    """Return the columns a spec can reference: the fact files' physical columns and the six derived measures."""
    return derive_measures(tables.read("revenue_facts"), COMPONENTS)


def explode_spec_fields(specs_df: DataFrame) -> DataFrame:
    """Return one row per spec, ``field`` and distinct normalized name. An empty field yields a null name."""

    def normalize_names(names: Column) -> Column:
        return array_distinct(
            F.filter(transform(names, lambda n: upper(trim(n))), lambda n: n != "")
        )

    field_arrays = {name: split(name, ",") for name in LIST_FIELDS} | {
        name: array(name) for name in NAME_FIELDS
    }
    fields_df = stack(
        specs_df,
        ["spec_id"],
        [
            {"field": lit(f), "names": normalize_names(n)}
            for f, n in field_arrays.items()
        ],
    )
    return fields_df.select("spec_id", "field", explode_outer("names").alias("name"))


def validate_specs(specs_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Validate each spec against the source schema and return the violations. No source rows are read."""
    column_types = {
        name.upper(): dtype for name, dtype in get_column_types(source_df).items()
    }
    field, name = col("field"), col("name")

    def lacks_column_of_type(allowed_types: type | tuple[type, ...]) -> Column:
        return ~name.isin(
            [
                column
                for column, dtype in column_types.items()
                if isinstance(dtype, allowed_types)
            ]
        )

    error = (
        when(name.isNull(), "empty_field")
        .when(
            (field == "dimension_list") & lacks_column_of_type(DataType),
            "missing_dimension",
        )
        .when(
            (field == "measure_list") & lacks_column_of_type(DataType),
            "missing_measure",
        )
        .when(
            (field == "date_col_name") & lacks_column_of_type(DATE_TYPES),
            "bad_date_column",
        )
    )
    warning = when(
        (field == "measure_list") & lacks_column_of_type(NumericType),
        "non_numeric_measure",
    ).when((field == "target_table") & ~name.contains("."), "unqualified_table")
    return (
        explode_spec_fields(specs_df)
        .select(
            "spec_id",
            coalesce(error, warning).alias("check_name"),
            coalesce(name, field).alias("subject"),
            when(error.isNotNull(), ERROR).otherwise(WARN).alias("severity"),
        )
        .filter(col("check_name").isNotNull())
    )


def check_null_dimensions(specs_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return a warning for each dimension containing nulls. Referenced columns are scanned once for all specs."""
    is_source_column = col("name").isin(
        [column.upper() for column in source_df.columns]
    )
    dimensions_df = explode_spec_fields(specs_df).filter(
        (col("field") == "dimension_list") & is_source_column
    )
    columns = sorted(dimensions_df.agg(collect_set("name")).first()[0])
    null_count_map = create_map(
        *(item for name in columns for item in (lit(name), col(f"null_{name}")))
    )
    null_counts_df = row_and_null_counts(source_df, columns).select(
        explode(null_count_map.cast("map<string,bigint>")).alias("name", "null_rows")
    )
    # Safe to broadcast: at most one row per source column.
    columns_with_nulls_df = broadcast(null_counts_df.filter(col("null_rows") > 0))
    return dimensions_df.join(columns_with_nulls_df, "name").select(
        "spec_id",
        lit("null_dimension").alias("check_name"),
        col("name").alias("subject"),
        lit(WARN).alias("severity"),
        "null_rows",
    )


def collect_valid_specs(
    specs_df: DataFrame, source_df: DataFrame
) -> dict[int, JobSpec]:
    """Collect error-free specs to the driver, keyed by ID, since each one configures a separate query plan."""
    errors_df = validate_specs(specs_df, source_df).filter(col("severity") == ERROR)
    valid_df = specs_df.join(errors_df, "spec_id", "left_anti").select(
        "spec_id", *LIST_FIELDS, *NAME_FIELDS
    )
    return {
        spec_id: JobSpec.from_text(*fields) for spec_id, *fields in valid_df.collect()
    }


def resolve_measure_columns(spec: JobSpec) -> dict[str, str]:
    """Map each measure to its output column, adding a ``_total`` suffix if it collides with a dimension."""
    return {
        name: f"{name}_total" if name in spec.dimensions else name
        for name in spec.measures
    }


def forecast_spec(
    source_df: DataFrame, holidays_df: DataFrame, spec: JobSpec, run_day: date
) -> DataFrame:
    """Aggregate the last 32 days according to the spec and forecast the month. Non-numeric measures count as 0."""
    column_types = get_column_types(source_df)
    output_names = resolve_measure_columns(spec)
    measure_exprs = {
        output_name: (
            col(name) if isinstance(column_types[name], NumericType) else lit(0)
        )
        for name, output_name in output_names.items()
    }
    recent_df = trailing_days(
        bind_date_column(source_df, spec.date_column), run_day
    ).withColumns(measure_exprs)
    daily_df = daily_rollup(
        cast_measures(recent_df, list(measure_exprs)),
        spec.dimensions,
        list(measure_exprs),
    )
    return forecast_month(daily_df, holidays_df, spec.dimensions, list(measure_exprs))


def unpivot_forecast(forecast_df: DataFrame, spec_id: int, spec: JobSpec) -> DataFrame:
    """Unpivot to one row per measure, with dimensions as a string array, so all specs share one schema."""
    dimension_values = array(*(col(name).cast("string") for name in spec.dimensions))
    wide_df = forecast_df.withColumns(
        {"spec_id": lit(spec_id).cast("bigint"), "dimension_values": dimension_values}
    )
    measure_exprs = [
        {"measure_name": lit(name.upper()), "amount": col(output_name)}
        for name, output_name in resolve_measure_columns(spec).items()
    ]
    return stack(
        wide_df,
        ["spec_id", "day_date", "mapped_from", "record_type", "dimension_values"],
        measure_exprs,
    )


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every job spec against the fact table's schema and data. Specs with no issues produce no rows."""
    tables = Tables(spark, data_dir)
    specs_df = tables.job_specs
    source_df = build_spec_source(tables)
    return validate_specs(specs_df, source_df).unionByName(
        check_null_dimensions(specs_df, source_df), allowMissingColumns=True
    )


def spec_driven_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each valid spec's forecast to a separate table and return their union in long format.

    Specs run concurrently, and each scans only the columns and dates it needs.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "spec-forecasts")
    source_df = build_spec_source(tables)
    holidays_df = tables.holidays
    specs = collect_valid_specs(tables.job_specs, source_df)

    def run_spec(spec_id: int) -> DataFrame:
        spec = specs[spec_id]
        table_name = re.sub(r"[^a-z0-9_.]", "_", spec.target_table.lower())
        path = f"{output_dir}/spec-{spec_id}-{table_name:.128}"
        return unpivot_forecast(
            publish_table(forecast_spec(source_df, holidays_df, spec, run_day), path),
            spec_id,
            spec,
        )

    empty_df = empty_frame(spark, StructType.fromDDL(LONG_FORECAST_SCHEMA))
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, run_spec, specs), empty_df
    )
