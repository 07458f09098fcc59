"""Data quality checks that determine whether a run can publish.

Each returns *findings*: rows of ``check_name``, an ``observed`` value and a ``severity``. An ``ERROR``
blocks the run and a ``WARN`` does not. All findings are reported independently.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, isnan, lit, when
from pyspark.sql.types import DataType, NumericType

from monthcast.functions.amounts import total
from monthcast.functions.dates import parse_us_date
from monthcast.operators.completeness import BLOCKING_STATUSES
from monthcast.operators.frames import stack
from monthcast.operators.holidays import HORIZON_ENTRIES, is_valid_modifier
from monthcast.spec import JobSpec

OK, WARN, ERROR = "OK", "WARN", "ERROR"

# A single-row result is treated as empty: it is more likely an accidental grand total than daily history.
MIN_ROWS = 2


def _build_finding(
    name: str, observed: Column, severity: str, is_violated: Column
) -> dict[str, Column]:
    return {
        "check_name": lit(name),
        "observed": observed.cast("double"),
        "severity": when(is_violated, severity).otherwise(OK),
    }


def _violation_count_finding(name: str, severity: str) -> dict[str, Column]:
    return _build_finding(name, col(name), severity, col(name) > 0)


def calendar_findings(calendar: DataFrame, run_day: date) -> DataFrame:
    """Report unparseable or duplicate dates and invalid modifiers as errors. Warn if too few future dates remain."""
    day = col("day_date")
    modifier = col("holiday_pct_modifier")
    counts = (
        calendar.groupBy(parse_us_date(day).alias("day_date"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid_modifier(modifier) & ~isnan(modifier)).alias("n_bad"),
        )
        .agg(
            total(when(day.isNull(), col("n_rows"))).alias("calendar_bad_dates"),
            count_if(day.isNotNull() & (col("n_rows") > 1)).alias(
                "calendar_repeated_days"
            ),
            total("n_bad").alias("calendar_bad_modifiers"),
            count_if(day > run_day).alias("days_ahead"),
        )
    )
    checks = [
        _violation_count_finding(name, ERROR)
        for name in counts.columns
        if name != "days_ahead"
    ]
    n_future = col("days_ahead")
    return stack(
        counts,
        [],
        [
            *checks,
            _build_finding(
                "calendar_days_ahead", n_future, WARN, n_future < HORIZON_ENTRIES
            ),
        ],
    )


def find_schema_violations(
    types: Mapping[str, DataType], spec: JobSpec
) -> dict[str, str]:
    """Return severities by check name for the spec's missing columns and non-numeric measures."""
    required = {
        "dimension": spec.dimensions,
        "measure": spec.measures,
        "date_column": [spec.date_column],
    }
    missing = [
        f"missing_{role}_{name}"
        for role, names in required.items()
        for name in names
        if name not in types
    ]
    non_numeric = [
        name
        for name in spec.measures
        if name in types and not isinstance(types[name], NumericType)
    ]
    return dict.fromkeys(missing, ERROR) | {
        f"non_numeric_measure_{name}": WARN for name in non_numeric
    }


def row_and_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with ``n_rows`` and a ``null_<column>`` count for each column."""
    null_counts = [
        count_if(col(name).isNull()).alias(f"null_{name}") for name in columns
    ]
    return df.agg(count("*").alias("n_rows"), *null_counts)


def input_findings(
    daily: DataFrame, dimensions: Sequence[str], schema_violations: Mapping[str, str]
) -> DataFrame:
    """Report an input's row count, plus any schema violations, invalid dates and null dimensions."""
    n_rows = col("n_rows")
    dimensions = [
        name
        for name in dimensions
        if f"missing_dimension_{name}" not in schema_violations
    ]
    checks = [
        _build_finding("extract_rows", n_rows, ERROR, n_rows < MIN_ROWS),
        _violation_count_finding("null_day_date", ERROR),
        *(_violation_count_finding(f"null_{name}", WARN) for name in dimensions),
        *(
            _build_finding(name, lit(None), severity, lit(True))
            for name, severity in schema_violations.items()
        ),
    ]
    findings = stack(row_and_null_counts(daily, ["day_date", *dimensions]), [], checks)
    return findings.filter(
        (col("severity") != OK) | (col("check_name") == "extract_rows")
    )


def completeness_findings(completeness: DataFrame) -> DataFrame:
    """Return one finding per measure in the completeness results, with its shortfall."""
    status = col("status")
    severity = (
        when(status.isin(*BLOCKING_STATUSES), ERROR)
        .when(status == "WARN", WARN)
        .otherwise(OK)
    )
    return completeness.select(
        concat(lit("completeness_"), "measure_name").alias("check_name"),
        col("shortfall").alias("observed"),
        severity.alias("severity"),
    )


def history_findings(sufficiency: DataFrame) -> DataFrame:
    """Report an error if there are too few distinct days for the anchor's position in the month."""
    return stack(
        sufficiency,
        [],
        [
            _build_finding(
                "history_days", col("distinct_days"), ERROR, ~col("sufficient")
            )
        ],
    )
