"""Helpers for comparing results and for building small input tables."""

import inspect
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from monthcast import definitions
from monthcast.periods import DayRange
from monthcast.sinks.versioned import VersionedTable
from monthcast.sources import tables

SCHEMAS = {
    "revenue_facts": tables.FACT_SCHEMA,
    "holiday_calendar": tables.CALENDAR_SCHEMA,
    "forecast_snapshots": tables.SNAPSHOT_SCHEMA,
    "daily_feeds": tables.FEED_SCHEMA,
    "control_totals": tables.CONTROL_SCHEMA,
    "calendar_lines": tables.CALENDAR_LINE_SCHEMA,
    "job_specs": tables.SPEC_SCHEMA,
    "job_runs": tables.RUN_SCHEMA,
    "revenue_budgets": tables.BUDGET_SCHEMA,
    "lineitem": (
        "l_shipdate timestamp_ntz, l_returnflag string, l_linestatus string, "
        "l_extendedprice double, l_quantity double"
    ),
}

# Results rounded to six decimals may differ between engines by one unit in the last place.
ROUNDING_TOLERANCE = 1.01e-6

_fact_ids = count(1)


def get_shared_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def discover_jobs(*modules: ModuleType) -> list[Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def morning_after(day: date, hour: int = 3, days_late: int = 0) -> datetime:
    return datetime.combine(day + timedelta(1 + days_late), time(hour))


def fact(
    day: date | None, revenue: float | str | None = 100, **columns: object
) -> dict:
    """Build a revenue fact row for one campaign, loaded on time. ``columns`` overrides the defaults."""
    return {
        "fact_id": next(_fact_ids),
        "created_day": day,
        "media_channel": "search",
        "vertical": "Pet Insurance",
        "campaign_id": 1,
        "click_revenue_net": None if revenue is None else Decimal(str(revenue)),
        "loaded_at": morning_after(day or date(2024, 11, 1)),
    } | columns


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows_of(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows."""
    return run_duckdb_query(definitions.build_statement(name), data_dir)


def run_duckdb_query(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def load_holiday_modifiers(data_dir: str) -> dict[date, float]:
    return {
        row["day_date"]: row["h"]
        for row in run_reference_query("holiday_modifiers", data_dir)
    }


def reference_forecast(rows: list[dict], modifiers: dict[date, float]) -> list[dict]:
    """Compute the expected forecast for one input whose rows have ``day_date``, ``series`` and ``value``."""
    anchor = max(row["day_date"] for row in rows)
    month, forecast = DayRange.month_of(anchor), []
    for day in days(month.first, month.last):
        source_day = day
        while source_day > anchor:
            source_day -= timedelta(7)
        is_forecast = day > anchor
        factor = (modifiers.get(day, 1) if day >= anchor else 1) / (
            modifiers.get(source_day, 1) if is_forecast else 1
        )
        source_rows = [
            (source_day if is_forecast else None, row["series"], row["value"])
            for row in rows
            if row["day_date"] == source_day
        ]
        for mapped_from, series, value in (
            source_rows or [(None, None, 0)] * is_forecast
        ):
            labels = {
                "day_date": day,
                "mapped_from": mapped_from,
                "record_type": "Forecast" if is_forecast else "Actual",
            }
            forecast.append(
                labels | {"series": series, "value": float(value or 0) * factor}
            )
    return forecast


@contextmanager
def stop_at_commit(n_commits: int, after_it: bool = False) -> Iterator[None]:
    """Allow ``n_commits`` table commits, then inject a failure just before the next (just after, if ``after_it``)."""
    original_commit = VersionedTable.commit
    commit_counter = count()

    def commit_or_fail(*args: object) -> bool:
        if next(commit_counter) < n_commits:
            return original_commit(*args)
        if after_it:
            original_commit(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedTable, "commit", commit_or_fail)
        yield


def pair_rows_by_key(
    actual: list[dict], expected: list[dict], *keys: str
) -> list[tuple[dict, dict]]:
    """Pair actual and expected rows by key. Both must have the same keys, with no duplicates."""
    actual_by_key, expected_by_key = (
        {tuple(row[key] for key in keys): row for row in rows}
        for rows in (actual, expected)
    )
    assert actual_by_key.keys() == expected_by_key.keys() and len(actual) == len(
        expected
    ) == len(actual_by_key)
    return [(actual_by_key[key], expected_by_key[key]) for key in actual_by_key]


def _close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = ROUNDING_TOLERANCE
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    fractional_columns = [
        name
        for name in actual[0]
        if any(isinstance(row[name], (float, Decimal)) for row in actual)
    ]
    other_columns = [name for name in actual[0] if name not in fractional_columns]

    def sort_key(row: dict) -> list[str]:
        # The irrational offset moves amounts with few decimal places away from rounding boundaries.
        amounts = (
            float(row[name] or 0) + 1e-7 * math.pi for name in fractional_columns
        )
        return [
            *(repr(row[name]) for name in other_columns),
            *(f"{amount:.4f}" for amount in amounts),
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} is not {expected_row}"
