"""Test spec-driven forecasts against a pure Python reference implementation."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

from monthcast.operators.extract import COMPONENTS
from monthcast.plans.specs import spec_driven_forecasts
from monthcast.sinks.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    reference_forecast,
    run_reference_query,
    load_holiday_modifiers,
    rows_of,
    read_table_rows,
)


def names(text):
    return list(
        dict.fromkeys(name.strip().lower() for name in text.split(",") if name.strip())
    )


def expected_rows(spec, facts, modifiers):
    dimensions = names(spec["dimension_list"])
    for measure in names(spec["measure_list"]):
        totals = defaultdict(int)
        for row in facts:
            day = row[spec["date_col_name"].strip().lower()]
            day = day.date() if isinstance(day, datetime) else day
            if day and date(2024, 10, 13) <= day <= date(2024, 11, 13):
                series = tuple(
                    None if row[name] is None else str(row[name]) for name in dimensions
                )
                components = [row[name] for name in COMPONENTS.get(measure, [measure])]
                totals[day, series] += sum(
                    value for value in components if isinstance(value, (int, Decimal))
                )
        daily_rows = [
            {"day_date": day, "series": series, "value": value}
            for (day, series), value in totals.items()
        ]
        for row in reference_forecast(daily_rows, modifiers) if daily_rows else []:
            dimension_values = list(row.pop("series") or [None] * len(dimensions))
            amount = row.pop("value")
            output_fields = {
                "dimension_values": dimension_values,
                "measure_name": measure.upper(),
                "amount": amount,
            }
            yield {"spec_id": spec["spec_id"]} | row | output_fields


def test_every_valid_spec_is_forecast(spark, any_data):
    rejected_ids = {
        row["spec_id"]
        for row in run_reference_query("spec_validation", any_data)
        if row["severity"] == "ERROR"
    }
    specs = [
        spec
        for spec in read_table_rows(any_data, "job_specs")
        if spec["spec_id"] not in rejected_ids
    ]
    facts = read_table_rows(any_data, "revenue_facts")
    modifiers = load_holiday_modifiers(any_data)
    expected = [row for spec in specs for row in expected_rows(spec, facts, modifiers)]
    assert_same_rows(rows_of(spec_driven_forecasts(spark, any_data)), expected)


def test_each_spec_writes_table_with_own_schema_inside_output_dir(
    spark, awkward, tmp_path
):
    spec_driven_forecasts(spark, awkward, output_dir=str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "spec-1-a.b",
        "spec-2-.._no_database",
    ]
    spec_columns = ["media_channel", "vertical", "click_revenue", "call_cost_center"]
    output_df = VersionedTable(spark, f"{tmp_path}/spec-1-a.b").read()
    assert output_df.columns == [
        "day_date",
        "mapped_from",
        "record_type",
        *spec_columns,
    ]
