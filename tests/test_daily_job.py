"""Test the daily job with file inputs and through the CLI."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from monthcast import cli
from monthcast.plans.daily_run import daily_extract, daily_forecast_run, run_daily_job
from monthcast.sinks.versioned import VersionedTable
from monthcast.sources.tables import CALENDAR_SCHEMA
from monthcast.spec import JobSpec
from tests.support import (
    assert_same_rows,
    days,
    make_df,
    rows_of,
    stop_at_commit,
    read_table_rows,
)

RUN_TS = datetime(2024, 11, 14, 6)
SPEC = JobSpec.from_text("Shop", "UNITS", "Sold_On", "sales.outlook")
SALES_SCHEMA = "SOLD_ON string, shop string, Units bigint"
SALES = [
    (day.isoformat(), "north", 10)
    for day in days(date(2024, 10, 13), date(2024, 11, 13))
]


def test_rejects_missing_or_invalid_arguments(spark):
    with pytest.raises(ValueError, match="sql_file, run_ts, target"):
        run_daily_job(
            spark,
            spec=SPEC,
            sql_file="",
            calendar_file="holidays.csv",
            publish=True,
            run_ts=None,
        )
    with pytest.raises(ValueError, match="dimensions, target_table"):
        JobSpec.from_text(" , ", "units", "sold_on", None)
    with pytest.raises(ValueError, match="rename record_type"):
        JobSpec.from_text("Record_Type", "units", "sold_on", "a.b")


def test_snapshots_are_unchanged_when_publish_is_disabled(spark, sample):
    snapshots_df = daily_forecast_run(spark, sample, publish=False)
    assert_same_rows(
        rows_of(snapshots_df), read_table_rows(sample, "forecast_snapshots")
    )


@pytest.mark.parametrize("n_commits", range(3))
def test_rerun_after_failure_is_idempotent(spark, sample, tmp_path, n_commits):
    with stop_at_commit(n_commits):
        daily_forecast_run(spark, sample, output_dir=str(tmp_path))
    for _ in range(2):
        snapshots_df = daily_forecast_run(spark, sample, output_dir=str(tmp_path))
    assert_same_rows(rows_of(snapshots_df), rows_of(daily_forecast_run(spark, sample)))


def test_stored_extract_is_sorted(spark, sample):
    files = sorted(daily_extract(spark, sample).inputFiles())
    keys = [
        (row.vertical, row.media_channel, row.day_date)
        for f in files
        for row in spark.read.parquet(f).collect()
    ]
    assert keys and keys == sorted(keys)


@pytest.fixture
def arguments(spark, tmp_path) -> list[str]:
    make_df(spark, SALES, SALES_SCHEMA).write.parquet(f"{tmp_path}/sales")
    (tmp_path / "spec.cfg").write_text(
        'table,Dimensions,MEASURES,DATE_COL_NAME\noutlook,"SHOP, ",UNITS,SOLD_ON\n'
    )
    (tmp_path / "extract.sql").write_text(
        "SELECT * FROM {sales} WHERE sold_on < :run_day;\n"
    )
    (tmp_path / "holidays.txt").write_text(
        "HOLIDAY_PCT_MODIFIER\tDAY_DATE\r\n0.5\t11/28/2024\r\n"
    )
    files = {"spec": "spec.cfg", "sql": "extract.sql", "calendar": "holidays.txt"}
    return [
        "run",
        *(f"--{flag}={tmp_path}/{name}" for flag, name in files.items()),
        f"--table=sales={tmp_path}/sales",
    ]


def test_cli_publishes_to_catalog_and_reports_superseded_run(
    spark, tmp_path, arguments
):
    (tmp_path / "holidays.txt").write_text(
        "DAY_DATE\tHOLIDAY_PCT_MODIFIER\n28.11.2024\t0.5\n"
    )
    arguments += [
        "--publish=true",
        "--catalog",
        "--time-column=written",
        "--calendar-date-format=dd.MM.yyyy",
    ]
    assert cli.main([*arguments, f"--run-ts={RUN_TS}"], spark) == 0
    assert cli.main([*arguments, "--run-ts=2024-11-14T05:00"], spark) == cli.SUPERSEDED
    assert spark.sql(
        "SELECT written, sum(units) FROM outlook GROUP BY ALL"
    ).collect() == [(RUN_TS, 295)]


def test_cli_reports_non_numeric_modifier_and_malformed_calendar_line(
    spark, tmp_path, arguments
):
    (tmp_path / "holidays.txt").write_text(
        "DAY_DATE\tHOLIDAY_PCT_MODIFIER\n1/1/2025\thalf\n1/2/2025\n"
    )
    arguments += [
        "--publish=false",
        f"--run-ts={RUN_TS}",
        f"--report-dir={tmp_path}/report",
    ]
    assert cli.main(arguments, spark) == cli.BLOCKED
    errors_df = (
        VersionedTable(spark, f"{tmp_path}/report").read().filter("severity = 'ERROR'")
    )
    assert dict(errors_df.drop("severity").collect()) == {
        "calendar_bad_modifiers": 1,
        "calendar_bad_dates": 1,
    }


def test_cli_distinguishes_blocked_run_from_invalid_arguments(spark, arguments):
    assert (
        cli.main([*arguments, "--publish=false", "--run-ts=2024-10-16T06:00"], spark)
        == cli.BLOCKED
    )
    for invalid_args in (["--publish=false"], ["--publish=true", f"--run-ts={RUN_TS}"]):
        with pytest.raises(SystemExit, match="2"):
            cli.main([*arguments, *invalid_args], spark)


def test_cli_runs_job_by_name(spark, sample, tmp_path):
    assert (
        cli.main(
            [
                "job",
                "plans.daily_run.completeness_gate",
                sample,
                f"--output={tmp_path}/gate",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/gate").count() == 6
