"""Daily job: extract, validate, forecast, and overwrite the day's snapshot unless a blocking check fails."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, weekday

from monthcast.functions.amounts import MONEY_TYPE
from monthcast.operators import findings as checks
from monthcast.operators.completeness import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    check_completeness,
)
from monthcast.operators.extract import MEASURES, SERIES, extract
from monthcast.operators.frames import lower_case_columns
from monthcast.operators.holidays import holiday_modifiers
from monthcast.operators.projection import forecast_month
from monthcast.operators.rollup import (
    bind_date_column,
    cast_measures,
    get_column_types,
    sort_by_series,
)
from monthcast.operators.sufficiency import history_sufficiency
from monthcast.periods import DEFAULT_RUN_DAY, DEFAULT_RUN_TS
from monthcast.sinks.snapshots import SnapshotFolder, SnapshotTarget
from monthcast.sinks.versioned import publish_table
from monthcast.sources.calendar_files import read_calendar_file, write_calendar_file
from monthcast.sources.job_files import run_sql_file
from monthcast.sources.tables import Tables
from monthcast.spec import JobSpec
from monthcast.storage import new_temp_path, scratch_table, write_report

logger = logging.getLogger(__name__)

REVENUE_SPEC = JobSpec(SERIES, MEASURES, "created_day", "outlook.forecast_snapshots")
REVENUE_EXTRACT_FILE = resources.files(__package__) / "revenue_extract.sql"


@dataclass(frozen=True)
class RunOutcome:
    """Result of a run: its reported findings, whether they blocked it, and whether its rows were published.

    A run is ``superseded`` if it passed its checks but a run with a later timestamp had already published that date.
    """

    findings: DataFrame
    blocked: bool
    published: bool
    superseded: bool


def conform_input(df: DataFrame, spec: JobSpec) -> DataFrame:
    """Conform the input to the spec's daily schema. Missing columns are added as nulls so all checks can run."""
    df = lower_case_columns(df)
    spec_columns = (spec.date_column, *spec.dimensions, *spec.measures)
    df = df.withColumns(
        {
            name: lit(None).cast("string")
            for name in spec_columns
            if name not in df.columns
        }
    )
    typed_df = cast_measures(
        bind_date_column(df, spec.date_column, spec.date_format), spec.measures
    )
    return typed_df.select("day_date", *spec.dimensions, *spec.measures)


def log_and_check_errors(findings_df: DataFrame) -> bool:
    """Log warnings and errors (at most one per check) and return whether there are any errors."""
    issues = findings_df.filter(col("severity") != checks.OK).collect()
    for finding in issues:
        level = logging.ERROR if finding.severity == checks.ERROR else logging.WARNING
        logger.log(level, "check %s observed %s", finding.check_name, finding.observed)
    return any(finding.severity == checks.ERROR for finding in issues)


def check_and_publish(
    extract_df: DataFrame,
    calendar_df: DataFrame,
    spec: JobSpec,
    run_ts: datetime,
    report_path: str,
    target: SnapshotTarget | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    adjust_anchor: bool = True,
) -> RunOutcome:
    """Run and report all checks on an extract, then publish its forecast if there are no errors.

    Without a ``target`` this is a dry run. The extract is materialized once, so validation and publishing use
    the same rows even while the source is being loaded. Findings are written as a table to ``report_path``,
    and each completed run writes one file to its ``outcomes`` subdirectory.
    """
    holidays_df = holiday_modifiers(calendar_df)
    schema_violations = checks.find_schema_violations(
        get_column_types(extract_df), spec
    )
    with scratch_table(conform_input(extract_df, spec), "extract") as daily_df:
        dated_df = daily_df.filter(col("day_date").isNotNull())
        check_results = [
            checks.calendar_findings(calendar_df, run_ts.date()),
            checks.input_findings(daily_df, spec.dimensions, schema_violations),
            checks.history_findings(history_sufficiency(dated_df)),
            checks.completeness_findings(
                check_completeness(
                    dated_df, holidays_df, spec.measures, thresholds=thresholds
                )
            ),
        ]
        findings_df = publish_table(
            reduce(DataFrame.unionByName, check_results), report_path
        )
        blocked = log_and_check_errors(findings_df)
        published = superseded = False
        if target is not None and not blocked:
            forecast_df = forecast_month(
                dated_df,
                holidays_df,
                spec.dimensions,
                spec.measures,
                adjust_anchor=adjust_anchor,
            )
            published = target.replace(forecast_df, run_ts)
            superseded = not published
    outcome = {
        "run_ts": run_ts,
        "blocked": blocked,
        "published": published,
        "superseded": superseded,
    }
    write_report(
        extract_df.sparkSession,
        f"{report_path}/outcomes",
        f"{uuid.uuid4().hex}.json",
        outcome,
    )
    return RunOutcome(findings_df, blocked, published, superseded)


def run_daily_job(
    spark: SparkSession,
    *,
    spec: JobSpec,
    sql_file: str | Traversable,
    calendar_file: str,
    publish: bool,
    run_ts: datetime,
    target: SnapshotTarget | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    calendar_date_format: str | None = None,
    report_path: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    adjust_anchor: bool = True,
) -> RunOutcome:
    """Run the daily job from its SQL and calendar files. If ``publish`` is false, only findings are written.

    ``calendar_date_format`` overrides the calendar's default date pattern, ``M/d/yyyy``.
    """
    required = dict(
        spec=spec,
        sql_file=sql_file,
        calendar_file=calendar_file,
        publish=publish,
        run_ts=run_ts,
    )
    if publish:
        required["target"] = target
    if missing := [
        name for name, value in required.items() if value is None or value == ""
    ]:
        raise ValueError(f"the daily job needs {', '.join(missing)}")
    return check_and_publish(
        run_sql_file(spark, sql_file, run_ts.date(), tables),
        read_calendar_file(spark, calendar_file, date_format=calendar_date_format),
        spec,
        run_ts,
        report_path or new_temp_path(spark, "findings"),
        target if publish else None,
        thresholds=thresholds,
        adjust_anchor=adjust_anchor,
    )


def run_revenue_extract(tables: Tables, run_day: date) -> DataFrame:
    """Run the bundled revenue extract query against the fact table."""
    return run_sql_file(
        tables.spark, REVENUE_EXTRACT_FILE, run_day, {"revenue_facts": tables.facts}
    )


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = DEFAULT_RUN_TS,
    publish: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full daily job against the snapshot history and return the resulting history.

    The calendar is saved to a file first to isolate the run from later calendar edits.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "daily-run")
    target = SnapshotFolder(spark, f"{output_dir}/snapshots")
    target.adopt(tables.snapshots)
    calendar_file = f"{new_temp_path(spark, 'calendar')}/holidays.csv"
    write_calendar_file(tables.calendar, calendar_file)
    run_daily_job(
        spark,
        spec=REVENUE_SPEC,
        sql_file=REVENUE_EXTRACT_FILE,
        calendar_file=calendar_file,
        publish=publish,
        run_ts=run_ts,
        target=target,
        tables={"revenue_facts": tables.facts},
        report_path=f"{output_dir}/findings",
    )
    return target.read()


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = DEFAULT_RUN_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job without importing existing snapshot history and return the target table."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "gated-publish")
    target = SnapshotFolder(spark, f"{output_dir}/snapshots")
    extract_df = run_revenue_extract(tables, run_ts.date())
    check_and_publish(
        extract_df,
        tables.calendar,
        REVENUE_SPEC,
        run_ts,
        f"{output_dir}/findings",
        target,
    )
    return target.table.read(schema=tables.snapshots.schema)


def run_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = DEFAULT_RUN_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Dry-run the daily job and return all calendar, input, history and completeness findings."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "dry-run")
    extract_df = run_revenue_extract(tables, run_ts.date())
    return check_and_publish(
        extract_df, tables.calendar, REVENUE_SPEC, run_ts, f"{output_dir}/findings"
    ).findings


def daily_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the revenue extract query and write the result, sorted by series and date."""
    daily_df = conform_input(
        run_revenue_extract(Tables(spark, data_dir), run_day), REVENUE_SPEC
    ).select(
        "day_date",
        weekday("day_date").alias("dow"),
        *SERIES,
        *(col(name).cast(MONEY_TYPE) for name in MEASURES),
    )
    return publish_table(
        sort_by_series(daily_df, SERIES),
        output_dir or new_temp_path(spark, "daily-extract"),
    )


def completeness_gate(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Check, for each measure, whether the extract's latest day is fully loaded."""
    tables = Tables(spark, data_dir)
    return check_completeness(
        extract(tables.facts, run_day, dimensions=()), tables.holidays, MEASURES
    )


def month_forecast(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Forecast each vertical and channel to month end, with holiday adjustments and no blocking checks."""
    tables = Tables(spark, data_dir)
    return forecast_month(
        extract(tables.facts, run_day), tables.holidays, SERIES, MEASURES
    )
