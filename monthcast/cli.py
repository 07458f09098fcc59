"""Command-line interface: ``run`` starts the daily job, and ``job`` runs any other job on a data directory."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from monthcast.operators.completeness import DEFAULT_THRESHOLDS, Thresholds
from monthcast.plans.daily_run import run_daily_job
from monthcast.session import build_session
from monthcast.sinks.catalog import SnapshotCatalogTable
from monthcast.sinks.database import DEFAULT_BATCH_SIZE, SnapshotDatabase
from monthcast.sinks.snapshots import (
    AUDIT_COLUMNS,
    AuditColumns,
    SnapshotFolder,
    SnapshotTarget,
)
from monthcast.sources.job_files import read_spec_file

# Exit codes for a run blocked by a failed check, and for a run whose date was already published by a later run.
# Python uses 1 for unhandled exceptions and 2 for invalid arguments.
BLOCKED, SUPERSEDED = 3, 4


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "give the time on the clock of the facts, without a zone"
        )
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="monthcast", description="Month-end forecasts of daily metrics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run = subparsers.add_parser("run", help="extract, check, forecast and publish")
    run.add_argument(
        "--spec",
        required=True,
        help="file that names dimensions, measures, date column and table",
    )
    run.add_argument("--sql", required=True, help="file with the extract query")
    run.add_argument(
        "--calendar", required=True, help="holiday calendar, .csv or tab-separated .txt"
    )
    run.add_argument(
        "--calendar-date-format", help="pattern of the calendar's days, if not M/d/yyyy"
    )
    run.add_argument(
        "--publish", required=True, choices=["true", "false"], type=str.lower
    )
    run.add_argument(
        "--run-ts",
        required=True,
        type=_parse_timestamp,
        help="the run's clock, such as 2024-11-14T06:00",
    )
    run.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_named_path,
        metavar="NAME=PATH",
        help="Parquet table that the query reads as {NAME}; may be repeated",
    )
    run.add_argument("--report-dir", help="where the findings go")
    run.add_argument(
        "--warn-at",
        type=float,
        default=DEFAULT_THRESHOLDS.warn,
        help="shortfall that warns",
    )
    run.add_argument(
        "--fail-at",
        type=float,
        default=DEFAULT_THRESHOLDS.fail,
        help="shortfall that blocks",
    )
    run.add_argument(
        "--keep-anchor",
        action="store_true",
        help="do not scale the newest day if it is a holiday",
    )
    target_group = run.add_mutually_exclusive_group()
    target_group.add_argument(
        "--catalog",
        action="store_true",
        help="publish to the spec's table in Spark's catalog",
    )
    target_group.add_argument(
        "--warehouse", help="folder in which the spec's table is kept as Parquet"
    )
    target_group.add_argument("--jdbc-url", help="database that holds the spec's table")
    run.add_argument(
        "--date-column",
        default=AUDIT_COLUMNS.date,
        help="the table's column for the run's date",
    )
    run.add_argument(
        "--time-column",
        default=AUDIT_COLUMNS.time,
        help="the table's column for the run's time",
    )
    run.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file with user, password, driver and the like",
    )
    run.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="rows per insert; 0 for all",
    )

    job = subparsers.add_parser(
        "job", help="run a job, report or model on a data folder"
    )
    job.add_argument("name", help="such as reports.outlook.projected_month_totals")
    job.add_argument("data_dir")
    job.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    return parser


def _resolve_snapshot_target(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> SnapshotTarget | None:
    audit_columns = AuditColumns(args.date_column, args.time_column)
    if args.catalog:
        return SnapshotCatalogTable(spark, table, audit_columns)
    if args.jdbc_url:
        properties = (
            json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
        )
        return SnapshotDatabase(
            spark,
            args.jdbc_url,
            table,
            properties,
            args.batch_size,
            audit=audit_columns,
        )
    return (
        SnapshotFolder(spark, f"{args.warehouse}/{table}", audit_columns)
        if args.warehouse
        else None
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    spec = read_spec_file(spark, args.spec)
    result = run_daily_job(
        spark,
        spec=spec,
        sql_file=args.sql,
        calendar_file=args.calendar,
        calendar_date_format=args.calendar_date_format,
        publish=args.publish == "true",
        run_ts=args.run_ts,
        target=_resolve_snapshot_target(spark, args, spec.target_table),
        tables={name: spark.read.parquet(path) for name, path in args.table},
        report_path=args.report_dir,
        thresholds=Thresholds(args.warn_at, args.fail_at),
        adjust_anchor=not args.keep_anchor,
    )
    result.findings.orderBy("check_name").show(result.findings.count(), truncate=False)
    return BLOCKED if result.blocked else SUPERSEDED if result.superseded else 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = pkgutil.resolve_name(f"monthcast.{args.name}")(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "run"
        and args.publish == "true"
        and not (args.catalog or args.warehouse or args.jdbc_url)
    ):
        parser.error("--publish true needs --catalog, --warehouse or --jdbc-url")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("monthcast").setLevel(logging.INFO)
    handler = _run_command if args.command == "run" else _run_job
    return handler(spark or build_session(), args)
