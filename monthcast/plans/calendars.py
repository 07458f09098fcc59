"""Load and validate user-submitted calendars, and preview their effect on the forecast before adopting one."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from monthcast.operators.extract import (
    COST_MEASURES,
    REVENUE_AND_COST,
    REVENUE_MEASURES,
    SERIES,
    extract,
)
from monthcast.operators.frames import broadcast_if_fits
from monthcast.operators.holidays import (
    calendar_horizon,
    holiday_factor,
    holiday_modifiers,
    with_modifier,
)
from monthcast.operators.projection import (
    FORECAST,
    anchor_date,
    forecast_month,
    period_schedule,
)
from monthcast.operators.rollup import derive_measures, daily_rollup
from monthcast.periods import DEFAULT_RUN_DAY, DEFAULT_RUN_TS, MAX_MONTH_DAYS
from monthcast.plans.daily_run import REVENUE_EXTRACT_FILE, REVENUE_SPEC, run_daily_job
from monthcast.session import run_concurrently
from monthcast.sinks.versioned import VersionedTable
from monthcast.sources.calendar_files import (
    get_valid_headers,
    file_separator,
    parse_calendar_lines,
    read_calendar_file,
    read_calendar_lines,
)
from monthcast.sources.tables import Tables
from monthcast.storage import materialize, new_temp_path, scratch_table

NO_CALENDAR = "(none)"


class CalendarFile(NamedTuple):
    """A calendar file path and an optional date format that overrides ``M/d/yyyy``."""

    path: str
    date_format: str | None = None


def load_submitted_calendars(tables: Tables, calendar_dir: str | None) -> DataFrame:
    """Read calendar file lines from ``calendar_dir`` if given, otherwise from the data directory."""
    return (
        read_calendar_lines(tables.spark, calendar_dir)
        if calendar_dir
        else tables.calendar_lines
    )


def validate_calendar_files(lines: DataFrame, run_day: date) -> DataFrame:
    """Return one status row per file. An invalid file type, header or entry rejects it; ``STALE`` is only a warning."""
    entry_stats = (
        parse_calendar_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_entries"),
            count_if(col("status") != "OK").alias("n_faults"),
            calendar_horizon(col("day_date")).alias("horizon_day"),
        )
    )
    status = (
        when(file_separator(col("file_name")).isNull(), "BAD_TYPE")
        .when(col("header").isNull(), "BAD_HEADER")
        .when(col("n_faults") > 0, "ERROR")
        .when(col("horizon_day") > run_day, "OK")
        .otherwise("STALE")
    )
    return (
        lines.select("file_name")
        .distinct()
        .join(get_valid_headers(lines), "file_name", "left")
        .join(entry_stats, "file_name", "left")
        .fillna(0, ["n_entries", "n_faults"])
        .withColumns({"status": status, "usable": status.isin("OK", "STALE")})
        .drop("header")
    )


def build_scenario_modifiers(entries: DataFrame) -> DataFrame:
    """Return the minimum ``softener`` per ``scenario`` and date, treating each file as a scenario."""
    dated_entries = entries.filter(col("day_date").isNotNull())
    return dated_entries.groupBy(col("file_name").alias("scenario"), "day_date").agg(
        F.min("softener").alias("softener")
    )


def build_scenario_schedules(modifiers: DataFrame, anchor: date | None) -> DataFrame:
    """Build the month's schedule for each scenario and a no-calendar baseline, with each day's ``holiday_factor``."""
    source_modifiers = modifiers.toDF("scenario", "mapped_from", "source_softener")
    no_calendar = modifiers.sparkSession.range(1, numPartitions=1).select(
        lit(NO_CALENDAR)
    )
    scenarios = modifiers.select("scenario").distinct().union(no_calendar)
    softener = col("softener")
    source_softener = col("source_softener")
    return (
        period_schedule(scenarios.withColumn("anchor_day", lit(anchor).cast("date")))
        .join(modifiers, ["scenario", "day_date"], "left")
        .join(source_modifiers, ["scenario", "mapped_from"], "left")
        .fillna(1.0, ["softener", "source_softener"])
        .select(
            "scenario",
            "source_day",
            holiday_factor(softener, 1 / source_softener).alias("holiday_factor"),
            ((col("record_type") == FORECAST) & (softener != source_softener)).alias(
                "is_adjusted"
            ),
        )
    )


def dry_run_calendars(
    facts: DataFrame,
    calendars: Mapping[str, CalendarFile],
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Dry-run the daily job with each named calendar, scanning the facts only once.

    Returns one row per ``scenario`` and day of the month, with the day's modifier, revenue and cost, the
    calendar's counts of listed days and unparseable dates, and whether the run is ``blocked``.
    """
    spark = facts.sparkSession
    with scratch_table(extract(facts, run_ts.date()), "extract") as daily:
        amounts = derive_measures(
            daily, {"revenue": REVENUE_MEASURES, "cost": COST_MEASURES}
        )
        totals = daily_rollup(amounts, [], REVENUE_AND_COST)

        def run_scenario(scenario: str) -> DataFrame:
            path, date_format = calendars[scenario]
            result = run_daily_job(
                spark,
                spec=REVENUE_SPEC,
                sql_file=REVENUE_EXTRACT_FILE,
                calendar_file=path,
                calendar_date_format=date_format,
                publish=False,
                run_ts=run_ts,
                tables={"covered_facts": daily},
            )
            n_bad_dates = (
                result.findings.filter(col("check_name") == "calendar_bad_dates")
                .first()
                .observed
            )
            holidays = holiday_modifiers(
                read_calendar_file(spark, path, date_format=date_format)
            )
            return with_modifier(
                forecast_month(totals, holidays, [], REVENUE_AND_COST), holidays
            ).select(
                lit(scenario).alias("scenario"),
                "day_date",
                "modifier",
                *REVENUE_AND_COST,
                lit(holidays.count()).cast("bigint").alias("n_listed_days"),
                lit(n_bad_dates).cast("bigint").alias("n_bad_dates"),
                lit(result.blocked).alias("blocked"),
            )

        return materialize(
            reduce(DataFrame.union, run_concurrently(spark, run_scenario, calendars)),
            "calendar-trials",
        )


def calendar_file_load(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load submitted calendars, writing valid entries to a calendar table and quarantining invalid lines.

    Both outputs are partitions of one table, so they are published in a single commit. Stored rows keep the raw line.
    """
    partition = when(col("status") == "OK", "calendar").otherwise("quarantine")
    table = VersionedTable(
        spark, output_dir or new_temp_path(spark, "calendars"), partition
    )
    table.replace(
        parse_calendar_lines(
            load_submitted_calendars(Tables(spark, data_dir), calendar_dir)
        ),
        ["calendar", "quarantine"],
    )
    return table.read().drop("line_text")


def calendar_file_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Report whether each submitted calendar is usable and whether it is stale."""
    return validate_calendar_files(
        load_submitted_calendars(Tables(spark, data_dir), calendar_dir), run_day
    )


def calendar_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Project month totals per series for each submitted calendar and a no-calendar baseline."""
    tables = Tables(spark, data_dir)
    daily = extract(tables.facts, run_day, REVENUE_AND_COST)
    modifiers = materialize(
        build_scenario_modifiers(
            parse_calendar_lines(load_submitted_calendars(tables, calendar_dir))
        ),
        "scenarios",
    )
    n_scenarios = modifiers.select("scenario").distinct().count() + 1
    weights = (
        build_scenario_schedules(modifiers, anchor_date(daily))
        .groupBy("scenario", col("source_day").alias("day_date"))
        .agg(
            F.sum("holiday_factor").alias("weight"),
            count_if("is_adjusted").alias("n_adjusted"),
        )
    )
    return (
        daily.join(broadcast_if_fits(weights, n_scenarios * MAX_MONTH_DAYS), "day_date")
        .groupBy("scenario", *SERIES)
        .agg(
            *(
                F.sum(col(name) * col("weight")).alias(f"month_{name}")
                for name in REVENUE_AND_COST
            ),
            F.sum("n_adjusted").cast("int").alias("n_adjusted"),
        )
    )
