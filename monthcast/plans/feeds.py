"""Run the daily job on thousands of delivered extracts in one batch. Each feed is an independent input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    weekday,
    when,
)

from monthcast.functions.amounts import sum_columns, total
from monthcast.operators.completeness import BLOCKING_STATUSES, check_completeness
from monthcast.operators.extract import MEASURES, REVENUE_MEASURES, SERIES
from monthcast.operators.findings import ERROR, MIN_ROWS, OK, WARN
from monthcast.operators.frames import broadcast_if_fits
from monthcast.operators.holidays import scale_measures
from monthcast.operators.projection import (
    ACTUAL,
    FORECAST,
    anchor_days,
    forecast_month,
    select_output_columns,
    period_schedule,
    compute_source_weights,
    with_placeholders,
)
from monthcast.operators.reconciliation import reconcile, summarize_reconciliation
from monthcast.operators.rollup import daily_rollup
from monthcast.operators.sufficiency import history_sufficiency
from monthcast.periods import DEFAULT_RUN_TS, MAX_MONTH_DAYS
from monthcast.sinks.snapshots import SnapshotFolder
from monthcast.sinks.versioned import VersionedTable, publish_table
from monthcast.sources.delimited import read_by_header, write_delimited
from monthcast.sources.feeds import filter_valid_dates, parse_feed_rows
from monthcast.sources.tables import CONTROL_SCHEMA, Tables
from monthcast.storage import materialize, new_temp_path, scratch_table

FEED_KEYS = ("feed_id",)


def validate_feeds(parsed_df: DataFrame) -> DataFrame:
    """Return one row per feed with its data quality issue counts and status.

    A single-row feed or an unparseable date is an ``ERROR``. Null dimensions, unparseable amounts and
    duplicate rows for a series and date are a ``WARN``.
    """
    row_count = col("n_copies")
    is_null_date = col("day_date").isNull()
    warning_counts = {
        "n_null_verticals": when(col("vertical").isNull(), row_count),
        "n_null_channels": when(col("media_channel").isNull(), row_count),
        "n_bad_amounts": col("n_bad_amounts"),
        "n_repeated": when(~is_null_date, row_count - 1),
    }
    counts = {
        "n_rows": row_count,
        "n_bad_days": when(is_null_date, row_count),
    } | warning_counts
    status = (
        when((col("n_rows") < MIN_ROWS) | (col("n_bad_days") > 0), ERROR)
        .when(sum_columns(warning_counts) > 0, WARN)
        .otherwise(OK)
    )
    return (
        parsed_df.groupBy("feed_id", "day_date", *SERIES)
        .agg(
            F.count("*").alias("n_copies"),
            F.sum("n_bad_amounts").alias("n_bad_amounts"),
        )
        .groupBy("feed_id")
        .agg(*(total(count).alias(name) for name, count in counts.items()))
        .withColumn("status", status)
    )


def evaluate_feed_checks(parsed_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Return one row per feed with its three check results. The first blocking failure sets ``verdict``."""
    dated_df = filter_valid_dates(parsed_df)
    failures_df = (
        check_completeness(dated_df, holidays_df, MEASURES, FEED_KEYS)
        .filter(col("status").isin(*BLOCKING_STATUSES))
        .groupBy("feed_id")
        .agg(
            sort_array(
                collect_list(struct("measure_name", "status", "shortfall"))
            ).alias("failures")
        )
        # Shuffle this small result so one task doesn't hold sort buffers for both the completeness check and the joins.
        .hint("rebalance", "feed_id")
    )
    verdict = (
        when(col("status") == ERROR, "INVALID")
        .when(col("failures").isNotNull(), "INCOMPLETE")
        .when(~col("sufficient"), "INSUFFICIENT")
        .otherwise("PUBLISHED")
    )
    return (
        validate_feeds(parsed_df)
        .join(failures_df, "feed_id", "left")
        .join(history_sufficiency(dated_df, FEED_KEYS), "feed_id", "left")
        .withColumn("verdict", verdict)
    )


def forecast_valid_feeds(
    parsed_df: DataFrame, valid_feeds_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Forecast to month end for ``valid_feeds_df``, which has one (``feed_id``, ``anchor_day``) row per feed.

    Feeds with the same anchor day share a schedule. Its size depends on the number of dates rather than feeds,
    so it can be joined without shuffling the feed rows. Only placeholders are generated per feed.
    """
    n_feeds, n_anchor_days = valid_feeds_df.agg(
        F.count("*"), count_distinct("anchor_day")
    ).first()
    valid_rows_df = parsed_df.join(
        broadcast_if_fits(valid_feeds_df, n_feeds), "feed_id"
    )
    forecast_df = forecast_month(
        valid_rows_df,
        holidays_df,
        [*FEED_KEYS, *SERIES],
        MEASURES,
        ["anchor_day"],
        placeholders=False,
        anchors=valid_feeds_df.select("anchor_day").distinct(),
        n_inputs=n_anchor_days,
    )
    forecast_df = with_placeholders(
        forecast_df, period_schedule(anchor_days(valid_rows_df, FEED_KEYS))
    )
    return select_output_columns(forecast_df, SERIES, MEASURES, FEED_KEYS)


def publish_feeds(
    raw_df: DataFrame,
    holidays_df: DataFrame,
    target: SnapshotFolder,
    findings_path: str,
    run_ts: datetime,
) -> DataFrame:
    """Check every feed, write the findings, and publish the feeds that pass. Return the findings.

    Feeds that are blocked or missing from this delivery keep any rows published earlier that day. Feeds already
    published by a run with a later timestamp keep those rows and are marked ``SUPERSEDED``.
    """
    parsed_df = parse_feed_rows(raw_df).select(
        "feed_id", "day_date", *SERIES, *MEASURES, "n_bad_amounts"
    )
    with scratch_table(parsed_df, "typed-feeds") as staged_df:
        findings_df = publish_table(
            evaluate_feed_checks(staged_df, holidays_df), findings_path
        )
        valid_feeds_df = findings_df.filter(col("verdict") == "PUBLISHED").select(
            "feed_id", "anchor_day"
        )
        superseded_df = target.replace_keys(
            forecast_valid_feeds(staged_df, valid_feeds_df, holidays_df),
            valid_feeds_df.select("feed_id"),
            run_ts,
        )
    if superseded_df.isEmpty():
        return findings_df
    flagged_df = findings_df.join(
        superseded_df.withColumn("outcome", lit("SUPERSEDED")), "feed_id", "left"
    )
    return publish_table(
        flagged_df.withColumn("verdict", coalesce("outcome", "verdict")).drop(
            "outcome"
        ),
        findings_path,
    )


def feed_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse feed rows into a daily table, quarantining rows with unparseable dates along with their raw text.

    Both outputs are partitions of one table, so they are written in one pass and published in one commit.
    """
    is_quarantined = col("day_date").isNull()
    parsed_df = parse_feed_rows(Tables(spark, data_dir).feeds).select(
        "feed_id",
        "day_date",
        weekday("day_date").alias("dow"),
        *SERIES,
        *MEASURES,
        "n_bad_amounts",
        is_quarantined.alias("quarantined"),
        when(is_quarantined, col("delivered")).alias("delivered"),
    )
    partition = when(is_quarantined, "quarantine").otherwise("daily")
    table = VersionedTable(
        spark, output_dir or new_temp_path(spark, "feed-ingest"), partition
    )
    table.replace(parsed_df, ["daily", "quarantine"])
    return table.read().drop("delivered")


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality issue counts and a validation status for each delivered feed."""
    return validate_feeds(parse_feed_rows(Tables(spark, data_dir).feeds))


def feed_history_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest date, its position in the month, and whether the feed has enough history."""
    return history_sufficiency(
        parse_feed_rows(Tables(spark, data_dir).feeds), FEED_KEYS
    )


def feed_completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completeness of each feed's latest day against that feed's same-weekday history."""
    tables = Tables(spark, data_dir)
    dated_df = filter_valid_dates(parse_feed_rows(tables.feeds))
    return check_completeness(dated_df, tables.holidays, MEASURES, FEED_KEYS).drop(
        "n_comparators"
    )


def feed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each feed at row level to the end of its anchor month, with no blocking checks."""
    tables = Tables(spark, data_dir)
    parsed_df = parse_feed_rows(tables.feeds)
    anchors_df = materialize(anchor_days(parsed_df, FEED_KEYS), "feed-anchors")
    return forecast_month(
        parsed_df,
        tables.holidays,
        SERIES,
        MEASURES,
        FEED_KEYS,
        anchors=anchors_df,
        n_inputs=anchors_df.count(),
    )


def feed_gated_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = DEFAULT_RUN_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full job for all feeds and return each feed's verdict with a summary of its rows in the target."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "feed-publish")
    target = SnapshotFolder(spark, f"{output_dir}/snapshots")
    findings_df = publish_feeds(
        tables.feeds, tables.holidays, target, f"{output_dir}/findings", run_ts
    )
    summary_df = (
        target.read(run_ts.date())
        .groupBy("feed_id")
        .agg(
            count_if(col("record_type") == ACTUAL).alias("n_actual"),
            count_if(col("record_type") == FORECAST).alias("n_forecast"),
            F.sum(sum_columns(REVENUE_MEASURES)).alias("month_revenue"),
        )
    )
    return (
        findings_df.select("feed_id", "verdict")
        .join(summary_df, "feed_id", "left")
        .fillna(0)
    )


def load_control_totals(tables: Tables, path: str | None = None) -> DataFrame:
    """Read finance's control totals from the CSV files at ``path``.

    If no path is given, the data directory's control totals are first exported to CSV as an audit record of
    what the run compared against.
    """
    if path is None:
        path = new_temp_path(tables.spark, "control-totals")
        write_delimited(tables.control_totals, path)
    return read_by_header(tables.spark, path, CONTROL_SCHEMA)


def compute_month_contributions(
    daily_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Compute each row's contribution to its feed's projected month, as both an actual and a forecast source."""
    anchors_df = daily_df.groupBy("feed_id").agg(F.max("day_date").alias("anchor_day"))
    n_feeds, n_anchor_days = anchors_df.agg(
        F.count("*"), count_distinct("anchor_day")
    ).first()
    weights_df = compute_source_weights(
        anchors_df.select("anchor_day").distinct(), holidays_df
    )
    anchored_df = daily_df.join(broadcast_if_fits(anchors_df, n_feeds), "feed_id")
    weighted_df = anchored_df.join(
        broadcast_if_fits(weights_df, n_anchor_days * MAX_MONTH_DAYS),
        ["anchor_day", "day_date"],
    )
    return scale_measures(weighted_df, MEASURES, col("weight"))


def reconcile_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    control_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile projected month totals per feed and vertical with control totals, and report which feeds match."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "reconciliation")
    control_df = load_control_totals(tables, control_files)
    daily_df = daily_rollup(
        parse_feed_rows(tables.feeds), ["feed_id", "vertical"], MEASURES
    )
    with scratch_table(daily_df, "feed-days") as staged_df:
        reconciled_df = reconcile(
            compute_month_contributions(staged_df, tables.holidays),
            control_df,
            ["feed_id", "vertical"],
            MEASURES,
        )
        reconciled_df = publish_table(reconciled_df, f"{output_dir}/totals")
    publish_table(
        summarize_reconciliation(reconciled_df, FEED_KEYS), f"{output_dir}/feeds"
    )
    return reconciled_df
