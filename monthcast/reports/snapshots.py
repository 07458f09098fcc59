"""Reports on published snapshots: latest values, revisions, forecast accuracy and data integrity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_sub,
    explode,
    lag,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from monthcast.functions.amounts import (
    sum_columns,
    sum_money,
    or_zero,
    safe_ratio,
    to_money,
    total,
)
from monthcast.functions.dates import month_position, source_day
from monthcast.operators.extract import (
    REVENUE,
    REVENUE_MEASURES,
    SERIES,
    extract_history,
)
from monthcast.operators.frames import counted_lookup, join_null_safe, broadcast_if_fits
from monthcast.operators.projection import ACTUAL, FORECAST
from monthcast.periods import DEFAULT_RUN_DAY, build_day_filter
from monthcast.sources.tables import Tables


def get_published_revenue(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring ``updated_at``, and add their total ``revenue`` as a money column."""
    revenue = sum_columns(to_money(col(name)) for name in REVENUE_MEASURES)
    return snapshots_df.drop("updated_at").distinct().withColumn("revenue", revenue)


def get_latest_upload_dates(snapshots_df: DataFrame) -> dict[int, int]:
    """Map each month's start date to the latest upload date with rows for it, both as days since the Unix epoch."""
    month_start = unix_date(trunc("day_date", "month"))
    return dict(
        snapshots_df.groupBy(month_start)
        .agg(unix_date(F.max("upload_date")))
        .dropna()
        .collect()
    )


def snapshot_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload for each month, keeping only the most recent write per day and series.

    Only those uploads are read. The most recent write is found with an aggregation and a join because, unlike a
    window, they can spread a skewed series across tasks.
    """
    snapshots_df = Tables(spark, data_dir).snapshots
    latest_uploads = get_latest_upload_dates(snapshots_df)
    upload_map = create_map(
        *(lit(day) for pair in latest_uploads.items() for day in pair)
    ).cast("map<int,int>")
    is_latest_upload = upload_map[unix_date(trunc("day_date", "month"))] == unix_date(
        "upload_date"
    )
    latest_df = snapshots_df.filter(
        build_day_filter("upload_date", set(latest_uploads.values())) & is_latest_upload
    )
    last_writes_df = latest_df.groupBy("day_date", *SERIES).agg(
        F.max("updated_at").alias("updated_at")
    )
    return (
        join_null_safe(latest_df, last_writes_df, last_writes_df.columns, "left_semi")
        .select(snapshots_df.columns)
        .distinct()
    )


def pair_consecutive_uploads(snapshots_df: DataFrame) -> DataFrame:
    """Pair each upload with the previous upload for the same month, including both anchor dates."""
    last_actual_date = F.max(when(col("record_type") == ACTUAL, col("day_date")))
    upload_window = Window.partitionBy("month_start").orderBy("current_upload")
    return (
        snapshots_df.groupBy("month_start", col("upload_date").alias("current_upload"))
        .agg(
            coalesce(last_actual_date, date_sub("month_start", 1)).alias(
                "current_anchor"
            )
        )
        .withColumns(
            {
                f"previous_{name}": lag(f"current_{name}").over(upload_window)
                for name in ("upload", "anchor")
            }
        )
        .filter(col("previous_upload").isNotNull())
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each series' monthly revenue between consecutive uploads by cause.

    ``restated`` covers days that were already actuals, ``realized`` covers days that have become actuals, and
    ``reforecast`` covers days that are still forecast.
    """
    snapshots_df = Tables(spark, data_dir).snapshots.withColumn(
        "month_start", trunc("day_date", "month")
    )
    upload_pairs_df = pair_consecutive_uploads(snapshots_df).withColumn(
        "upload_date", explode(array("previous_upload", "current_upload"))
    )
    revenue = col("revenue")
    is_current = col("upload_date") == col("current_upload")
    signed_revenue = when(is_current, revenue).otherwise(-revenue)
    was_actual, is_actual = (
        col("day_date") <= col(anchor)
        for anchor in ("previous_anchor", "current_anchor")
    )
    return (
        get_published_revenue(snapshots_df)
        .join(counted_lookup(upload_pairs_df), ["month_start", "upload_date"])
        .groupBy("month_start", "current_upload", "previous_upload", *SERIES)
        .agg(
            sum_money(when(~is_current, revenue)).alias("previous_total"),
            sum_money(when(is_current, revenue)).alias("current_total"),
            sum_money(when(was_actual, signed_revenue)).alias("restated"),
            sum_money(when(~was_actual & is_actual, signed_revenue)).alias("realized"),
            sum_money(when(~was_actual & ~is_actual, signed_revenue)).alias(
                "reforecast"
            ),
        )
        .withColumnRenamed("current_upload", "upload_date")
    )


def snapshot_accuracy(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute forecast error per upload and vertical against the actuals that have since arrived.

    A series with actuals but no forecast on a forecast day also counts toward the error.
    """
    tables = Tables(spark, data_dir)
    forecast_df = tables.snapshots.filter(
        (col("record_type") == FORECAST) & (col("day_date") < run_day)
    )
    scored_days_df = forecast_df.select("upload_date", "day_date").distinct()
    n_scored, first_day = scored_days_df.agg(count("*"), F.min("day_date")).first()
    actuals_df = (
        extract_history(tables.facts, run_day, REVENUE)
        .filter(col("day_date") >= first_day)
        .join(broadcast_if_fits(scored_days_df, n_scored), "day_date")
        .withColumnRenamed("revenue", "actual")
    )
    forecast = col("forecast")
    actual = col("actual")
    return (
        get_published_revenue(forecast_df)
        .unionByName(actuals_df, allowMissingColumns=True)
        .groupBy("upload_date", "day_date", *SERIES)
        .agg(F.sum("revenue").alias("forecast"), sum_money(actual).alias("actual"))
        .groupBy("upload_date", "vertical")
        .agg(
            count("*").alias("n_cases"),
            count_if(forecast.isNull()).alias("n_unforecast"),
            sum_money(forecast).alias("forecast_revenue"),
            sum_money(actual).alias("actual_revenue"),
            sum_money(F.abs(or_zero(forecast) - actual)).alias("abs_error"),
        )
        .withColumn("error_share", safe_ratio(col("abs_error"), col("actual_revenue")))
    )


def audit_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return violation counts and a ``passed`` flag for each upload date. Placeholder rows are not violations."""
    day = col("day_date")
    mapped_from = col("mapped_from")
    anchor = col("anchor_day")
    n_rows = col("count")
    is_actual = col("record_type") == ACTUAL
    is_forecast = col("record_type") == FORECAST
    is_placeholder = is_forecast & mapped_from.isNull() & coalesce(*SERIES).isNull()
    in_month = trunc(day, "month") == trunc(anchor, "month")
    has_valid_source = col("is_placeholder") | (mapped_from == source_day(day, anchor))
    is_valid = (is_actual & mapped_from.isNull()) | (
        is_forecast & (day > anchor) & in_month & has_valid_source
    )
    # These rules do not depend on the series, so pre-aggregate to limit the window to distinct days and source dates.
    rule_stats_df = (
        snapshots_df.groupBy(
            "upload_date",
            day,
            mapped_from,
            "record_type",
            is_placeholder.alias("is_placeholder"),
        )
        .count()
        .withColumn(
            "anchor_day",
            F.max(when(is_actual, day)).over(Window.partitionBy("upload_date")),
        )
        .groupBy("upload_date", "anchor_day")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            total(when(col("is_placeholder"), n_rows)).alias("n_placeholders"),
            F.sum(when(is_valid, 0).otherwise(n_rows)).alias("n_unsound"),
            count_distinct(when(in_month, day)).alias("n_days"),
        )
    )
    key_stats_df = snapshots_df.groupBy("upload_date").agg(
        count_distinct("updated_at").alias("n_write_times"),
        count_distinct(struct(day, *SERIES)).alias("n_keys"),
    )
    n_violations = sum_columns(["n_repeated", "n_unsound", "n_missing_days"])
    return (
        rule_stats_df.join(key_stats_df, "upload_date")
        .select(
            "upload_date",
            "anchor_day",
            "n_rows",
            "n_write_times",
            (col("n_rows") - col("n_keys")).alias("n_repeated"),
            "n_placeholders",
            "n_unsound",
            (month_position(anchor)["days_in_month"] - col("n_days")).alias(
                "n_missing_days"
            ),
        )
        .withColumn(
            "passed",
            anchor.isNotNull() & (col("n_write_times") == 1) & (n_violations == 0),
        )
    )


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every snapshot for duplicate keys, mixed write timestamps, missing days and invalid weekday mappings."""
    return audit_snapshots(Tables(spark, data_dir).snapshots)
