"""Check physical plans for performance problems that small test tables would not reveal."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from monthcast.operators.extract import campaign_revenue, deduplicate_deliveries
from monthcast.operators.holidays import holidays_of
from monthcast.operators.projection import forecast_month
from monthcast.plans import daily_run, feeds, projections, replay
from monthcast.reports import (
    arrivals,
    backtests,
    campaigns,
    fact_quality,
    gate,
    outlook,
    snapshots,
)
from monthcast.sources.tables import Tables
from tests.support import days, fact, discover_jobs, write_tables


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    "job",
    [
        daily_run.month_forecast,
        daily_run.completeness_gate,
        feeds.feed_forecasts,
        feeds.feed_completeness_gate,
        *discover_jobs(
            projections,
            arrivals,
            backtests,
            campaigns,
            fact_quality,
            gate,
            outlook,
            snapshots,
        ),
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, sample, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas",
        get_formatted_plan(job(spark, sample)),
    )


def test_dataframe_and_sql_extracts_push_down_filters_to_every_scan(spark, sample):
    sql_extract_df = daily_run.run_revenue_extract(
        Tables(spark, sample), date(2024, 11, 14)
    )
    for df in (daily_run.month_forecast(spark, sample), sql_extract_df):
        scans = re.findall(
            r"PushedFilters: (.*)\nReadSchema: struct<created_day",
            get_formatted_plan(df),
        )
        assert scans and all(
            "2024-10-13" in scan and "2024-11-13" in scan and "Insurance" in scan
            for scan in scans
        )


def test_forecast_scans_amounts_once_without_shuffle_joins(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_formatted_plan(daily_run.month_forecast(spark, sample))
    assert len(re.findall("ReadSchema: .*click_revenue_net", plan)) == 1
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan)


def test_replay_scans_only_run_lookback_windows(spark, tmp_path):
    runs = [
        (1, datetime(2024, 3, 1, 6), True),
        (2, datetime(2024, 11, 13, 6), True),
        (3, datetime(2024, 11, 14), True),
    ]
    tables = Tables(spark, write_tables(tmp_path, job_runs=runs))
    plan = get_formatted_plan(
        replay.aggregate_arrivals(tables.facts, replay.RunTimes(tables.job_runs))
    )
    [scan] = re.findall(r"PushedFilters: (.*)\nReadSchema: struct<created_day", plan)
    assert re.findall(r"\d+-\d+-\d+", scan) == [
        "2024-01-29",
        "2024-02-29",
        "2024-10-12",
        "2024-11-13",
    ]


def test_daily_arrivals_scan_amounts_once_and_prune_series_columns(spark, sample):
    tables = Tables(spark, sample)
    plan = get_formatted_plan(
        replay.aggregate_daily_arrivals(
            replay.get_visible_facts(tables.facts, replay.RunTimes(tables.job_runs))
        )
    )
    [columns] = re.findall("ReadSchema: (.*click_revenue_net.*)", plan)
    assert "media_channel" not in columns and "Window" not in plan


def test_latest_view_scans_only_latest_uploads(spark, sample):
    scans = re.findall(
        "PushedFilters: (.*)",
        get_formatted_plan(snapshots.snapshot_latest_view(spark, sample)),
    )
    assert len(scans) == 2 and all("upload_date,2024-11-14" in scan for scan in scans)


def test_feed_forecast_plan_has_one_feed_scan_and_no_shuffled_hash_join(spark, sample):
    plan = get_formatted_plan(feeds.feed_forecasts(spark, sample))
    assert plan.count("daily_feeds.parquet") == 1 and "ShuffledHashJoin" not in plan


def test_feed_completeness_gate_does_not_shuffle_by_measure(spark, sample):
    keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        get_formatted_plan(feeds.feed_completeness_gate(spark, sample)),
    )
    assert [re.sub(r"#\d+L?", "", key) for key in keys if "feed_id" in key] == [
        "day_date, feed_id",
        "feed_id",
    ]


@pytest.mark.parametrize(
    ("max_broadcast_rows", "join"), [(1_000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_audit_groups_only_duplicate_facts_by_delivery(
    spark, sample, monkeypatch, max_broadcast_rows, join
):
    monkeypatch.setattr(
        "monthcast.operators.frames.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_formatted_plan(fact_quality.repeated_delivery_audit(spark, sample))
    assert re.findall(r"(\w+Join) ([A-Z]\w+)", plan) == [(join, "Inner")]
    assert not re.search(r"hashpartitioning\([^)]*loaded_at", plan)


def test_preview_does_not_shuffle_facts(spark, sample):
    assert not re.search(
        r"hashpartitioning\([^)]*fact_id",
        get_formatted_plan(outlook.sampled_forecast_preview(spark, sample)),
    )


@pytest.mark.parametrize("n_campaigns", [100, 400])
def test_partition_size_stays_bounded_as_campaign_count_grows(
    spark, tmp_path, monkeypatch, n_campaigns
):
    monkeypatch.setattr("monthcast.operators.extract.FACTS_PER_TASK", 500)
    keys = [
        (day, campaign)
        for day in days(date(2024, 10, 17), date(2024, 11, 13))
        for campaign in range(n_campaigns)
    ]
    bookings = [fact(day, campaign_id=campaign) for day, campaign in keys]
    refund = fact(date(2024, 11, 1), -130, campaign_id=7)
    daily_df = campaign_revenue(
        Tables(spark, write_tables(tmp_path, revenue_facts=[*bookings, refund])).facts
    )
    rows = daily_df.withColumn("task", spark_partition_id()).collect()
    expected = dict.fromkeys(keys, 100) | {(date(2024, 11, 1), 7): -30}
    assert sorted(
        ((day, campaign), revenue) for day, campaign, revenue, _ in rows
    ) == sorted(expected.items())
    assert max(Counter(row.task for row in rows).values()) <= 2 * 500


def test_campaign_revenue_pushes_down_filter_and_aggregates_after_single_shuffle(
    spark, tmp_path
):
    facts_df = Tables(
        spark, write_tables(tmp_path, revenue_facts=[fact(date(2024, 11, 1))])
    ).facts
    plan = get_formatted_plan(
        campaign_revenue(facts_df).where(col("day_date") < date(2024, 11, 14))
    )
    assert re.findall(r"\(\d+\) (Exchange|HashAggregate)", plan) == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
    ]
    assert re.search(r"PushedFilters: .*created_day,2024-11-14", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample):
    for df in (
        outlook.top_margin_movers(spark, sample),
        deduplicate_deliveries(Tables(spark, sample).facts),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_formatted_plan(df))


def test_large_input_count_uses_shuffle_join_and_splits_skewed_partition(spark):
    daily_df = spark.range(200_000, numPartitions=8).select(
        when(col("id") % 3 > 0, 0).otherwise(col("id") % 300).alias("feed"),
        lit(date(2024, 11, 30)).alias("day_date"),
        rand(1).alias("value"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        forecast_df = forecast_month(
            daily_df, holidays_of(spark, {}), [], ["value"], ["feed"], n_inputs=10**6
        )
        assert len(forecast_df.toArrow()) == 200_000
        assert "SortMergeJoin(skew=true)" in get_formatted_plan(forecast_df)
