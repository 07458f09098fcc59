"""Test that sketch and sample estimates are within their error bounds of the exact values."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from monthcast.reports.arrivals import approx_load_delay_quantiles
from monthcast.reports.backtests import forecast_error_bands
from monthcast.reports.campaigns import approx_active_campaigns
from monthcast.reports.outlook import sampled_forecast_preview
from monthcast.sources.tables import FACT_SCHEMA
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    days,
    run_reference_query,
    fact,
    pair_rows_by_key,
    rows_of,
    write_tables,
)


def assert_near_quantile(value, sorted_values, quantile, rank_error):
    ranks = (
        math.floor((quantile - rank_error) * len(sorted_values)),
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1,
    )
    low, high = (
        sorted_values[min(max(rank, 1), len(sorted_values)) - 1] for rank in ranks
    )
    assert low <= value <= high or value in (pytest.approx(low), pytest.approx(high))


def assert_campaign_counts(spark, data_dir):
    estimates = rows_of(approx_active_campaigns(spark, data_dir))
    exact_counts = run_reference_query("active_campaigns", data_dir)
    for estimate, expected in pair_rows_by_key(
        estimates, exact_counts, "day_date", "vertical"
    ):
        assert estimate["n_rows"] == expected["n_rows"]
        for name in ("campaigns_day", "campaigns_week", "campaigns_month"):
            assert estimate[name] == pytest.approx(
                expected[name], rel=0.05, abs=2 if expected[name] else 0
            )


def assert_sample_in_bounds(spark, data_dir):
    preview = rows_of(sampled_forecast_preview(spark, data_dir))
    for estimate, expected in pair_rows_by_key(
        preview, run_reference_query("fact_contributions", data_dir), "vertical"
    ):
        assert estimate["n_facts"] == expected["n_facts"]
        assert (
            abs(estimate["n_sampled"] - expected["n_facts"] / 10)
            <= 1.5 * math.sqrt(expected["n_facts"]) + 2
        )
        assert abs(estimate["estimate"] - expected["total"]) <= 18 * math.sqrt(
            expected["squares"]
        )
    return preview


def test_active_campaigns(spark, any_data):
    assert_campaign_counts(spark, any_data)


def test_active_campaigns_with_cardinality_above_sketch_size(spark, tmp_path):
    dates = days(date(2024, 10, 29), date(2024, 11, 2))
    facts = [
        fact(dates[campaign_id % 5], campaign_id=campaign_id)
        for campaign_id in range(100_000)
    ]
    assert_campaign_counts(spark, write_tables(tmp_path, revenue_facts=facts))


def test_load_delay_quantiles(spark, any_data):
    estimates = rows_of(approx_load_delay_quantiles(spark, any_data))
    for estimate, expected in pair_rows_by_key(
        estimates, run_reference_query("load_delays", any_data), "media_channel", "dow"
    ):
        delays = expected["ordered"]
        assert (estimate["n_rows"], estimate["max_hours"]) == (
            len(delays),
            pytest.approx(delays[-1], abs=1e-12),
        )
        for percentile in (50, 90, 99):
            assert_near_quantile(
                estimate[f"p{percentile}_hours"], delays, percentile / 100, 0.002
            )


def test_error_bands(spark, any_data):
    bands = rows_of(forecast_error_bands(spark, any_data))
    for band, expected in pair_rows_by_key(
        bands,
        run_reference_query("backtest_outcomes", any_data),
        "vertical",
        "days_left",
    ):
        assert band["n_cases"] == len(expected["ordered"])
        for name, quantile in {"low": 0.1, "mid": 0.5, "high": 0.9}.items():
            assert_near_quantile(
                band[f"{name}_factor"], expected["ordered"], quantile, 0.01
            )


def test_sampled_preview(spark, any_data):
    assert_sample_in_bounds(spark, any_data)


def test_sampling_treats_duplicates_separately_and_is_independent_of_partitioning(
    spark, tmp_path
):
    month_end = date(2024, 10, 31)
    facts = [fact(month_end, 2)] * 3000 + [fact(month_end, 2) for _ in range(6000)]
    data_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table(facts, FACT_SCHEMA),
        tmp_path / "revenue_facts.parquet",
        row_group_size=1000,
    )
    [preview] = assert_sample_in_bounds(spark, data_dir)
    assert preview["estimate"] == pytest.approx(20 * preview["n_sampled"])
    assert preview["std_error"] == pytest.approx(
        math.sqrt(90 * 4 * preview["n_sampled"])
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    assert_same_rows(
        assert_sample_in_bounds(small_partition_session, data_dir), [preview]
    )
