"""Test boundary cases of the completeness gate, history sufficiency check and reconciliation."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from monthcast.functions.amounts import round_to_tens
from monthcast.operators.completeness import Thresholds, check_completeness
from monthcast.operators.holidays import holidays_of
from monthcast.operators.reconciliation import reconcile, summarize_reconciliation
from monthcast.operators.sufficiency import history_sufficiency
from tests.support import make_df

ANCHOR = date(2024, 11, 13)


def run_completeness_gate(spark, totals, modifiers=None, **options):
    """Check weekly ``totals`` going back from the anchor date. An extra row on another weekday must be ignored."""
    rows = [
        (ANCHOR - timedelta(weeks=weeks_ago), float(total))
        for weeks_ago, total in enumerate(totals)
    ]
    daily_df = make_df(
        spark, [*rows, (ANCHOR - timedelta(1), 1e6)], "day_date date, value double"
    )
    return check_completeness(
        daily_df, holidays_of(spark, modifiers or {}), ["value"], **options
    ).first()


@pytest.mark.parametrize(
    ("totals", "shortfall", "status"),
    [
        ([100, 90, 100], None, "PASS"),
        ([90, 100, 400], 0.1, "PASS"),
        ([60.01, 100], 0.3999, "PASS"),
        ([60, 100], 0.4, "WARN"),
        ([0.66, 1.1], 0.4, "WARN"),
        ([40, 100], 0.6, "FAIL"),
        ([100, 90, 95, 100, 400], 0.75, "FAIL"),
        ([-10, 0], None, "FAIL"),
        ([-15, -10], 0.5, "WARN"),
        ([100], None, "NO_BASELINE"),
    ],
)
def test_completeness_gate_status(spark, totals, shortfall, status):
    result = run_completeness_gate(spark, totals)
    assert (result.shortfall, result.status) == (pytest.approx(shortfall), status)


def test_holiday_dip_is_not_flagged_as_partial_load(spark):
    assert run_completeness_gate(spark, [50, 100]).status == "WARN"
    assert run_completeness_gate(spark, [50, 100], {ANCHOR: 0.5}).status == "PASS"


def test_thresholds_are_configurable(spark):
    assert (
        run_completeness_gate(
            spark, [90, 100], thresholds=Thresholds(warn=0.05, fail=0.1)
        ).status
        == "FAIL"
    )


@pytest.mark.parametrize(
    ("anchor", "phase", "needed", "left"),
    [
        (date(2019, 12, 1), "mid_month", 1, 30),
        (date(2019, 12, 2), "first_7_days", 7, 29),
        (date(2019, 12, 7), "first_7_days", 7, 24),
        (date(2019, 12, 8), "mid_month", 8, 23),
        (date(2019, 12, 31), "EOM", 31, 0),
        (date(2020, 2, 28), "mid_month", 28, 1),
        (date(2020, 2, 29), "EOM", 29, 0),
    ],
)
def test_required_history_per_phase(spark, anchor, phase, needed, left):
    rows = [
        (n_days, anchor - timedelta(days_ago))
        for n_days in (needed - 1, needed)
        for days_ago in range(n_days)
    ]
    for row in history_sufficiency(
        make_df(spark, rows * 2, "n_days int, day_date date"), ["n_days"]
    ).collect():
        assert (row.phase, row.days_needed, row.days_left) == (phase, needed, left)
        assert row.sufficient == (row.n_days == needed)


def test_round_to_tens_rounds_half_to_even_despite_floating_point_noise(spark):
    cases = {
        25.0: 20,
        35.0: 40,
        -25.0: -20,
        25.000000001: 20,
        34.999999999: 40,
        25.001: 30,
    }
    rounded_df = make_df(
        spark, [(amount,) for amount in cases], "amount double"
    ).select("*", round_to_tens(col("amount")))
    assert dict(rounded_df.collect()) == cases


def test_reconciliation_matches_by_key_and_measure_name(spark):
    forecast = [
        (1, "a", 12.0, 1.0),
        (1, "a", 12.0, None),
        (1, None, 9.0, 9.0),
        (2, "a", 50.0, 0.0),
        (2, "b", 0.0, 0.0),
    ]
    control = [(0.0, 21.0, "a", 1), (0.0, 60.0, "a", 2), (0.0, 0.0, "c", 2)]
    reconciled_df = reconcile(
        make_df(spark, forecast, "feed int, line string, x double, y double"),
        make_df(spark, control, "y double, x double, line string, feed int"),
        ["feed", "line"],
        ["x", "y"],
    )
    statuses = {
        (row.feed, row.line): row.status
        for row in reconciled_df.filter("measure_name = 'x'").collect()
    }
    assert statuses == {
        (1, "a"): "MATCH",
        (2, "a"): "DIFFERENT",
        (2, "b"): "NO_CONTROL",
        (2, "c"): "NO_FORECAST",
    }
    summary_df = summarize_reconciliation(reconciled_df, ["feed"])
    assert {row.feed: row.all_match for row in summary_df.collect()} == {
        1: True,
        2: False,
    }
