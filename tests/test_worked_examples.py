"""Edge-case tests for each report, using small inputs and hand-calculated expected results.

The run date is Thursday, 14 November 2024, so Wednesday the 13th is the forecast source for the 20th and 27th.
"""

import math
from datetime import date, datetime, time, timedelta

import pytest

from monthcast.models.trend import trend_weekday_regression
from monthcast.plans import calendars, daily_table, projections, replay
from monthcast.reports import (
    arrivals,
    backtests,
    campaigns,
    corrections,
    fact_quality,
    gate,
    holiday_effects,
    outlook,
    snapshots,
)
from tests.support import (
    assert_same_rows,
    days,
    fact,
    morning_after,
    rows_of,
    write_tables,
)

CLICK_REVENUE_FILTER = "measure_name = 'click_revenue'"
PET_VERTICAL = "Pet Insurance"


def october(day: int) -> date:
    return date(2024, 10, day)


def november(day: int) -> date:
    return date(2024, 11, day)


def make_snapshot_row(
    upload_date: date,
    day: date,
    revenue: float = 1.0,
    hour: int = 6,
    **overrides: object,
) -> dict:
    """Build a snapshot row, labeled Actual if the day precedes the upload date and Forecast otherwise."""
    time_fields = {
        "upload_date": upload_date,
        "updated_at": datetime.combine(upload_date, time(hour)),
        "day_date": day,
    }
    labels = {
        "record_type": "Actual" if day < upload_date else "Forecast",
        "vertical": PET_VERTICAL,
        "media_channel": "search",
    }
    return (
        time_fields
        | labels
        | {"click_revenue": revenue, "call_revenue": 0.0, "lead_revenue": 0.0}
        | overrides
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, facts=(), holidays=(), **tables):
        calendar = [(f"{day:%m/%d/%Y}", None, modifier) for day, modifier in holidays]
        data_dir = tmp_path_factory.mktemp("example")
        return job(
            spark,
            write_tables(
                data_dir, revenue_facts=facts, holiday_calendar=calendar, **tables
            ),
        )

    return run_job


def assert_columns_equal(df, columns: str, *expected: tuple) -> None:
    names = columns.split()
    assert_same_rows(
        rows_of(df.select(names)),
        [dict(zip(names, row, strict=True)) for row in expected],
    )


def test_campaign_projection_repeats_source_week_with_placeholders_for_empty_days(run):
    facts = [
        *[fact(november(13), 10)] * 2,
        fact(november(7), 5, campaign_id=None),
        fact(october(31)),
    ]
    assert_columns_equal(
        run(projections.campaign_weekday_projection, facts),
        "campaign_id day_date mapped_from revenue",
        (1, november(13), None, 20),
        (None, november(7), None, 5),
        *((1, november(day), november(13), 20) for day in (20, 27)),
        *((None, november(day), november(7), 5) for day in (14, 21, 28)),
        *(
            (None, november(day), None, 0)
            for day in (15, 16, 17, 18, 19, 22, 23, 24, 25, 26, 29, 30)
        ),
    )
    assert_columns_equal(
        run(projections.campaign_weekday_projection, facts[-1:]),
        "dow record_type",
        (3, "Actual"),
    )


def test_shipment_forecast_adjusts_for_holiday_anchor(run):
    line_items = [
        (datetime(2000, 11, 10, 23, 59), None, "O", 100.0, math.nan),
        (datetime(2000, 11, 14), "R", "O", 1.0, 1.0),
    ]
    forecast_df = run(projections.shipment_forecast, lineitem=line_items).filter(
        "l_linestatus = 'O'"
    )
    expected = [
        (date(2000, 11, day), None, revenue, 0)
        for day, revenue in [(10, 80), (17, 125), (24, 62.5)]
    ]
    assert_columns_equal(
        forecast_df, "day_date l_returnflag revenue quantity", *expected
    )


def test_quarter_forecast_keeps_actuals_unscaled_and_includes_empty_months(run):
    facts = [fact(november(13), 10), fact(date(2024, 9, 30), campaign_id=2)]
    quarter_df = run(
        projections.quarter_end_forecast,
        facts,
        [(november(13), 0.5), (date(2024, 12, 25), 0.25)],
    )
    expected = (
        (october(1), 0, 0),
        (november(1), 10, 2 * 20),
        (date(2024, 12, 1), 0, 3 * 20 + 5),
    )
    assert_columns_equal(
        quarter_df, "month_start actual_revenue forecast_revenue", *expected
    )


def test_channel_is_lagging_at_six_days_behind_and_stopped_at_seven(run):
    latest_days = {"current": 13, "lagging": 7, "stopped": 6}
    facts = [
        fact(november(day), media_channel=channel)
        for channel, day in latest_days.items()
    ]
    forecast_df = run(projections.lagging_channel_forecast, facts)
    expected_days = {
        "current": (13, 20, 27),
        "lagging": (7, 14, 21, 28),
        "stopped": (6,),
    }
    assert_columns_equal(
        forecast_df,
        "media_channel day_date",
        *(
            (channel, november(day))
            for channel in latest_days
            for day in expected_days[channel]
        ),
    )


def test_latest_view_keeps_tied_writes_and_drops_duplicates(run):
    history = [
        make_snapshot_row(october(31), october(30), 1.0),
        *[make_snapshot_row(november(1), october(31), 2.0)] * 2,
        make_snapshot_row(november(1), november(2), 9.0),
        *(
            make_snapshot_row(
                november(2), november(1), *revenue_and_hour, vertical=None
            )
            for revenue_and_hour in [(3.0, 6), (4.0, 7), (5.0, 7)]
        ),
    ]
    latest_df = run(snapshots.snapshot_latest_view, forecast_snapshots=history)
    assert_columns_equal(
        latest_df,
        "upload_date click_revenue",
        (november(1), 2),
        (november(2), 4),
        (november(2), 5),
    )


def test_revision_is_split_at_previous_and_current_anchor_days(run):
    history = [
        make_snapshot_row(november(2), november(day), 10.0 * day) for day in (1, 2, 3)
    ]
    history += [
        make_snapshot_row(november(3), november(day), revenue)
        for day, revenue in enumerate([11, 22.004, math.inf], 1)
    ]
    history.append(make_snapshot_row(november(3), november(1), 11, hour=9))
    revisions_df = run(snapshots.snapshot_revisions, forecast_snapshots=history)
    assert_columns_equal(
        revisions_df,
        "previous_total current_total restated realized reforecast",
        (60, 33, 1, 2, -30),
    )


def test_accuracy_includes_unforecast_series_and_excludes_run_date(run):
    history = [
        make_snapshot_row(november(2), november(13), 10.0),
        make_snapshot_row(november(2), november(14), 99.0),
    ]
    facts = [
        fact(november(13), 8),
        fact(november(13), 2, media_channel="new"),
        fact(november(12)),
    ]
    accuracy_df = run(snapshots.snapshot_accuracy, facts, forecast_snapshots=history)
    assert_columns_equal(
        accuracy_df,
        "n_cases n_unforecast forecast_revenue actual_revenue abs_error error_share",
        (2, 1, 10, 10, 4, 0.4),
    )


def test_integrity_audit_counts_each_violation_type(run):
    history = [
        *(make_snapshot_row(november(30), november(day)) for day in range(1, 30)),
        make_snapshot_row(november(30), november(30), mapped_from=november(23)),
        make_snapshot_row(november(1), november(1)),
        *(make_snapshot_row(november(29), november(28), hour=hour) for hour in (6, 7)),
        make_snapshot_row(november(29), november(29), mapped_from=november(21)),
        make_snapshot_row(
            november(29), november(30), vertical=None, media_channel=None
        ),
    ]
    assert_columns_equal(
        run(snapshots.snapshot_integrity_audit, forecast_snapshots=history),
        "anchor_day n_rows n_write_times n_repeated n_placeholders n_unsound n_missing_days passed",
        (november(29), 30, 1, 0, 0, 0, 0, True),
        (november(28), 4, 2, 1, 1, 1, 27, False),
        (None, 1, 1, 0, 0, 1, None, False),
    )


def test_baseline_tie_breaks_on_latest_comparator(run):
    facts = [
        fact(november(13), 10),
        fact(november(6), 10),
        fact(october(30), 20),
        fact(october(23), 10),
    ]
    assert_columns_equal(
        run(gate.comparator_deltas, facts, [(november(6), 0.5)]).filter(
            CLICK_REVENUE_FILTER
        ),
        "comparator_day delta is_holiday is_baseline",
        (november(6), 10, True, True),
        (october(30), 10, False, False),
        (october(23), 0, False, False),
    )


def test_channel_completeness_thresholds_are_inclusive(run):
    amounts = {
        "a": (100, 60.01),
        "b": (100, 60),
        "c": (100, 40),
        "d": (100,),
        "e": (-5,),
    }
    facts = [
        fact(november(day), amount, media_channel=channel)
        for channel in amounts
        for day, amount in zip((6, 13), amounts[channel])
    ]
    expected = zip(amounts, ["PASS", "WARN", "FAIL", "MISSING", "PASS"])
    assert_columns_equal(
        run(gate.channel_completeness_gate, facts).filter(CLICK_REVENUE_FILTER),
        "media_channel status",
        *expected,
    )


def test_half_loaded_day_is_detected_at_thresholds_up_to_50_percent(run):
    partial_loads = [
        fact(october(31), 50, loaded_at=datetime(2024, 11, 1, 6, 0, second))
        for second in (0, 1)
    ]
    sweep_df = run(
        gate.gate_threshold_sweep, [fact(october(24)), *partial_loads]
    ).filter(CLICK_REVENUE_FILTER)
    expected = [
        (threshold, threshold <= 50, threshold > 50, 0, 365)
        for threshold in range(10, 100, 10)
    ]
    assert_columns_equal(
        sweep_df, "threshold_pct n_caught n_missed n_false_alarms n_quiet", *expected
    )


def test_adjustment_trace_uses_min_modifier_for_duplicate_holiday(run):
    holidays = [(november(13), 0.5), (november(13), 0.8), (november(27), 0.25)]
    assert_columns_equal(
        run(
            holiday_effects.holiday_adjustment_trace, [fact(november(13), 10)], holidays
        ),
        "day_date softener magnifier revenue_after",
        (november(13), 0.5, 1, 5),
        (november(20), 1, 2, 20),
        (november(27), 0.25, 2, 5),
    )


def test_holiday_with_null_or_zero_modifier_is_flagged_but_not_scaled(run):
    facts = [
        fact(day, 10) for day in (*days(november(1), november(4)), november(14), None)
    ]
    holidays = [(november(1), 0.5), (november(2), None), (november(3), 0)]
    history_df = run(holiday_effects.holiday_normalized_history, facts, holidays)
    expected = zip(
        days(november(1), november(4)), [True, True, True, False], [20, 10, 10, 10]
    )
    assert_columns_equal(history_df, "day_date is_holiday click_revenue", *expected)


def test_modifier_estimates_use_only_past_non_holiday_reference_days(run):
    revenue = {
        october(1): 7,
        october(23): 20,
        october(30): 120,
        november(6): 30,
        november(13): 100,
        november(20): 999,
    }
    holidays = [(october(1), 0.9), (october(30), None), (november(6), 0.4)]
    assert_columns_equal(
        run(
            holiday_effects.holiday_modifier_estimates,
            map(fact, revenue, revenue.values()),
            holidays,
        ),
        "day_date n_reference_days normal_revenue estimated_modifier calendar_modifier",
        (october(1), 0, None, None, 0.9),
        (october(30), 2, 60, 2, 1),
        (november(6), 2, 60, 0.5, 0.4),
    )


def test_profile_distinguishes_null_empty_and_whitespace_values(run):
    amounts = {None: -1, "": -1, " ": 0, "a": None, "A": 2}
    facts = [
        fact(None, amount, media_channel=channel) for channel, amount in amounts.items()
    ]
    assert_columns_equal(
        run(fact_quality.fact_profile, facts).filter(
            "column_name IN ('media_channel', 'click_revenue_net')"
        ),
        "month_start column_name n_rows n_null n_empty n_negative n_distinct",
        (None, "media_channel", 5, 1, 1, 0, 4),
        (None, "click_revenue_net", 5, 1, 0, 2, 3),
    )


def test_label_audit_is_case_and_whitespace_sensitive(run):
    raw_labels = ["Life Insurance", "Life Insurance ", "life insurance", "", None]
    clean_labels = [
        "Insurance, Life",
        "Life Insurance ",
        "life insurance",
        "NULL",
        "NULL",
    ]
    audit_df = run(
        fact_quality.label_audit,
        [fact(None, vertical=label, media_channel="") for label in raw_labels],
    )
    expected = zip(
        raw_labels,
        clean_labels,
        ["KEPT", "KEPT", "NEAR_MISS", "DROPPED", "DROPPED"],
        [1] * 5,
        [None] * 5,
    )
    assert_columns_equal(
        audit_df,
        "raw_vertical clean_vertical outcome n_blank_channels first_day",
        *expected,
    )


def test_exact_copies_and_redeliveries_count_as_duplicates(run):
    original = fact(november(13), 10)
    redelivered_at = datetime(2024, 11, 14, 9)
    facts = [
        original,
        original,
        original | {"loaded_at": redelivered_at, "media_channel": None},
        fact(november(13), 1),
    ]
    assert_columns_equal(
        run(fact_quality.repeated_delivery_audit, facts),
        "media_channel n_rows n_extra revenue extra_revenue last_repeat_at",
        ("search", 3, 1, 21, 10, original["loaded_at"]),
        ("NULL", 1, 1, 10, 10, redelivered_at),
    )
    impact_df = run(corrections.repeated_delivery_impact, facts)
    assert_columns_equal(
        impact_df,
        "media_channel n_extra projected deduplicated",
        ("search", 1, 3 * 21, 3 * 11),
        ("NULL", 1, 30, 0),
    )


@pytest.mark.parametrize("max_broadcast_rows", [1_000, 0])
def test_duplicate_detection_requires_only_id_and_load_time(
    run, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "monthcast.operators.frames.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    first_loaded_at = morning_after(november(13))
    redelivered_at = datetime(2024, 11, 14, 9)
    sparse_fact = fact(None, None, media_channel="", loaded_at=first_loaded_at)
    redated_fact = fact(november(12), 5, media_channel="moved")
    conflicting_fact = fact(november(13), 2, media_channel="unequal")
    facts = [
        *[
            sparse_fact,
            fact(november(13), fact_id=None),
            fact(november(13), loaded_at=None),
        ]
        * 3,
        fact(None, -7, media_channel=None),
        redated_fact,
        *[redated_fact | {"created_day": november(13), "loaded_at": redelivered_at}]
        * 2,
        conflicting_fact,
        fact(
            november(13),
            3,
            media_channel="unequal",
            fact_id=conflicting_fact["fact_id"],
        ),
    ]
    assert_columns_equal(
        run(fact_quality.repeated_delivery_audit, facts),
        "created_day media_channel n_rows n_extra revenue extra_revenue last_repeat_at",
        (None, "NULL", 4, 2, -7, 0, first_loaded_at),
        (november(13), "moved", 2, 2, 10, 10, redelivered_at),
        (november(13), "unequal", 2, 1, 5, 2, first_loaded_at),
    )


def test_nowcast_doubles_revenue_when_half_is_typically_loaded_by_noon(run):
    historical_facts = [
        fact(october(12), 50, loaded_at=morning_after(october(12), 12, days_late))
        for days_late in (0, 31, 32)
    ]
    facts = [
        *historical_facts,
        fact(november(13), 10),
        fact(november(13), 7, vertical="New Insurance"),
    ]
    nowcast_df = run(arrivals.late_revenue_nowcast, facts)
    assert_columns_equal(
        nowcast_df,
        "vertical loaded_share expected_revenue",
        (PET_VERTICAL, 0.5, 20),
        ("New Insurance", None, 7),
    )
    assert_columns_equal(
        run(corrections.late_fact_correction, facts),
        "projected corrected uplift",
        (30, 60, 1),
        (21, 21, 0),
    )


def test_completion_curve_clamps_lags_and_refund_pushes_share_above_one(run):
    amounts_by_load_time = {datetime(2024, 10, 10): 30, datetime(2024, 11, 22): -10}
    facts = [
        fact(october(12), amount, loaded_at=ts)
        for ts, amount in amounts_by_load_time.items()
    ]
    curve_df = run(arrivals.load_completion_curve, [*facts, fact(october(13))])
    expected_before_refund = [(lag, lag == 0, 0.5, 1.5) for lag in range(33)]
    assert_columns_equal(
        curve_df,
        "lag_days n_rows row_share revenue_share",
        *expected_before_refund,
        (33, 1, 1, 1),
    )


def test_null_channel_is_distinct_from_subtotal(run):
    assert_columns_equal(
        run(
            outlook.projected_month_totals, [fact(november(13), 10, media_channel=None)]
        ),
        "grain vertical media_channel actual_revenue forecast_revenue",
        ("series", PET_VERTICAL, "NULL", 10, 20),
        ("vertical", PET_VERTICAL, None, 10, 20),
        ("channel", None, "NULL", 10, 20),
        ("total", None, None, 10, 20),
    )


def test_cumulative_curve_fills_missing_days_and_decreases_after_refund(run):
    curve_df = run(
        outlook.cumulative_month_curve, [fact(november(2), 10), fact(november(13), -1)]
    )
    running_totals = [0] + [10] * 11 + [9] * 7 + [8] * 7 + [7] * 4
    expected = zip(
        days(november(1), november(30)),
        ["Actual"] * 13 + ["Forecast"] * 17,
        running_totals,
    )
    assert_columns_equal(curve_df, "day_date record_type running_revenue", *expected)


def test_prior_month_to_date_ends_on_anchor_day_of_month(run):
    facts = [
        fact(november(13), 10),
        fact(october(13), 5),
        fact(october(14), 10),
        fact(date(2023, 11, 30), -1),
    ]
    assert_columns_equal(
        run(outlook.period_comparison, facts, [(november(13), 0.5)]),
        "projected month_to_date prior_month prior_month_to_date prior_year_month vs_prior_month vs_prior_year",
        (5 + 20 + 20, 10, 15, 5, -1, 3, None),
    )


def test_top_movers_break_ties_by_code_point_and_exclude_unchanged_series(run):
    facts = [
        fact(november(13), 1, media_channel=channel)
        for channel in [*"abcdefghijZ", "same"]
    ]
    facts += [
        fact(october(1), 3, media_channel=channel) for channel in ("same", "gone")
    ]
    movers_df = run(outlook.top_margin_movers, facts)
    expected_gainers = [
        ("UP", rank, channel, 3) for rank, channel in enumerate("Zabcdefghi", 1)
    ]
    assert_columns_equal(
        movers_df,
        "direction place media_channel margin_change",
        *expected_gainers,
        ("DOWN", 1, "gone", -3),
    )


def test_pacing_treats_revenue_equal_to_budget_as_met(run):
    budgets = {
        "A Insurance": [12, -2],
        "B Insurance": [30, None],
        "Life Insurance": [44],
        "D Insurance": [None],
    }
    budget_rows = [
        (1, november(30), vertical, None, amount)
        for vertical in budgets
        for amount in budgets[vertical]
    ]
    budget_rows += [
        (2, november(1), "E Insurance", None, 17),
        (3, october(31), PET_VERTICAL, None, 5),
    ]
    budget_rows += [(4, november(1), "Loans", None, 5)]
    facts = [fact(november(13), 10, vertical=vertical) for vertical in budgets]
    assert_columns_equal(
        run(outlook.month_target_pacing, facts, revenue_budgets=budget_rows),
        "vertical budget gap projected_daily needed_daily status",
        ("A Insurance", 10, 20, 20 / 17, 0, "REACHED"),
        ("B Insurance", 30, 0, 20 / 17, 20 / 17, "ON_TRACK"),
        ("Insurance, Life", 44, -14, 20 / 17, 2, "BEHIND"),
        ("D Insurance", None, None, 20 / 17, None, "NO_BUDGET"),
        ("E Insurance", 17, -17, 0, 1, "BEHIND"),
    )
    month_end_df = run(
        outlook.month_target_pacing, [fact(october(31), 4)], revenue_budgets=budget_rows
    )
    assert_columns_equal(
        month_end_df,
        "attainment days_left projected_daily needed_daily",
        (0.8, 0, None, None),
    )


def test_backtest_uses_prior_month_source_days_and_forecasts_nothing_at_month_end(run):
    backtest_df = run(
        backtests.forecast_backtest, [fact(date(2024, 9, 30), 1), fact(october(3), 10)]
    )
    projected = [4] * 2 + [54] * 4 + [50] * 3 + [10] * 22
    expected = zip(days(october(1), october(31)), projected, [10] * 31)
    assert_columns_equal(
        backtest_df.filter("anchor_day >= '2024-10-01'"),
        "anchor_day projected actual",
        *expected,
    )


def test_forecast_error_is_attributed_to_late_facts_and_started_stopped_or_continuing_campaigns(
    run,
):
    facts = [
        fact(october(24), 1, loaded_at=datetime(2024, 10, 25, 6)),
        fact(october(24), 2, loaded_at=datetime(2024, 10, 25, 6, 0, 1)),
        fact(october(31), None),
        fact(october(18), 10, campaign_id=None),
        fact(october(25), 100, campaign_id=3),
    ]
    assert_columns_equal(
        run(backtests.forecast_miss_attribution, facts).filter(
            "anchor_day IN ('2024-10-24', '2024-10-31')"
        ),
        "anchor_day projected late_facts started stopped continuing actual",
        (october(24), 2 + 20, 4, 100, -10, -3, 113),
        (october(31), 113, 0, 0, 0, 0, 113),
    )


def test_horizon_error_includes_forecast_only_and_actual_only_days(run):
    assert_columns_equal(
        run(
            backtests.forecast_error_by_horizon,
            [fact(october(24), 10)],
            [(october(31), 0.5)],
        ),
        "days_ahead holiday_involved n_cases actual projected abs_error abs_error_unadjusted error_share",
        *((horizon, True, 1, 0, 5, 5, 10, None) for horizon in range(1, 8)),
        *((horizon, False, 1, 10, 0, 10, 10, 1) for horizon in range(1, 24)),
    )


def test_best_method_is_last_week_on_tie_and_four_week_mean_on_spike(run):
    facts = [
        fact(november(13), 10, media_channel="new"),
        fact(october(13), 13, media_channel="spiky"),
    ]
    expected = ("new", "last_week", 0, 20), ("spiky", "four_weeks", 2 * 13 / 4, 0)
    best_method_df = run(backtests.best_method_per_channel, facts)
    assert_columns_equal(
        best_method_df, "media_channel best_method total_error rest_of_month", *expected
    )


def test_lost_forecast_days_count_only_gap_days_in_source_week(run):
    assert_columns_equal(
        run(
            campaigns.campaign_gaps,
            [fact(november(day), None) for day in (5, 8, 9, 14)],
        ),
        "gap_start gap_end n_days still_open lost_forecast_days",
        (november(6), november(7), 2, False, 3),
        (november(10), november(13), 4, True, 8),
    )


def test_outlier_requires_four_prior_observations_and_deviation_above_50_percent(run):
    facts = [
        fact(
            november(13) - timedelta(weeks=weeks_ago),
            10 if weeks_ago else revenue,
            campaign_id=campaign_id,
        )
        for campaign_id, (revenue, n_history) in enumerate(
            [(15, 4), (15.01, 4), (999, 3)]
        )
        for weeks_ago in range(n_history + 1)
    ]
    assert_columns_equal(
        run(campaigns.source_week_outliers, facts),
        "campaign_id n_history usual spread n_copies",
        (1, 4, 10, 0, 2),
    )


def test_run_load_cutoff_is_inclusive_and_later_failed_runs_preserve_snapshot(run):
    first_load = datetime(2024, 11, 14, 3)
    second_load = datetime(2024, 11, 14, 9)
    facts = [*map(fact, days(october(13), november(12)))]
    facts += [
        fact(november(13), 30, loaded_at=first_load),
        fact(november(13), 70, loaded_at=second_load),
    ]
    start_times = [
        first_load - timedelta(seconds=1),
        first_load,
        second_load,
        morning_after(october(13)),
        morning_after(october(20)),
    ]
    runs = [
        (run_id, start_time, start_time != second_load)
        for run_id, start_time in enumerate(start_times)
    ]
    assert_columns_equal(
        run(replay.run_verdicts, facts, job_runs=runs),
        "run_id extract_rows anchor_day verdict",
        (0, 31, november(12), "PUBLISHED"),
        (1, 32, november(13), "INCOMPLETE"),
        (2, 32, november(13), "DRY_RUN"),
        (3, 1, october(13), "EMPTY"),
        (4, 8, october(20), "INSUFFICIENT"),
    )
    assert_columns_equal(
        run(replay.snapshot_backfill, facts, job_runs=runs),
        "updated_at click_revenue",
        *[(start_times[0], 100)] * 30,
    )


def test_late_facts_restate_only_days_in_extract_window(run):
    late_amounts = [
        (october(12), 5),
        (october(13), 5),
        (november(6), 5),
        (november(6), -5),
    ]
    facts = [
        fact(day, 10) for day in (october(12), october(13), november(6), november(7))
    ]
    facts += [
        fact(day, amount, loaded_at=datetime(2024, 11, 7, 6, 0, 1))
        for day, amount in late_amounts
    ]
    assert_columns_equal(
        run(daily_table.daily_table_refresh, facts),
        "day_date click_revenue change_type",
        (october(12), 10, "FROZEN"),
        (october(13), 15, "UPDATED"),
        (november(6), 10, "UNCHANGED"),
        (november(7), 10, "INSERTED"),
    )


def test_forecast_is_not_adjusted_when_source_and_target_modifiers_match(run):
    files = {
        "a.csv": ["11/20/2024,.5", "11/20/2024,.8"],
        "b.csv": ["11/13/2024,.5", "11/20/2024,.5"],
        "c.csv": ["x,1"],
    }
    header = "DAY_DATE,HOLIDAY_PCT_MODIFIER"
    lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate([header, *files[name]], 1)
    ]
    scenarios_df = run(
        calendars.calendar_scenarios, [fact(november(13), 10)], calendar_lines=lines
    )
    assert_columns_equal(
        scenarios_df,
        "scenario month_revenue n_adjusted",
        ("(none)", 30, 0),
        ("a.csv", 25, 1),
        ("b.csv", 35, 1),
    )


def test_trend_requires_28_days_and_allows_negative_forecasts(run):
    declining_series = [
        fact(november(13) - timedelta(days_ago), 2 * days_ago) for days_ago in range(28)
    ]
    short_series = [row | {"campaign_id": 2} for row in declining_series[:27]]
    forecast_df = run(
        trend_weekday_regression,
        declining_series + short_series,
        [(november(15), 0.25)],
    ).filter("day_date < '2024-11-17'")
    assert_columns_equal(
        forecast_df,
        "campaign_id n_days slope forecast_revenue",
        *((1, 28, -2, revenue) for revenue in (-2, -1, -6)),
    )
