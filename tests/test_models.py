"""Test the fitted models against reference implementations, their defining equations, and holdout data."""

import itertools
import json
import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from monthcast.models.intervals import PERCENTS, coherent_interval_forecast
from monthcast.models.learned_forecast import learned_month_forecast
from monthcast.models.level_shifts import level_shift_detection, find_stable_segments
from monthcast.models.partial_loads import partial_load_classifier
from monthcast.models.seasonal_factors import seasonal_factor_fit
from monthcast.models.smoothing import smoothing_forecast
from monthcast.models.weekday_clusters import SHARES, weekday_profile_clusters
from monthcast.sinks.versioned import VersionedTable
from monthcast.sources.calendar_files import read_calendar_file
from tests.support import (
    assert_same_rows,
    days,
    run_reference_query,
    fact,
    load_holiday_modifiers,
    morning_after,
    pair_rows_by_key,
    rows_of,
    read_table_rows,
    write_tables,
)

YEAR_DAYS = days(date(2023, 11, 16), date(2024, 11, 13))


def load_daily_revenue_by_channel(data_dir) -> dict[str, list[Decimal]]:
    revenue_by_channel = defaultdict(dict)
    for row in run_reference_query("channel_days", data_dir):
        if row["day_date"] and YEAR_DAYS[0] <= row["day_date"] <= YEAR_DAYS[-1]:
            revenue_by_channel[row["media_channel"]][row["day_date"]] = row["revenue"]
    return {
        channel: [revenue.get(day, Decimal(0)) for day in YEAR_DAYS]
        for channel, revenue in revenue_by_channel.items()
    }


def copy_with_perturbed_facts(data_dir, output_dir, should_perturb):
    """Copy the facts and calendar, dropping half of the selected facts and inflating the other half."""
    facts = [
        row | {"click_revenue_net": Decimal(99_999)} if should_perturb(row) else row
        for row in read_table_rows(data_dir, "revenue_facts")
        if row["fact_id"] % 2 or not should_perturb(row)
    ]
    return write_tables(
        output_dir,
        revenue_facts=facts,
        holiday_calendar=read_table_rows(data_dir, "holiday_calendar"),
    )


def drop_column(rows, column):
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def test_smoothing_matches_reference_recurrence(spark, any_data):
    modifiers = load_holiday_modifiers(any_data)
    expected = []
    for channel, revenue in load_daily_revenue_by_channel(any_data).items():
        normalized, fits = [
            float(amount) / modifiers.get(day, 1)
            for day, amount in zip(YEAR_DAYS, revenue)
        ], []
        for alpha, gamma in itertools.product((0.05, 0.2, 0.5), (0.05, 0.2)):
            level, sse = sum(normalized[:7]) / 7, 0
            seasonal = {
                day.weekday(): y - level for day, y in zip(YEAR_DAYS, normalized[:7])
            }
            for day, y in zip(YEAR_DAYS[7:], normalized[7:]):
                error = y - level - seasonal[day.weekday()]
                level, sse = level + alpha * error, sse + error**2
                seasonal[day.weekday()] += gamma * error
            fits.append((sse, alpha, gamma, level, seasonal))
        _, alpha, gamma, level, seasonal = next(
            fit for fit in fits if math.isclose(fit[0], min(fits)[0])
        )
        for day in days(date(2024, 11, 14), date(2024, 11, 30)):
            forecast = max(0, level + seasonal[day.weekday()]) * modifiers.get(day, 1)
            fit = {"alpha": alpha, "gamma": gamma, "forecast_revenue": forecast}
            expected.append({"media_channel": channel, "day_date": day} | fit)
    assert_same_rows(
        rows_of(smoothing_forecast(spark, any_data)), expected, tolerance=0.51e-4
    )


def test_level_shifts_match_exact_binary_segmentation(spark, any_data):
    def sse(weeks):
        return sum(y * y for y in weeks) - sum(weeks) ** 2 / len(weeks)

    def split(weeks, min_gain):
        candidates = range(4, len(weeks) - 3)
        gains = {
            index: sse(weeks) - sse(weeks[:index]) - sse(weeks[index:])
            for index in candidates
        }
        best_split = max(gains, key=gains.get, default=None)
        return (
            split(weeks[:best_split], min_gain) + split(weeks[best_split:], min_gain)
            if best_split and gains[best_split] > min_gain
            else [weeks]
        )

    expected = []
    for channel, revenue in load_daily_revenue_by_channel(any_data).items():
        weekly = [
            Fraction(sum(revenue[start : start + 7])) for start in range(0, 364, 7)
        ]
        first_day = YEAR_DAYS[0]
        for weeks in split(weekly, sse(weekly) / 10):
            last_day = first_day + timedelta(7 * len(weeks) - 1)
            mean = float(sum(weeks) / len(weeks))
            segment = {
                "first_day": first_day,
                "last_day": last_day,
                "n_weeks": len(weeks),
                "weekly_revenue": mean,
            }
            expected.append({"media_channel": channel} | segment)
            first_day = last_day + timedelta(1)
    assert_same_rows(rows_of(level_shift_detection(spark, any_data)), expected)


def test_segmentation_splits_only_at_level_shifts():
    assert find_stable_segments(np.full(52, 0.1)) == [(0, 52)]
    assert find_stable_segments(np.array([1.0] * 20 + [5.0] * 12 + [1.0] * 20)) == [
        (0, 20),
        (20, 32),
        (32, 52),
    ]


def test_seasonal_fit_matches_observed_marginal_totals(spark, any_data, tmp_path):
    fit = {
        row["factor_key"]: row
        for row in rows_of(
            seasonal_factor_fit(spark, any_data, output_dir=str(tmp_path))
        )
    }
    holidays = load_holiday_modifiers(any_data)
    campaign_months = defaultdict(list)
    cells_by_factor = defaultdict(list)
    for row in run_reference_query("campaign_days", any_data):
        day = row["day_date"]
        if (
            row["campaign_id"] is not None
            and day
            and day <= YEAR_DAYS[-1]
            and row["revenue"] > 0
        ):
            keys = [str(day.weekday())] + [day.isoformat()] * (day in holidays)
            factor = math.prod(fit[key]["factor"] for key in keys)
            campaign_months[row["campaign_id"], day.year, day.month].append(
                (keys, factor, float(row["revenue"]))
            )
    for cells in campaign_months.values():
        level = sum(revenue for *_, revenue in cells) / sum(
            factor for _, factor, _ in cells
        )
        for keys, factor, revenue in cells:
            for key in keys:
                cells_by_factor[key].append((level * factor, revenue))

    assert {key: len(cells) for key, cells in cells_by_factor.items()} == {
        key: row["n_cells"] for key, row in fit.items()
    }
    for cells in cells_by_factor.values():
        fitted, observed = np.sum(cells, axis=0)
        assert fitted == pytest.approx(observed, rel=1e-9)
    weekday_factors = [
        row["factor"] for row in fit.values() if row["factor_kind"] == "weekday"
    ]
    assert sum(weekday_factors) == pytest.approx(len(weekday_factors))
    assert json.loads((tmp_path / "run-0001" / "convergence.json").read_text())[
        "converged"
    ]
    assert read_calendar_file(
        spark, f"{tmp_path}/run-0001/proposed_calendar.csv"
    ).count() == len(fit) - len(weekday_factors)


def test_seasonal_fit_recovers_extreme_factors_and_handles_unidentifiable_factor(
    spark, tmp_path
):
    booked_days = [
        day for day in days(date(2024, 9, 1), date(2024, 10, 31)) if day.weekday() < 2
    ]
    facts = [
        fact(day, 0.01 if day == date(2024, 10, 7) else [100, 300][day.weekday()])
        for day in booked_days
    ]
    calendar = [
        ("10/7/2024", "nearly closed", 0.5),
        ("8/5/2024", "alone in its month", 0.5),
    ]
    data_dir = write_tables(
        tmp_path,
        revenue_facts=[*facts, fact(date(2024, 8, 5))],
        holiday_calendar=calendar,
    )
    factors = {
        row.factor_key: row.factor
        for row in seasonal_factor_fit(spark, data_dir).collect()
    }
    assert 0 < factors.pop("2024-08-05") < math.inf
    assert factors == pytest.approx({"0": 0.5, "1": 1.5, "2024-10-07": 1e-4})


def test_campaigns_are_assigned_to_nearest_centroid(spark, any_data, tmp_path):
    rows = rows_of(weekday_profile_clusters(spark, any_data, output_dir=str(tmp_path)))
    clusters = {
        row["cluster_id"]: row
        for row in rows_of(VersionedTable(spark, f"{tmp_path}/clusters").read())
    }
    assert sorted(clusters) == list(range(min(len(rows), 4)))
    assert sum(cluster["n_campaigns"] for cluster in clusters.values()) == len(rows)
    for row, expected in pair_rows_by_key(
        rows, run_reference_query("weekday_profiles", any_data), "campaign_id"
    ):
        assert [row[name] for name in SHARES] == pytest.approx(expected["shares"])
        distances = {
            key: math.dist(expected["shares"], [centroid[name] for name in SHARES])
            for key, centroid in clusters.items()
        }
        assert row["cluster_id"] == min(distances, key=distances.get)


def test_clusters_explain_at_least_40_percent_of_variance(spark, larger_sample):
    profiles = pd.DataFrame(
        rows_of(weekday_profile_clusters(spark, larger_sample))
    ).set_index("campaign_id")
    shares = profiles[list(SHARES)]
    within_cluster_sse = (
        ((shares - profiles.groupby("cluster_id").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("n_shapes", [2, 4, 5])
def test_duplicate_profiles_share_cluster_without_reducing_cluster_count(
    spark, tmp_path, n_shapes
):
    peaks = [0] * 60 + list(range(n_shapes))
    facts = [
        fact(
            day,
            (campaign + 1) * (3 if day.weekday() == peak else 1),
            campaign_id=campaign,
        )
        for campaign, peak in enumerate(peaks)
        for day in YEAR_DAYS[-28:]
    ]
    rows = weekday_profile_clusters(
        spark, write_tables(tmp_path, revenue_facts=facts)
    ).collect()
    assert len({(peaks[row.campaign_id], row.cluster_id) for row in rows}) == n_shapes
    assert {row.cluster_id for row in rows} == set(range(min(n_shapes, 4)))


def test_learned_forecast_beats_run_rate_on_holdout(spark, any_data, tmp_path):
    rows = rows_of(learned_month_forecast(spark, any_data, output_dir=str(tmp_path)))
    assert_same_rows(
        drop_column(rows, "predicted"),
        run_reference_query("held_out_campaign_days", any_data),
    )
    assert all(0 <= row["predicted"] < math.inf for row in rows)
    if rows:
        errors = {
            f"{name}_error": sum(abs(row[name] - float(row["actual"])) for row in rows)
            for name in ("predicted", "baseline")
        }
        assert errors["predicted_error"] < errors["baseline_error"]
        assert json.loads(
            (tmp_path / "run-0001" / "errors.json").read_text()
        ) == pytest.approx(errors)


def test_learned_forecast_beats_baseline_by_15_percent_on_larger_sample(
    spark, larger_sample
):
    scored = pd.DataFrame(rows_of(learned_month_forecast(spark, larger_sample))).astype(
        {"actual": float}
    )
    assert (scored.predicted - scored.actual).abs().sum() < 0.85 * (
        scored.baseline - scored.actual
    ).abs().sum()


@pytest.mark.parametrize("cutoff", [date(2024, 6, 13), date(2024, 8, 13)])
def test_learned_forecast_beats_baseline_outside_feature_selection_period(
    spark, larger_sample, cutoff
):
    rows = rows_of(learned_month_forecast(spark, larger_sample, cutoff=cutoff))
    scored = pd.DataFrame(rows).astype({"actual": float})
    assert (scored.predicted - scored.actual).abs().sum() < 0.9 * (
        scored.baseline - scored.actual
    ).abs().sum()


@pytest.mark.parametrize(
    "job", [seasonal_factor_fit, learned_month_forecast, partial_load_classifier]
)
def test_refit_creates_new_run_in_same_output_dir(spark, empty, tmp_path, job):
    for _ in range(2):
        job(spark, empty, output_dir=str(tmp_path))
    assert sorted(report.parent.name for report in tmp_path.glob("*/*.json")) == [
        "run-0001",
        "run-0002",
    ]


def test_classifier_trains_on_history_older_than_one_year(spark, tmp_path):
    training_days = days(date(2022, 1, 1), date(2022, 3, 31))
    facts = [
        fact(day, loaded_at=morning_after(day, 12 if day.day % 5 == 0 else 3))
        for day in training_days
    ]
    data_dir = write_tables(tmp_path, revenue_facts=[*facts, fact(date(2024, 9, 5))])
    partial_load_classifier(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert (tmp_path / "out" / "run-0001" / "model").exists()


def test_scenarios_use_full_history_and_skip_empty_weeks(spark, tmp_path):
    facts = [
        fact(date(2024, 11, 13) - timedelta(weeks=weeks_ago))
        for weeks_ago in [*range(80), 500]
    ]
    forecast_df = coherent_interval_forecast(
        spark, write_tables(tmp_path, revenue_facts=facts)
    )
    assert len(forecast_df.first().draws) == 80 - 3


def test_learned_forecast_has_no_holdout_leakage(spark, sample, tmp_path):
    perturbed_dir = copy_with_perturbed_facts(
        sample,
        tmp_path,
        lambda row: (row["created_day"] or date.min) > date(2024, 10, 13),
    )
    predictions = [
        drop_column(rows_of(learned_month_forecast(spark, data_dir)), "actual")
        for data_dir in (sample, perturbed_dir)
    ]
    assert_same_rows(*predictions)


def test_classifier_scores_every_holdout_morning(spark, any_data):
    rows = rows_of(partial_load_classifier(spark, any_data))
    assert_same_rows(
        drop_column(rows, "probability"),
        run_reference_query("held_out_mornings", any_data),
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


def test_classifier_beats_best_constant_baseline(spark, larger_sample, tmp_path):
    scored = pd.DataFrame(
        rows_of(partial_load_classifier(spark, larger_sample, output_dir=str(tmp_path)))
    )
    model_error = ((scored.probability - scored.is_partial) ** 2).mean()
    baseline_error = scored.is_partial.var(ddof=0)
    assert model_error <= 0.9 * baseline_error
    report = json.loads((tmp_path / "run-0001" / "errors.json").read_text())
    assert report == pytest.approx(
        {"model_error": model_error, "constant_error": baseline_error}
    )
    assert (tmp_path / "run-0001" / "model" / "metadata").exists()


def test_classifier_ignores_facts_loaded_after_scoring_time(spark, sample, tmp_path):
    perturbed_dir = copy_with_perturbed_facts(
        sample, tmp_path, lambda row: row["loaded_at"] > datetime(2024, 9, 4, 6)
    )
    prediction_dfs = [
        partial_load_classifier(spark, data_dir)
        .where("day_date <= '2024-09-03'")
        .drop("final_revenue", "is_partial")
        for data_dir in (sample, perturbed_dir)
    ]
    assert_same_rows(*map(rows_of, prediction_dfs))


def test_hierarchy_levels_sum_to_total_in_every_scenario(spark, any_data):
    metrics_by_level = defaultdict(list)
    for row in rows_of(coherent_interval_forecast(spark, any_data)):
        metrics_by_level[row["level"]].append(
            [row["booked"], row["projected"], row["mean"], *row["draws"]]
        )
        quantiles = [row[f"p{percent}"] for percent in PERCENTS]
        assert quantiles == pytest.approx(
            np.percentile(row["draws"], PERCENTS, method="weibull")
        )
    assert len(metrics_by_level) == (
        4 if read_table_rows(any_data, "revenue_facts") else 0
    )
    for metrics in metrics_by_level.values():
        assert np.sum(metrics, axis=0) == pytest.approx(metrics_by_level["total"][0])


def test_distributions_are_centered_on_run_rate(spark, sample):
    rows = [
        row
        for row in rows_of(coherent_interval_forecast(spark, sample))
        if row["level"] == "campaign"
    ]
    run_rate = {
        row["campaign_id"]: float(row["actual_revenue"]) + row["forecast_revenue"]
        for row in run_reference_query("quarter_end_forecast", sample)
        if row["month_start"].month == 11
    }
    assert [row["projected"] for row in rows] == pytest.approx(
        [run_rate[row["campaign_id"]] for row in rows]
    )


def test_p10_p90_interval_covers_about_80_percent_of_holdout_months(
    spark, larger_sample
):
    monthly_actuals = defaultdict(float)
    coverage_flags = []
    for row in run_reference_query("campaign_days", larger_sample):
        if row["day_date"]:
            monthly_actuals[
                row["campaign_id"], row["day_date"].replace(day=14)
            ] += float(row["revenue"])
    for run_day in (date(2024, 8, 14), date(2024, 9, 14), date(2024, 10, 14)):
        forecast_df = coherent_interval_forecast(spark, larger_sample, run_day=run_day)
        for row in forecast_df.where(
            "level = 'campaign' AND projected > booked"
        ).collect():
            coverage_flags.append(
                row.p10 <= monthly_actuals[row.campaign_id, run_day] <= row.p90
            )
    assert 0.7 <= np.mean(coverage_flags) <= 0.9
