"""Test the run-rate projection against hand-calculated cases and a day-by-day reference implementation."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.operators.holidays import holidays_of
from monthcast.operators.projection import forecast_month
from tests.support import assert_same_rows, reference_forecast, make_df, rows_of

MODIFIERS = {
    date(2019, 11, 11): 0.7,
    date(2019, 11, 27): 0.7,
    date(2019, 11, 28): 0.5,
    date(2019, 11, 29): 0.5,
}


def forecast_november(spark, booked_days, **options) -> dict[int, dict]:
    """Forecast one series whose value is 70 times the day of month, returning rows keyed by day of month."""
    rows = [(date(2019, 11, day), "shop", 70.0 * day) for day in booked_days]
    daily_df = make_df(spark, rows, "day_date date, series string, value double")
    forecast_df = forecast_month(
        daily_df, holidays_of(spark, MODIFIERS), ["series"], ["value"], **options
    )
    return {row["day_date"].day: row for row in rows_of(forecast_df)}


def test_forecast_maps_same_weekday_with_source_and_target_holiday_modifiers(spark):
    rows_by_day = forecast_november(spark, range(1, 13))
    expected = {
        13: (6, 420),
        18: (11, 1100),
        26: (12, 840),
        27: (6, 294),
        28: (7, 245),
        30: (9, 630),
    }
    for day, (source_day, value) in expected.items():
        assert (rows_by_day[day]["mapped_from"].day, rows_by_day[day]["value"]) == (
            source_day,
            pytest.approx(value),
        )
    assert (
        rows_by_day[11]["record_type"],
        rows_by_day[11]["mapped_from"],
        rows_by_day[11]["value"],
    ) == ("Actual", None, 770)


@pytest.mark.parametrize(
    ("booked_days", "n_rows", "actual", "forecast"),
    [
        (range(1, 13), 30, 5460, 10929),
        ([day for day in range(1, 13) if day != 9], 29, 4830, 9039),
        (range(1, 12), 30, 4389, 10299),
        (range(1, 31), 30, 32550, 0),
    ],
)
def test_month_totals(spark, booked_days, n_rows, actual, forecast):
    rows = forecast_november(spark, booked_days).values()
    totals = [
        sum(row["value"] for row in rows if row["record_type"] == kind)
        for kind in ("Actual", "Forecast")
    ]
    assert (len(rows), totals) == (n_rows, pytest.approx([actual, forecast]))


def test_missing_source_day_produces_placeholder_rows(spark):
    rows_by_day = forecast_november(spark, [day for day in range(1, 13) if day != 9])
    for day in (16, 23, 30):
        assert (
            rows_by_day[day]["series"],
            rows_by_day[day]["mapped_from"],
            rows_by_day[day]["value"],
        ) == (None, None, 0)


@pytest.mark.parametrize(("adjust_anchor", "value"), [(True, 539), (False, 770)])
def test_holiday_modifier_applies_to_anchor_unless_disabled(
    spark, adjust_anchor, value
):
    assert forecast_november(spark, range(1, 12), adjust_anchor=adjust_anchor)[11][
        "value"
    ] == pytest.approx(value)


DAYS = st.dates(date(2023, 12, 20), date(2024, 3, 5)) | st.just(date(2023, 2, 10))
ROWS = st.fixed_dictionaries(
    {
        "feed": st.sampled_from([1, 2, None]),
        "day_date": DAYS,
        "series": st.sampled_from(["a", "", None]),
        "value": st.none() | st.integers(-100, 100),
    }
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(ROWS, min_size=20, max_size=80),
    st.dictionaries(DAYS, st.floats(0.1, 2), min_size=10),
)
def test_grouped_forecast_matches_per_feed_reference(spark, rows, modifiers):
    daily_df = make_df(
        spark, rows, "feed int, day_date date, series string, value bigint"
    ).repartition(3)
    forecast_df = forecast_month(
        daily_df, holidays_of(spark, modifiers), ["series"], ["value"], by=["feed"]
    )
    expected = [
        {"feed": feed} | row
        for feed in {row["feed"] for row in rows}
        for row in reference_forecast(
            [row for row in rows if row["feed"] == feed], modifiers
        )
    ]
    assert_same_rows(rows_of(forecast_df), expected)
