"""Test that monetary sums are exact within the range of their type and raise on overflow."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from monthcast.functions.amounts import sum_cents, sum_money
from monthcast.operators.rollup import daily_rollup
from tests.support import make_df


@pytest.fixture(params=["true", "false"])
def session(request, spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.ansi.enabled", request.param)
    return isolated_session


@pytest.mark.parametrize(
    ("kind", "amount"),
    [("decimal(28,2)", "6e16"), ("decimal(18,2)", "-9999999999999999.99")],
)
def test_sum_is_exact_when_cents_exceed_int64(session, kind, amount):
    amounts = [*[Decimal(amount)] * 20, Decimal("-0.01"), None]
    df = make_df(
        session,
        [(date(2024, 11, 1), value) for value in amounts],
        f"day_date date, revenue {kind}",
    )
    assert daily_rollup(df, [], ["revenue"]).first().revenue == sum(amounts[:-1])


def test_sum_raises_on_overflow(session):
    for total in (sum_cents(lit(2**62)), sum_money(lit(Decimal("9e25")))):
        with pytest.raises(Exception, match="too large"):
            session.range(2).select(total).first()
