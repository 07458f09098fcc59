"""Month-end run-rate forecasts of daily business metrics on Apache Spark.

This package exports the core operators that apply to any fact table. End-to-end jobs are in ``plans``, ``reports``,
``streaming`` and ``models``.
"""

from monthcast.operators.completeness import Thresholds, check_completeness
from monthcast.operators.holidays import holiday_modifiers, holidays_of
from monthcast.operators.projection import forecast_month
from monthcast.operators.reconciliation import reconcile
from monthcast.operators.rollup import bind_date_column, daily_rollup, trailing_days
from monthcast.operators.sufficiency import history_sufficiency

__all__ = [
    "Thresholds",
    "bind_date_column",
    "check_completeness",
    "daily_rollup",
    "forecast_month",
    "history_sufficiency",
    "holiday_modifiers",
    "holidays_of",
    "reconcile",
    "trailing_days",
]
