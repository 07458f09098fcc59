"""Expected output schemas for each job."""

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_MEASURE_NAMES = [
    "call_cost",
    "call_revenue",
    "click_cost",
    "click_revenue",
    "lead_cost",
    "lead_revenue",
]

MEASURES_DDL = ", ".join(f"{name} double" for name in _MEASURE_NAMES)
MONEY_MEASURES_DDL = ", ".join(f"{name} decimal(28,2)" for name in _MEASURE_NAMES)
SERIES_DDL = "vertical string, media_channel string"
DAYS_DDL = "day_date date, mapped_from date, record_type string"
FORECAST_DDL = f"{DAYS_DDL}, {SERIES_DDL}, {MEASURES_DDL}"
SNAPSHOT_DDL = f"upload_date date, updated_at timestamp_ntz, {FORECAST_DDL}"
