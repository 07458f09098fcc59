"""Schemas and readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators.extract import AMOUNT_COLUMNS, MEASURES
from monthcast.operators.holidays import holiday_modifiers


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


FACT_SCHEMA = (
    "fact_id bigint, created_day date, media_channel string, vertical string, campaign_id bigint, "
    f"{_columns_ddl(AMOUNT_COLUMNS, 'decimal(12,2)')}, loaded_at timestamp_ntz"
)
CALENDAR_SCHEMA = "day_date string, day_comments string, holiday_pct_modifier double"
SNAPSHOT_SCHEMA = (
    "upload_date date, updated_at timestamp_ntz, day_date date, mapped_from date, record_type string, "
    f"vertical string, media_channel string, {_columns_ddl(MEASURES, 'double')}"
)
FEED_SCHEMA = f"feed_id bigint, created_day string, vertical string, media_channel string, {_columns_ddl(MEASURES, 'string')}"
CONTROL_SCHEMA = (
    f"feed_id bigint, vertical string, {_columns_ddl(MEASURES, 'decimal(12,2)')}"
)
CALENDAR_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
SPEC_SCHEMA = "spec_id bigint, dimension_list string, measure_list string, date_col_name string, target_table string"
RUN_SCHEMA = "run_id bigint, run_ts timestamp_ntz, push_to_db boolean"
BUDGET_SCHEMA = "budget_id bigint, budget_month date, vertical string, media_channel string, amount decimal(12,2)"


@dataclass(frozen=True)
class Tables:
    """Table readers with explicit schemas, which avoid triggering a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table by name, inferring the schema from its files if ``schema`` is omitted."""
        return self.spark.read.load(self.path(name), "parquet", schema)

    @property
    def facts(self) -> DataFrame:
        """Revenue and cost facts. A redelivered fact has a duplicate ``fact_id``."""
        return self.read("revenue_facts", FACT_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        """The raw, manually maintained holiday calendar, including invalid entries."""
        return self.read("holiday_calendar", CALENDAR_SCHEMA)

    @property
    def holidays(self) -> DataFrame:
        """The holiday modifier for each date in the calendar."""
        return holiday_modifiers(self.calendar)

    @property
    def snapshots(self) -> DataFrame:
        """Forecast snapshots published by previous runs, one per upload date."""
        return self.read("forecast_snapshots", SNAPSHOT_SCHEMA)

    @property
    def feeds(self) -> DataFrame:
        """Daily feeds from other business units, as raw strings."""
        return self.read("daily_feeds", FEED_SCHEMA)

    @property
    def control_totals(self) -> DataFrame:
        """Finance's monthly control totals per feed and vertical."""
        return self.read("control_totals", CONTROL_SCHEMA)

    @property
    def budgets(self) -> DataFrame:
        """Finance's revenue budget, as line items to be summed per month and vertical."""
        return self.read("revenue_budgets", BUDGET_SCHEMA)

    @property
    def calendar_lines(self) -> DataFrame:
        """Raw lines from user-submitted calendar files."""
        return self.read("calendar_lines", CALENDAR_LINE_SCHEMA)

    @property
    def job_specs(self) -> DataFrame:
        """Manually written configurations for jobs on the fact table."""
        return self.read("job_specs", SPEC_SCHEMA)

    @property
    def job_runs(self) -> DataFrame:
        """The daily job's run history, with the start time of each run."""
        return self.read("job_runs", RUN_SCHEMA)
