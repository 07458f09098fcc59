"""Refresh the monthly forecast after each micro-batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from monthcast.functions.amounts import MONEY_TYPE
from monthcast.functions.dates import timestamp_ntz_literal
from monthcast.operators.completeness import check_completeness, count_statuses
from monthcast.operators.extract import MEASURES, SERIES, covered_facts
from monthcast.operators.projection import forecast_month
from monthcast.operators.rollup import daily_rollup, trailing_days
from monthcast.periods import DayRange
from monthcast.sinks.versioned import VersionedTable
from monthcast.sources.tables import Tables
from monthcast.storage import Folder, new_temp_path
from monthcast.streaming.runner import replay_facts

# Run timestamp used until the stream receives its first fact.
_INITIAL_RUN_TS = datetime(1970, 1, 1)


class LiveForecast:
    """Overwrites the forecast after each batch, using the ``loaded_at`` high-water mark as the run timestamp.

    The completeness gate's result is recorded in ``gate_status`` but does not block publishing.
    """

    def __init__(self, spark: SparkSession, path: str, holidays_df: DataFrame):
        self.path = path
        self.holidays = holidays_df
        self.clock = Folder(spark, f"{path}/clock")
        self.recent = VersionedTable(spark, f"{path}/recent")
        self.forecast = VersionedTable(spark, f"{path}/forecast")

    def prepare(self, facts_df: DataFrame) -> DataFrame:
        """Drop unused ID columns. Facts outside the extract are kept because they also advance the high-water mark."""
        return facts_df.drop("fact_id", "campaign_id")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        run_ts = self._advance_clock(rows, batch_id)
        daily_df = trailing_days(
            self._advance_days(rows, batch_id, run_ts), run_ts.date()
        )
        n_warned, n_failed = count_statuses(
            check_completeness(daily_df, self.holidays, MEASURES)
        ).first()
        audit_cols = {
            "refreshed_at": timestamp_ntz_literal(run_ts),
            "gate_status": lit("FAIL" if n_failed else "WARN" if n_warned else "PASS"),
        }
        self.forecast.replace(
            forecast_month(daily_df, self.holidays, SERIES, MEASURES).withColumns(
                audit_cols
            ),
            rank=batch_id,
        )

    def read(self) -> DataFrame:
        return self.forecast.read()

    def _advance_clock(self, facts_df: DataFrame, batch_id: int) -> datetime:
        """Return the ``loaded_at`` high-water mark as of this batch, persisting it in one small file per batch."""
        if not self.clock.holds(str(batch_id)):
            max_loaded_at = (
                facts_df.agg(F.max("loaded_at")).first()[0] or _INITIAL_RUN_TS
            )
            self.clock.create_text(
                str(batch_id),
                max(max_loaded_at, self._clock_after(batch_id - 1)).isoformat(),
            )
        return self._clock_after(batch_id)

    def _clock_after(self, batch_id: int) -> datetime:
        return (
            datetime.fromisoformat(self.clock.read_text(str(batch_id)))
            if batch_id >= 0
            else _INITIAL_RUN_TS
        )

    def _advance_days(
        self, facts_df: DataFrame, batch_id: int, run_ts: datetime
    ) -> DataFrame:
        """Merge the batch into the stored daily rollup.

        The run timestamp never decreases, so dates before the extract window can be evicted.
        """
        new_df = covered_facts(facts_df).select(
            "day_date", *SERIES, *(col(name).cast(MONEY_TYPE) for name in MEASURES)
        )
        combined_df = new_df.union(
            self.recent.read(
                version=self.recent.version(before=batch_id), schema=new_df.schema
            )
        )
        in_window_df = combined_df.filter(
            col("day_date") >= DayRange.before(run_ts.date()).first
        )
        self.recent.replace(daily_rollup(in_window_df, SERIES, MEASURES), rank=batch_id)
        return self.recent.read()


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream all facts through the live forecast and return the forecast after the final batch."""
    tables = Tables(spark, data_dir)
    job = LiveForecast(
        spark, output_dir or new_temp_path(spark, "stream-forecast"), tables.holidays
    )
    replay_facts(tables, job)
    return job.read()
