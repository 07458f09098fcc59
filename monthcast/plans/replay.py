"""Replay the run schedule to reconstruct each run's point-in-time input, publish verdict and output.

All runs are computed together in one pass over the amounts. A fact is visible to up to 32 days of runs, so
facts are pre-aggregated by date and by the first run they are visible to before being fanned out to runs.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    lead,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from monthcast.functions.amounts import sum_cents, to_cents
from monthcast.functions.dates import timestamp_ntz_literal, day_end
from monthcast.operators.completeness import check_completeness, count_statuses
from monthcast.operators.extract import MEASURES, SERIES, covered_facts
from monthcast.operators.findings import MIN_ROWS
from monthcast.operators.frames import broadcast_if_fits
from monthcast.operators.projection import forecast_month
from monthcast.operators.rollup import daily_rollup
from monthcast.operators.sufficiency import history_sufficiency
from monthcast.periods import EXTRACT_DAYS, collect_epoch_days, build_day_filter
from monthcast.sinks.snapshots import SnapshotFolder
from monthcast.sinks.versioned import publish_table
from monthcast.sources.tables import SNAPSHOT_SCHEMA, Tables
from monthcast.storage import Store, materialize, new_temp_path, scratch_tables

RUN_KEYS = ("run_ts",)

# Number of upload dates rebuilt per batch. An interruption loses at most one batch of work.
DATES_PER_STEP = 64


class RunTimes:
    """Lookup tables of distinct run start times, broadcast when small enough."""

    def __init__(self, runs_df: DataFrame):
        self.runs = runs_df
        self._times = runs_df.select(
            "run_ts", col("run_ts").cast("date").alias("run_day")
        ).distinct()
        self._n_runs = runs_df.count()

    def reads(self, column: str) -> Column:
        """Build a pushdown-friendly predicate matching dates in any run's extract window."""
        run_days = collect_epoch_days(self._times, "run_day")
        return build_day_filter(
            column,
            {
                run_day - offset
                for run_day in run_days
                for offset in range(1, EXTRACT_DAYS + 1)
            },
        )

    def extract_days(self) -> DataFrame:
        """Return one row per ``run_ts`` and ``day_date`` in that run's extract window."""
        days = sequence(date_sub("run_day", EXTRACT_DAYS), date_sub("run_day", 1))
        return broadcast_if_fits(
            self._times.select("run_ts", explode(days).alias("day_date")),
            self._n_runs * EXTRACT_DAYS,
        )

    def starts_by_date(self) -> DataFrame:
        """Collect each date's run times into ``starts``, keyed by ``load_day`` for the join with the facts."""
        by_date = self._times.groupBy(col("run_day").alias("load_day"))
        return broadcast_if_fits(
            by_date.agg(collect_list("run_ts").alias("starts")), self._n_runs
        )


def get_visible_facts(facts_df: DataFrame, run_times: RunTimes) -> DataFrame:
    """Return the covered facts in any run's extract window, with a ``seen_from`` timestamp.

    ``seen_from`` is the load time rounded up to the next run start on that date, or otherwise the next midnight.
    No run starts in between, so this greatly reduces timestamp cardinality without changing any run's input.
    """
    next_start = array_min(F.filter("starts", lambda start: start >= col("loaded_at")))
    return (
        covered_facts(facts_df)
        .filter(run_times.reads("day_date"))
        .withColumn("load_day", col("loaded_at").cast("date"))
        .join(run_times.starts_by_date(), "load_day", "left")
        .withColumn("seen_from", coalesce(next_start, day_end("load_day")))
    )


def aggregate_arrivals(facts_df: DataFrame, run_times: RunTimes) -> DataFrame:
    """Aggregate the measures from ``get_visible_facts`` by date, series and ``seen_from``."""
    return daily_rollup(
        get_visible_facts(facts_df, run_times), [*SERIES, "seen_from"], MEASURES
    )


def join_arrivals_to_runs(arrivals_df: DataFrame, run_times: RunTimes) -> DataFrame:
    """Join each arrival to every run that reads its date and starts at or after its ``seen_from``."""
    return arrivals_df.join(run_times.extract_days(), "day_date").filter(
        col("seen_from") <= col("run_ts")
    )


def build_run_extracts(arrivals_df: DataFrame, run_times: RunTimes) -> DataFrame:
    """Build the point-in-time extract for each run.

    Each running total is valid until the next arrival, so a run matches one row per date and series and no
    second aggregation is needed after the fan-out.
    """
    arrival_window = Window.partitionBy("day_date", *SERIES).orderBy("seen_from")
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: sum_cents(to_cents(name), cumulative_window) / 100 for name in MEASURES
    }
    cumulative_df = arrivals_df.withColumns(
        running_totals | {"seen_until": lead("seen_from").over(arrival_window)}
    )
    seen_until = col("seen_until")
    return join_arrivals_to_runs(cumulative_df, run_times).filter(
        seen_until.isNull() | (col("run_ts") < seen_until)
    )


def aggregate_daily_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Compute the increments to each date's measures and ``n_rows`` per ``seen_from``.

    Accepts the output of ``get_visible_facts`` or ``aggregate_arrivals``. A series counts as one extract row
    from its first arrival for that date onward. Only that timestamp is shuffled by series; amounts are
    aggregated directly to daily totals.
    """
    first_arrivals_df = arrivals_df.groupBy("day_date", *SERIES).agg(
        F.min("seen_from").alias("seen_from")
    )
    row_counts_df = first_arrivals_df.groupBy("day_date", "seen_from").agg(
        count("*").alias("n_rows")
    )
    return daily_rollup(arrivals_df, ["seen_from"], MEASURES).unionByName(
        row_counts_df, allowMissingColumns=True
    )


def evaluate_run_checks(
    run_times: RunTimes, arrivals_df: DataFrame, holidays_df: DataFrame, store: Store
) -> DataFrame:
    """Return one row per run with the ``verdict`` of its checks on the arrivals visible at its start time.

    The checks only need daily totals, so per-run extracts are not built.
    """
    totals_df = store(
        daily_rollup(
            join_arrivals_to_runs(aggregate_daily_arrivals(arrivals_df), run_times),
            RUN_KEYS,
            ["n_rows", *MEASURES],
        )
    )
    verdict = (
        when(col("extract_rows") < MIN_ROWS, "EMPTY")
        .when(col("n_failed") > 0, "INCOMPLETE")
        .when(~col("sufficient"), "INSUFFICIENT")
        .when(~col("push_to_db"), "DRY_RUN")
        .otherwise("PUBLISHED")
    )
    return (
        run_times.runs.join(
            totals_df.groupBy("run_ts").agg(F.sum("n_rows").alias("extract_rows")),
            "run_ts",
            "left",
        )
        .join(history_sufficiency(totals_df, RUN_KEYS), "run_ts", "left")
        .join(
            count_statuses(
                check_completeness(totals_df, holidays_df, MEASURES, RUN_KEYS), RUN_KEYS
            ),
            "run_ts",
            "left",
        )
        .fillna(0, ["extract_rows", "n_warned", "n_failed"])
        .select(
            "run_id",
            "run_ts",
            "extract_rows",
            "anchor_day",
            "n_warned",
            "n_failed",
            verdict.alias("verdict"),
        )
    )


def get_pending_runs(verdicts_df: DataFrame, target: SnapshotFolder) -> list[datetime]:
    """Return the latest ``PUBLISHED`` run time per date, skipping runs whose snapshot is already stored."""
    latest_runs_df = (
        verdicts_df.filter(col("verdict") == "PUBLISHED")
        .groupBy(col("run_ts").cast("date").alias("upload_date"))
        .agg(F.max("run_ts").alias("updated_at"))
    )
    return sorted(
        row.updated_at
        for row in latest_runs_df.collect()
        if not target.holds_run(row.updated_at)
    )


def rebuild_snapshots(
    target: SnapshotFolder,
    verdicts_df: DataFrame,
    arrivals_df: DataFrame,
    holidays_df: DataFrame,
    dates_per_step: int = DATES_PER_STEP,
) -> DataFrame:
    """Backfill missing snapshots for ``PUBLISHED`` runs in batches and return the target table."""
    schema = StructType.fromDDL(SNAPSHOT_SCHEMA)
    pending_runs = get_pending_runs(verdicts_df, target)
    for start in range(0, len(pending_runs), dates_per_step):
        batch = pending_runs[start : start + dates_per_step]
        run_times = RunTimes(
            verdicts_df.filter(
                col("run_ts").isin([timestamp_ntz_literal(run_ts) for run_ts in batch])
            )
        )
        daily_df = build_run_extracts(
            arrivals_df.filter(run_times.reads("day_date")), run_times
        )
        snapshots_df = (
            forecast_month(
                daily_df, holidays_df, SERIES, MEASURES, RUN_KEYS, n_inputs=len(batch)
            )
            .withColumns(
                {"upload_date": col("run_ts").cast("date"), "updated_at": col("run_ts")}
            )
            .select(schema.names)
        )
        target.replace_many(snapshots_df.hint("rebalance", "upload_date"), batch)
    return target.table.read(schema=schema)


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scheduled run against the facts loaded as of its start time."""
    tables = Tables(spark, data_dir)
    run_times = RunTimes(tables.job_runs)
    store = partial(materialize, purpose="run-totals")
    return evaluate_run_checks(
        run_times, get_visible_facts(tables.facts, run_times), tables.holidays, store
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    dates_per_step: int = DATES_PER_STEP,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the snapshot history from the run schedule. Rerun with the same ``output_dir`` to resume."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "backfill")
    target = SnapshotFolder(spark, f"{output_dir}/snapshots")
    run_times = RunTimes(tables.job_runs)
    with scratch_tables(spark, "arrivals") as store:
        arrivals_df = store(aggregate_arrivals(tables.facts, run_times))
        verdicts_df = publish_table(
            evaluate_run_checks(run_times, arrivals_df, tables.holidays, store),
            f"{output_dir}/verdicts",
        )
        return rebuild_snapshots(
            target, verdicts_df, arrivals_df, tables.holidays, dates_per_step
        )
