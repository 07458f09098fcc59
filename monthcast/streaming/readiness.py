"""Track when each vertical's daily revenue was complete enough to pass the completeness check without a warning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    lit,
    max_by,
    struct,
    unix_date,
    weekday,
    when,
)

from monthcast.functions.amounts import (
    sum_cents,
    round_for_comparison,
    from_cents,
    or_zero,
    to_cents,
)
from monthcast.operators.completeness import DEFAULT_THRESHOLDS
from monthcast.operators.extract import REVENUE, covered_facts
from monthcast.operators.holidays import with_magnifier, with_softener
from monthcast.periods import collect_epoch_days, build_day_filter
from monthcast.sinks.layers import LayeredTable
from monthcast.sources.tables import Tables
from monthcast.storage import new_temp_path
from monthcast.streaming.runner import replay_facts

KEYS = ["day_date", "vertical"]
READINESS_THRESHOLD = 1 - DEFAULT_THRESHOLDS.warn

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def compute_day_readiness(loads: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute daily ``revenue``, ``expected`` and ``ready_at`` from ``cents`` per day, vertical and load time.

    Expected revenue is the revenue from a week earlier, adjusted for holidays. The running total is first computed
    per minute. Only the minutes in which it could first cross the threshold are then evaluated per load, so no
    task sorts all the loads of a large vertical.
    """
    cents = col("cents")
    loaded_at = col("loaded_at")
    prior_total = col("earlier")
    minute = (
        (loaded_at - col("day_date").cast("timestamp_ntz"))
        .cast("interval minute")
        .cast("bigint")
    )
    loads = loads.withColumn("minute", minute)
    day_window = Window.partitionBy("vertical", "dow").orderBy(unix_date("day_date"))
    prior_window = (
        Window.partitionBy("vertical", "dow", "day_date")
        .orderBy("minute")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    minute_totals = (
        loads.groupBy(*KEYS, weekday("day_date").alias("dow"), "minute")
        .agg(
            sum_cents(cents).alias("net"),
            sum_cents(greatest(cents, lit(0))).alias("gained"),
        )
        .withColumns(
            {
                "revenue": from_cents(sum_cents("net", day_window.rangeBetween(0, 0))),
                "week_before": sum_cents("net", day_window.rangeBetween(-7, -7)) / 100,
                "mapped_from": date_sub("day_date", 7),
                "earlier": sum_cents("net", prior_window),
            }
        )
    )
    expected = when(
        col("week_before") > 0, col("week_before") * col("softener") * col("magnifier")
    )

    def exceeds_threshold(running_total: Column) -> Column:
        return running_total / 100 > round_for_comparison(
            READINESS_THRESHOLD * col("expected")
        )

    # Always keep each day's first minute so that days that never become ready still have an output row.
    is_candidate = prior_total.isNull() | (
        exceeds_threshold(prior_total + col("gained"))
        & ~exceeds_threshold(col("highest"))
    )
    candidates = (
        with_magnifier(with_softener(minute_totals, holidays), holidays)
        .withColumns(
            {
                "expected": expected,
                "highest": F.max(prior_total).over(
                    prior_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
                ),
            }
        )
        .filter(is_candidate)
        .select(*KEYS, "minute", "revenue", "expected", prior_total)
    )
    minute_window = Window.partitionBy(*KEYS, "minute").orderBy(loaded_at)
    return (
        candidates.join(loads, [*KEYS, "minute"])
        .withColumn(
            "is_ready",
            exceeds_threshold(or_zero(prior_total) + sum_cents(cents, minute_window)),
        )
        .groupBy(*KEYS, "revenue", "expected")
        .agg(F.min(when(col("is_ready"), loaded_at)).alias("ready_at"))
    )


def _aggregate_by_load(rows: DataFrame) -> DataFrame:
    """Sum cents per day, vertical and load time, sorted by day so that date filters skip most of a large layer."""
    aggregations = sum_cents("cents").alias("cents"), F.max("batch").alias("batch")
    return (
        rows.groupBy(*KEYS, "loaded_at")
        .agg(*aggregations)
        .sortWithinPartitions("day_date")
    )


def _get_latest_verdicts(rows: DataFrame) -> DataFrame:
    latest = max_by(struct("revenue", "expected", "ready_at", "batch"), "batch")
    return rows.groupBy(*KEYS).agg(latest.alias("newest")).select(*KEYS, "newest.*")


class DayReadiness:
    """Streaming job that stores revenue per load and recomputes readiness only for the days a batch affects."""

    def __init__(self, spark: SparkSession, path: str, holidays: DataFrame):
        self.path = path
        self.holidays = holidays
        self.loads = LayeredTable(spark, f"{path}/loads", _aggregate_by_load)
        self.readiness = LayeredTable(spark, f"{path}/readiness", _get_latest_verdicts)

    def prepare(self, facts: DataFrame) -> DataFrame:
        return covered_facts(facts, REVENUE).select(
            *KEYS, "loaded_at", to_cents("revenue").alias("cents")
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.loads.append(
            _aggregate_by_load(rows.withColumn("batch", lit(batch_id))), batch_id
        )
        loads = self.loads.read()
        batch_days = collect_epoch_days(
            loads.filter(col("batch") == batch_id), "day_date"
        )
        # A fact also changes the expected revenue one week later.
        affected_days = batch_days | {day + 7 for day in batch_days}
        required_loads = loads.filter(
            build_day_filter(
                "day_date", affected_days | {day - 7 for day in batch_days}
            )
        )
        verdicts = compute_day_readiness(required_loads, self.holidays).filter(
            build_day_filter("day_date", affected_days)
        )
        self.readiness.append(verdicts.withColumn("batch", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.readiness.merged().drop("batch")


def stream_day_readiness(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream all facts into the readiness table, and return it."""
    tables = Tables(spark, data_dir)
    job = DayReadiness(
        spark, output_dir or new_temp_path(spark, "stream-readiness"), tables.holidays
    )
    replay_facts(tables, job)
    return job.read()
