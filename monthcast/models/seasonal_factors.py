"""Weekday and holiday factors, fitted jointly over all campaigns.

A *cell* is a campaign-day with positive revenue. The model is ``level(campaign, month) * weekday factor *
holiday factor``, with fitted and observed totals equal for every campaign-month, weekday and holiday. This is a
Poisson regression whose levels have a closed form, leaving a few dozen parameters to solve by Newton's method.

A campaign-month affects the fit only through its total and its *pattern*, the bitmask of days that have cells, so
the iterations run over one row per pattern. Each collects a 31 x 31 matrix per month to the driver, regardless of
the number of campaigns.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, format_string, lit, posexplode, trunc

from monthcast.functions.dates import US_FORMAT, format_date, day_of_month_bit
from monthcast.operators.extract import campaign_revenue
from monthcast.operators.holidays import with_modifier
from monthcast.periods import DEFAULT_RUN_DAY, MAX_MONTH_DAYS
from monthcast.sinks.versioned import publish_table
from monthcast.sources.calendar_files import write_calendar_file
from monthcast.sources.tables import Tables
from monthcast.storage import Store, next_run_folder, scratch_tables, write_report

logger = logging.getLogger(__name__)

_FACTOR_SCHEMA = pa.schema(
    [
        ("factor_kind", pa.string()),
        ("factor_key", pa.string()),
        ("n_cells", pa.int64()),
        ("factor", pa.float64()),
    ]
)


@dataclass(frozen=True)
class SeasonalFit:
    """Fitted factors and convergence diagnostics. ``mismatch`` is the largest relative error in the fitted totals."""

    factors: DataFrame
    converged: bool
    iterations: int
    mismatch: float


def _aggregate_cells(cells_df: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Aggregate revenue per pattern, and revenue and cell count per day, in a single pass."""
    campaign = col("campaign_id")
    month = col("month")
    day = col("day_date")
    aggregates = [F.sum(name).alias(name) for name in ("revenue", "n_cells")]
    totals_df = store(
        cells_df.withColumns(
            {
                "month": trunc(day, "month"),
                "bit": day_of_month_bit(day),
                "n_cells": lit(1),
            }
        )
        .withColumn("revenue", col("revenue").cast("double"))
        .groupingSets([[campaign, month], [month, day]], campaign, month, day)
        .agg(bit_or("bit").alias("present"), *aggregates)
        .groupBy(month, day, "present")
        .agg(*aggregates)
    )
    return totals_df.where(day.isNull()).select(
        month, "present", "revenue"
    ), totals_df.where(day.isNotNull())


def _second_moments(
    patterns_df: DataFrame, months: list[date], day_factors: np.ndarray
) -> np.ndarray:
    """Return the revenue-weighted sum of ``shares * shares.T`` per month, using each pattern's daily revenue shares."""
    factors_by_month = dict(zip(months, day_factors))

    def sum_partition_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for month, rows in batch.groupby("month"):
                shares = (
                    (rows.present.to_numpy()[:, None] >> np.arange(MAX_MONTH_DAYS)) & 1
                ) * factors_by_month[month]
                shares /= shares.sum(axis=1, keepdims=True)
                sums[month] = (
                    sums.get(month, 0.0) + (shares.T * rows.revenue.to_numpy()) @ shares
                )
        for month, moments in sums.items():
            yield pd.DataFrame(
                {"month": [months.index(month)], "moments": [moments.ravel()]}
            )

    totals = (
        patterns_df.mapInPandas(
            sum_partition_moments, "month int, moments array<double>"
        )
        .select("month", posexplode("moments"))
        .groupBy("month", "pos")
        .agg(F.sum("col").alias("moment"))
        .toArrow()
    )
    moments = np.zeros((len(months), MAX_MONTH_DAYS * MAX_MONTH_DAYS))
    moments[totals["month"].to_numpy(), totals["pos"].to_numpy()] = totals[
        "moment"
    ].to_numpy()
    return moments.reshape(len(months), MAX_MONTH_DAYS, MAX_MONTH_DAYS)


def _newton_step(
    design: np.ndarray, moments: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the damped Newton update to the log factors and the largest relative residual before the update."""
    fitted = design * moments.sum(axis=2, keepdims=True)
    residuals = 1 - fitted.sum(axis=(0, 1)) / observed
    scaled_hessian = (
        np.einsum("mdi,mdj->ij", design, fitted - moments @ design) / observed[:, None]
    )
    # The levels absorb any common scale, so the system is singular; least squares picks one solution.
    step = np.linalg.lstsq(scaled_hessian, residuals, rcond=1e-10)[0]
    # Damping by the step's range ensures that every step improves the fit, and vanishes near the solution.
    step_range = max(np.ptp(design @ step), np.finfo(float).tiny)
    return step * (np.log1p(step_range) / step_range), float(np.abs(residuals).max())


def _factor_keys(day: date, is_holiday: bool) -> list[tuple[str, str]]:
    return [("weekday", str(day.weekday()))] + (
        [("holiday", day.isoformat())] if is_holiday else []
    )


def fit_seasonal_factors(
    cells_df: DataFrame,
    holidays: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 50,
) -> SeasonalFit:
    """Fit a factor for every weekday and holiday that has cells. Weekday factors are normalized to a mean of 1."""
    with scratch_tables(cells_df.sparkSession, "seasonal-patterns") as store:
        return _fit_factors(
            *_aggregate_cells(cells_df, store), holidays, tolerance, max_iterations
        )


def _fit_factors(
    patterns_df: DataFrame,
    daily_df: DataFrame,
    holidays: DataFrame,
    tolerance: float,
    max_iterations: int,
) -> SeasonalFit:
    days = with_modifier(daily_df, holidays, flag="is_holiday").collect()
    months = sorted({day.month for day in days})
    keys = sorted(
        {key for day in days for key in _factor_keys(day.day_date, day.is_holiday)}
    )

    # design[month, day of month, factor] is 1 where the factor applies to the day.
    design = np.zeros((len(months), MAX_MONTH_DAYS, len(keys)))
    observed = np.zeros(len(keys))
    n_cells = np.zeros(len(keys), dtype=np.int64)
    for day in days:
        factor_indices = [
            keys.index(key) for key in _factor_keys(day.day_date, day.is_holiday)
        ]
        design[months.index(day.month), day.day_date.day - 1, factor_indices] = 1
        observed[factor_indices] += day.revenue
        n_cells[factor_indices] += day.n_cells

    log_factors, iterations = np.zeros(len(keys)), 0
    max_residual = np.inf if keys else 0.0
    while max_residual > tolerance and iterations < max_iterations:
        moments = _second_moments(patterns_df, months, np.exp(design @ log_factors))
        step, max_residual = _newton_step(design, moments, observed)
        log_factors += step
        iterations += 1

    factors = np.exp(log_factors)
    is_weekday = np.array([kind == "weekday" for kind, _ in keys], dtype=bool)
    if keys:
        factors[is_weekday] /= factors[is_weekday].mean()
    table = pa.table(
        [[kind for kind, _ in keys], [key for _, key in keys], n_cells, factors],
        schema=_FACTOR_SCHEMA,
    )
    factors_df = patterns_df.sparkSession.createDataFrame(table).coalesce(1)
    return SeasonalFit(factors_df, max_residual <= tolerance, iterations, max_residual)


def proposed_calendar(factors_df: DataFrame) -> DataFrame:
    """Convert the fitted holiday factors to the holiday calendar schema."""
    return factors_df.where(col("factor_kind") == "holiday").select(
        format_date(col("factor_key").try_cast("date"), US_FORMAT).alias("day_date"),
        format_string("Fitted on %d campaigns", "n_cells").alias("day_comments"),
        col("factor").alias("holiday_pct_modifier"),
    )


def seasonal_factor_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the seasonal factors on the full history.

    Writes ``factors``, ``proposed_calendar.csv`` and ``convergence.json`` to the next ``run-NNNN`` folder.
    """
    tables = Tables(spark, data_dir)
    run_folder = next_run_folder(spark, output_dir, "seasonal-factors")
    cells_df = campaign_revenue(tables.facts).where(
        (col("day_date") < run_day) & (col("revenue") > 0)
    )
    fit = fit_seasonal_factors(cells_df, tables.holidays)
    if not fit.converged:
        logger.warning(
            "the seasonal fit stopped after %d iterations with sums off by %g",
            fit.iterations,
            fit.mismatch,
        )
    report = {
        "converged": fit.converged,
        "iterations": fit.iterations,
        "mismatch": fit.mismatch,
    }
    write_report(spark, run_folder, "convergence.json", report)
    write_calendar_file(
        proposed_calendar(fit.factors), f"{run_folder}/proposed_calendar.csv"
    )
    return publish_table(fit.factors, f"{run_folder}/factors")
