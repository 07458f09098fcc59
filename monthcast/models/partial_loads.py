"""Classifier that predicts, at the morning load deadline, whether a channel's previous day is partially loaded.

A fixed threshold cannot distinguish late-arriving data from a low-revenue day. The classifier also considers
whether rows are missing, how often the channel is late, and whether the shortfall affects all channels.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count_if,
    date_add,
    date_sub,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    unix_date,
    var_pop,
    when,
)

from monthcast.functions.amounts import (
    array_median,
    sum_cents,
    from_cents,
    or_zero,
    safe_ratio,
    to_cents,
)
from monthcast.functions.dates import load_deadline
from monthcast.operators.extract import REVENUE, clean_facts
from monthcast.operators.holidays import with_modifier
from monthcast.periods import DEFAULT_RUN_DAY, DayRange
from monthcast.sinks.versioned import publish_table
from monthcast.sources.tables import Tables
from monthcast.storage import next_run_folder, scratch_table, write_report

# A day is partial if less than this percentage of its revenue was loaded by the deadline.
PARTIAL_PCT = 60

# Grace period for late-arriving data: past days are evaluated on what was loaded this many days after their deadline.
SETTLING_DAYS = 7


def _is_partial(loaded: Column, total: Column) -> Column:
    return (total > 0) & (loaded * 100 < total * PARTIAL_PCT)


def _missing_share(loaded: Column, expected: Column) -> Column:
    return least(greatest(1 - safe_ratio(loaded, expected), lit(0.0)), lit(1.0))


def _channel_day_window() -> WindowSpec:
    return Window.partitionBy("media_channel").orderBy(unix_date("day_date"))


def channel_loads(facts: DataFrame, last_day: date) -> DataFrame:
    """Aggregate row counts and cents per channel and day: ``seen`` by the deadline, ``settled``, and ``final``.

    Gaps after a day with facts are zero-filled for up to a week, because an empty load is also a valid example.
    """
    day, cents = col("day_date"), col("cents")
    is_on_time = col("loaded_at") <= load_deadline(day)
    is_settled = col("loaded_at") <= load_deadline(date_add(day, SETTLING_DAYS))
    aggregates = {
        "n_seen": count_if(is_on_time),
        "n_settled": count_if(is_settled),
        "seen": or_zero(sum_cents(when(is_on_time, cents))),
        "settled": or_zero(sum_cents(when(is_settled, cents))),
        "final": sum_cents(cents),
    }
    last_covered = least(
        date_sub(lead(day).over(_channel_day_window()), 1),
        date_add(day, 7),
        lit(last_day),
    )
    return (
        clean_facts(facts, REVENUE)
        .filter(day <= last_day)
        .withColumn("cents", to_cents("revenue"))
        .groupBy("media_channel", day)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("last_covered", last_covered)
        .select(
            "media_channel",
            *aggregates,
            posexplode(sequence(day, "last_covered")).alias("gap", "day_date"),
        )
        .withColumns(
            {name: when(col("gap") == 0, col(name)).otherwise(0) for name in aggregates}
        )
        .drop("gap")
    )


def with_load_expectations(loads_df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add expected load volumes and the late-load rate, keeping channel-days with on-time rows in the prior week.

    To avoid leakage, the added columns use only facts loaded by the day's deadline.
    """
    window = _channel_day_window()

    def same_weekday_median(value: Column) -> Column:
        """Return the median for the same weekday over the previous four weeks, skipping days without facts."""
        lags = [
            F.max(when(col("n_settled") > 0, value)).over(window.rangeBetween(-n, -n))
            for n in (7, 14, 21, 28)
        ]
        return array_median(array_compact(array(*lags)))

    was_partial = _is_partial(col("seen"), col("settled"))
    history_columns = {
        "expected": same_weekday_median(col("settled") / col("modifier"))
        * col("modifier"),
        "n_expected": same_weekday_median(col("n_settled")),
        "n_lately": F.max("n_seen").over(window.rangeBetween(-7, -1)),
        "late_habit": count_if(was_partial).over(
            window.rangeBetween(-SETTLING_DAYS - 27, -SETTLING_DAYS)
        )
        / 28,
    }
    return (
        with_modifier(loads_df, holidays)
        .withColumns(history_columns)
        .filter(col("n_lately") > 0)
        .drop("modifier")
    )


def with_features(loads_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector: shortfall signals, late-load risk factors and their interaction terms."""
    n_seen = col("n_seen")
    # One row per day, so small enough to broadcast.
    overall_df = loads_df.groupBy("day_date").agg(
        _missing_share(F.sum(n_seen), F.sum("n_lately")).alias("all_short")
    )
    revenue_shortfall = _missing_share(col("seen"), col("expected"))
    row_shortfall = _missing_share(n_seen, col("n_expected"))
    signals = [
        revenue_shortfall,
        (revenue_shortfall * 100 > 100 - PARTIAL_PCT).cast("double"),
        row_shortfall,
        _missing_share(n_seen, col("n_lately")),
        (n_seen == 0).cast("double"),
    ]
    risk_factors = [col("all_short"), col("late_habit")]
    features = array(
        *signals,
        *risk_factors,
        *(signal * factor for signal in signals for factor in risk_factors),
    )
    return loads_df.join(broadcast(overall_df), "day_date").withColumn(
        "features", array_to_vector(features)
    )


def fit_classifier(train_df: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on channel-days whose settled revenue is known. Takes about ten iterations."""
    labeled_df = train_df.select(
        "features",
        _is_partial(col("seen"), col("settled")).cast("double").alias("label"),
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-4, predictionCol="probability"
    )
    return regression.fit(labeled_df)


def train_and_score(
    features_df: DataFrame, holdout_range: DayRange, model_path: str
) -> DataFrame:
    """Train on all days that settled before the holdout period, save the model, and score the holdout period."""
    train_df = features_df.filter(
        col("day_date") < holdout_range.first - timedelta(SETTLING_DAYS + 1)
    )
    test_df = features_df.filter(holdout_range.contains("day_date"))
    if train_df.isEmpty():
        test_df = test_df.withColumn(
            "probability", _missing_share(col("seen"), col("expected"))
        )
    else:
        model = fit_classifier(train_df)
        model.save(model_path)
        test_df = model.transform(test_df)
    return test_df.select(
        "media_channel",
        "day_date",
        from_cents(col("seen")).alias("seen_revenue"),
        from_cents(col("final")).alias("final_revenue"),
        _is_partial(col("seen"), col("final")).alias("is_partial"),
        F.round("probability", 6).alias("probability"),
    )


def partial_load_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    held_out_months: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict partial loads for the most recent full months, training on all data loaded before them.

    Writes the ``model``, its ``predictions`` and ``errors.json`` (mean squared error of the model and of the best
    constant predictor) to the next ``run-NNNN`` folder. If there is no training data, no model is saved and the
    probability falls back to the missing share of revenue.
    """
    tables = Tables(spark, data_dir)
    run_folder = next_run_folder(spark, output_dir, "partial-loads")
    holdout_range = DayRange.months_before(run_day, held_out_months)
    loads_df = channel_loads(tables.facts, holdout_range.last)
    with scratch_table(
        with_load_expectations(loads_df, tables.holidays), "mornings"
    ) as enriched_df:
        scored_df = train_and_score(
            with_features(enriched_df), holdout_range, f"{run_folder}/model"
        )
        scored_df = publish_table(scored_df, f"{run_folder}/predictions")
    label = col("is_partial").cast("double")
    errors_df = scored_df.agg(
        avg((col("probability") - label) ** 2).alias("model_error"),
        var_pop(label).alias("constant_error"),
    )
    write_report(spark, run_folder, "errors.json", errors_df.first().asDict())
    return scored_df
