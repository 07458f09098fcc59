"""Global linear model that forecasts campaign revenue from lagged weekly features.

Repeating the last week propagates its noise and keeps forecasting revenue for campaigns that have just stopped.
The model learns weights for the last week, the weekday medians and inactivity signals. All features are amounts,
so one set of coefficients fits campaigns of any size. It minimizes absolute error using iteratively reweighted
least squares (IRLS).
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    try_element_at,
    when,
)

from monthcast.functions.amounts import (
    sum_columns,
    array_median,
    or_zero,
    safe_ratio,
    sum_by_slot,
)
from monthcast.functions.dates import source_day, weeks_between
from monthcast.operators.extract import REVENUE, campaign_facts, campaign_revenue
from monthcast.operators.holidays import remove_holiday_effect, with_softener
from monthcast.periods import DayRange
from monthcast.sinks.versioned import publish_table
from monthcast.sources.tables import Tables
from monthcast.storage import next_run_folder, scratch_table, write_report

HISTORY_DAYS = 56
TRAINING_WEEKS_AHEAD = 3

# Cap on the ratio of last week's revenue to the weekday median, to limit the effect of outliers.
MAX_LEVEL = 3.0

FEATURE_COLUMNS = (
    "usual",
    "usual_lately",
    "last_week",
    "usual_at_current_level",
    "usual_if_patchy",
    "usual_if_silent",
)


def weekday_features(df: DataFrame) -> DataFrame:
    """Compute features per campaign, ``anchor_day`` and weekday from holiday-adjusted revenue.

    Features use only days up to the anchor. Revenue for any later days is collected in ``outcomes``.
    """
    age_days = datediff("anchor_day", "day_date")
    weeks, median = col("weeks"), col("usual")
    campaign_window = Window.partitionBy("campaign_id", "anchor_day")
    level = coalesce(
        F.median(safe_ratio(weeks[0], median)).over(campaign_window), lit(1.0)
    )
    active_ratio = (
        F.sum(size(array_compact(F.slice(weeks, 1, 2)))).over(campaign_window) / 14
    )
    days_inactive = F.min("youngest").over(campaign_window)
    return (
        df.withColumn("weeks_back", weeks_between("anchor_day", "day_date"))
        .groupBy(
            "campaign_id",
            "anchor_day",
            source_day("day_date", "anchor_day").alias("source_day"),
        )
        .agg(
            sum_by_slot("revenue", "weeks_back", range(HISTORY_DAYS // 7)).alias(
                "weeks"
            ),
            sum_by_slot("revenue", "weeks_back", range(-TRAINING_WEEKS_AHEAD, 0)).alias(
                "outcomes"
            ),
            F.min(when(age_days >= 0, age_days)).alias("youngest"),
        )
        .withColumn("usual", or_zero(array_median(array_compact(weeks))))
        .select(
            "campaign_id",
            "source_day",
            "usual",
            or_zero(array_median(array_compact(F.slice(weeks, 1, 4)))).alias(
                "usual_lately"
            ),
            or_zero(weeks[0]).alias("last_week"),
            (median * least(level, lit(MAX_LEVEL))).alias("usual_at_current_level"),
            (median * (1 - active_ratio)).alias("usual_if_patchy"),
            when(days_inactive >= 2, median).otherwise(0.0).alias("usual_if_silent"),
            "outcomes",
            days_inactive.alias("days_silent"),
        )
        .filter(col("days_silent") < 7)
    )


def build_training_examples(adjusted_df: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels from anchors spaced eight weeks apart across the full history.

    Each day contributes to the features of one anchor and may be a label for the previous anchor.
    """
    day = col("day_date")
    horizon_days = 7 * TRAINING_WEEKS_AHEAD
    last_anchor = lit(cutoff - timedelta(horizon_days))
    next_anchor = date_add(day, pmod(datediff(last_anchor, day), lit(HISTORY_DAYS)))
    df = adjusted_df.withColumn(
        "anchor_day", explode(array(next_anchor, date_sub(next_anchor, HISTORY_DAYS)))
    )
    df = df.filter(
        (col("anchor_day") <= last_anchor)
        & (datediff(day, "anchor_day") <= horizon_days)
    )
    return (
        weekday_features(df)
        .select(*FEATURE_COLUMNS, explode("outcomes").alias("label"))
        .fillna(0.0, ["label"])
    )


def _blend_features(coefficients: list[float]) -> Column:
    return sum_columns(
        col(name) * coefficient
        for name, coefficient in zip(FEATURE_COLUMNS, coefficients)
    )


def fit_blend(
    train_df: DataFrame, n_passes: int = 3
) -> GeneralizedLinearRegressionModel:
    """Fit the coefficients by IRLS, weighting each materialized example by its inverse error from the previous pass.

    A weak prior of one pseudo-observation per feature pulls the model toward the weekday median wherever the
    training data does not determine the coefficients.
    """
    coefficients = [float(name == "usual") for name in FEATURE_COLUMNS]
    prior_df = train_df.sparkSession.range(
        len(FEATURE_COLUMNS), numPartitions=1
    ).select(
        *(
            (col("id") == index).cast("double").alias(name)
            for index, name in enumerate(FEATURE_COLUMNS)
        )
    )
    train_df = train_df.unionByName(
        prior_df.withColumn("label", _blend_features(coefficients))
    )
    train_df = train_df.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    error_floor = 0.05 * F.abs("usual") + 0.01
    regression = GeneralizedLinearRegression(
        fitIntercept=False, regParam=1e-6, weightCol="weight"
    )
    for _ in range(n_passes):
        error = F.abs(col("label") - _blend_features(coefficients))
        model = regression.fit(
            train_df.withColumn("weight", 1 / greatest(error, error_floor))
        )
        coefficients = model.coefficients.toArray().tolist()
    return model


def predict_month(
    model: GeneralizedLinearRegressionModel,
    adjusted_df: DataFrame,
    holidays: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return ``baseline`` and ``predicted`` per remaining day of the month for campaigns active in the last week."""
    recent_df = adjusted_df.filter(
        DayRange.before(cutoff + timedelta(1), HISTORY_DAYS).contains("day_date")
    )
    features_df = weekday_features(recent_df.withColumn("anchor_day", lit(cutoff)))
    forecast_entries = collect_list(
        struct("source_day", struct("last_week", "prediction"))
    )
    horizon_df = (
        model.transform(
            features_df.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
        )
        .groupBy("campaign_id")
        .agg(map_from_entries(forecast_entries).alias("week"))
        .withColumn(
            "day_date", DayRange.rest_of_month(cutoff + timedelta(1)).each_day()
        )
    )
    day_forecast = try_element_at("week", source_day("day_date", lit(cutoff)))
    holiday_factor = col("softener")
    return with_softener(horizon_df, holidays).select(
        "campaign_id",
        "day_date",
        (or_zero(day_forecast["last_week"]) * holiday_factor).alias("baseline"),
        F.round(
            greatest(day_forecast["prediction"], lit(0.0)) * holiday_factor, 2
        ).alias("predicted"),
    )


def learned_month_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 10, 13),
    output_dir: str | None = None,
) -> DataFrame:
    """Train on data up to ``cutoff`` and evaluate the saved model against the run rate on the rest of that month.

    Writes the ``model``, its ``predictions`` and ``errors.json`` (both absolute errors) to the next ``run-NNNN``
    folder.
    """
    tables = Tables(spark, data_dir)
    run_folder = next_run_folder(spark, output_dir, "learned-forecast")
    history_df = campaign_facts(tables.facts).filter(col("day_date") <= cutoff)
    adjusted_df = remove_holiday_effect(history_df, tables.holidays, REVENUE)
    with scratch_table(
        build_training_examples(adjusted_df, cutoff), "training-cases"
    ) as train_df:
        fit_blend(train_df).save(f"{run_folder}/model")

    model = GeneralizedLinearRegressionModel.load(f"{run_folder}/model")
    test_df = campaign_revenue(tables.facts).filter(
        DayRange.rest_of_month(cutoff + timedelta(1)).contains("day_date")
    )
    scored_df = (
        predict_month(model, adjusted_df, tables.holidays, cutoff)
        .join(test_df, ["campaign_id", "day_date"], "left")
        .select(
            "campaign_id",
            "day_date",
            or_zero("revenue").alias("actual"),
            "baseline",
            "predicted",
        )
    )
    scored_df = publish_table(scored_df, f"{run_folder}/predictions")
    errors = [
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("predicted", "baseline")
    ]
    write_report(
        spark, run_folder, "errors.json", scored_df.agg(*errors).first().asDict()
    )
    return scored_df
