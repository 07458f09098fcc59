"""K-means clustering of campaigns by weekday revenue profile."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    least,
    when,
)

from monthcast.functions.amounts import sum_columns, round_for_comparison
from monthcast.operators.extract import REVENUE, campaign_revenue
from monthcast.operators.holidays import remove_holiday_effect
from monthcast.periods import DEFAULT_RUN_DAY
from monthcast.session import run_concurrently
from monthcast.sinks.versioned import publish_table
from monthcast.sources.tables import Tables
from monthcast.storage import Store, materialize, new_temp_path, scratch_tables

SHARES = tuple(
    f"share_{name}" for name in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
)
MIN_DAYS_PER_WEEKDAY = 4


def weekday_profiles(daily_df: DataFrame) -> DataFrame:
    """Return each campaign's seven weekday means, normalized to sum to 1.

    Campaigns are kept only if every weekday has a positive mean and enough observations.
    """
    by_weekday = [
        when(F.weekday("day_date") == weekday, col("revenue")) for weekday in range(7)
    ]
    means = [col("means")[weekday] for weekday in range(7)]
    return (
        daily_df.groupBy("campaign_id")
        .agg(
            least(*map(count, by_weekday)).alias("fewest_days"),
            array(*map(avg, by_weekday)).alias("means"),
        )
        .filter(
            (col("fewest_days") >= MIN_DAYS_PER_WEEKDAY)
            & (round_for_comparison(array_min("means"), 9) > 0)
        )
        .withColumn("week", sum_columns(means))
        .select(
            "campaign_id",
            *((mean / col("week")).alias(name) for name, mean in zip(SHARES, means)),
        )
    )


def cluster_centers(
    profiles: DataFrame, n_clusters: int, n_starts: int, store: Store
) -> list[list[float]]:
    """Return the centers from the best of ``n_starts`` k-means runs, sorted by weekend share.

    Profiles are deduplicated and weighted by count, so that duplicates cannot be chosen as multiple initial centers.
    """
    counts_df = profiles.groupBy(
        array(*(round_for_comparison(name, 12) for name in SHARES)).alias("shares")
    ).count()
    points_df = store(counts_df).withColumn("features", array_to_vector(col("shares")))

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        model = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            maxIter=100,
            weightCol="count",
        ).fit(points_df)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return (
            n_empty,
            model.summary.trainingCost,
            [center.tolist() for center in model.clusterCenters()],
        )

    if points_df.count() > n_clusters:
        *_, centers = min(
            run_concurrently(profiles.sparkSession, fit_kmeans, range(n_starts))
        )
    else:
        centers = [point.shares for point in points_df.take(n_clusters)]
    return sorted(centers, key=lambda center: sum(center[5:]))


def nearest_center(centers: list[list[float]]) -> Column:
    """Return the index of the center closest to each profile."""
    distances = array(
        *(
            sum_columns((col(name) - share) ** 2 for name, share in zip(SHARES, center))
            for center in centers
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def weekday_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    n_clusters: int = 4,
    n_starts: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each campaign's weekday profile and cluster, and write each cluster's size and mean profile."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "weekday-clusters")
    daily_df = campaign_revenue(tables.facts).filter(col("day_date") < run_day)
    profiles = materialize(
        weekday_profiles(remove_holiday_effect(daily_df, tables.holidays, REVENUE)),
        "profiles",
    )
    with scratch_tables(spark, "distinct-profiles") as store:
        centers = cluster_centers(profiles, n_clusters, n_starts, store)
    clustered_df = profiles.withColumn("cluster_id", nearest_center(centers))
    summary_df = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("n_campaigns"), *(avg(name).alias(name) for name in SHARES)
    )
    publish_table(summary_df, f"{output_dir}/clusters")
    return clustered_df
