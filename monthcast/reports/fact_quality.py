"""Data quality audits of the raw fact table: column profiles, labels and duplicate deliveries."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, when
from pyspark.sql.types import StringType

from monthcast.functions.amounts import (
    multiply_cents,
    sum_cents,
    from_cents,
    sum_money,
    to_cents,
    total,
)
from monthcast.functions.labels import is_blank
from monthcast.operators.extract import (
    AMOUNT_COLUMNS,
    COVERED_VERTICAL_KEYWORD,
    REVENUE,
    clean_facts,
    clean_vertical,
)
from monthcast.operators.frames import broadcast_if_fits
from monthcast.sources.tables import Tables
from monthcast.storage import materialize


def profile_columns(
    df: DataFrame, by: str, labels: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Count rows, nulls, empty strings, negative amounts and exact distinct values, per group and column.

    Columns of the same type are unpivoted together and counted per value, so each column is read once and
    partial aggregation reduces a frequent value to one row before the shuffle.
    """
    column_groups = defaultdict(list)
    for name in (*labels, *amounts):
        column_groups[df.schema[name].dataType, name in amounts].append(name)
    value, n_rows = col("value"), col("count")
    profiles = []
    for (data_type, is_amount), columns in column_groups.items():
        checks = {
            "n_null": value.isNull(),
            "n_empty": value == "" if isinstance(data_type, StringType) else lit(False),
            "n_negative": value < 0 if is_amount else lit(False),
        }
        profiles.append(
            df.unpivot(by, columns, "column_name", "value")
            .groupBy(by, "column_name", "value")
            .count()
            .groupBy(by, "column_name")
            .agg(
                F.sum(n_rows).alias("n_rows"),
                *(
                    total(when(condition, n_rows)).alias(name)
                    for name, condition in checks.items()
                ),
                count(value).alias("n_distinct"),
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every dimension and amount column by month. Undated facts are grouped under a null month."""
    facts = Tables(spark, data_dir).facts.withColumn(
        "month_start", trunc("created_day", "month")
    )
    return profile_columns(
        facts,
        "month_start",
        ["media_channel", "vertical", "campaign_id"],
        AMOUNT_COLUMNS,
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the extract keeps or drops each raw vertical label, along with its revenue.

    A ``NEAR_MISS`` is dropped only because the match is case-sensitive.
    """
    raw_vertical = col("raw_vertical")
    facts = Tables(spark, data_dir).facts.withColumns(
        {
            "raw_vertical": col("vertical"),
            "blank_channel": is_blank(col("media_channel")),
        }
    )
    outcome = (
        when(raw_vertical.contains(COVERED_VERTICAL_KEYWORD), "KEPT")
        .when(raw_vertical.rlike(f"(?i){COVERED_VERTICAL_KEYWORD}"), "NEAR_MISS")
        .otherwise("DROPPED")
    )
    return (
        clean_facts(facts, REVENUE)
        .groupBy(raw_vertical)
        .agg(
            clean_vertical(raw_vertical).alias("clean_vertical"),
            outcome.alias("outcome"),
            count("*").alias("n_rows"),
            count_if("blank_channel").alias("n_blank_channels"),
            F.min("day_date").alias("first_day"),
            F.max("day_date").alias("last_day"),
            sum_money("revenue").alias("revenue"),
        )
    )


def select_deliveries(facts: DataFrame) -> DataFrame:
    """Select each row's fact ID, load time, day, channel and revenue in ``cents``, which is never null."""
    return clean_facts(facts, REVENUE).select(
        "fact_id",
        "loaded_at",
        "created_day",
        "media_channel",
        to_cents("revenue").alias("cents"),
    )


def count_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compute ``n_extra``, ``extra_cents`` and ``last_repeat_at`` from the output of ``select_deliveries``.

    The results are partial aggregates, to be combined per day and channel.

    Only the IDs are shuffled to find duplicated facts, and only their rows are aggregated. If there are too many
    IDs to broadcast, the rows are shuffled once for the join, and adaptive query execution handles skew from a
    heavily duplicated fact.
    """
    fact_counts = deliveries.groupBy("fact_id").agg(
        count("*").alias("n_rows"), F.min("loaded_at").alias("first_loaded_at")
    )
    duplicate_ids = materialize(
        fact_counts.filter(col("n_rows") > 1).drop("n_rows").dropna(), "repeated-facts"
    )
    first_delivery_fact_id = when(
        col("loaded_at") == col("first_loaded_at"), col("fact_id")
    )
    # Rows with the same fact ID and load time are identical, so a first-delivery group is one original plus duplicates.
    n_originals = col("first_delivery_of").isNotNull().cast("int")
    return (
        deliveries.join(
            broadcast_if_fits(duplicate_ids, duplicate_ids.count()), "fact_id"
        )
        .groupBy(
            "created_day",
            "media_channel",
            first_delivery_fact_id.alias("first_delivery_of"),
        )
        .agg(
            (count("*") - n_originals).alias("n_extra"),
            (sum_cents("cents") - multiply_cents(F.max("cents"), n_originals)).alias(
                "extra_cents"
            ),
            F.max("loaded_at").alias("last_repeat_at"),
        )
        .filter(col("n_extra") > 0)
        .drop("first_delivery_of")
    )


def repeated_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue added by duplicate deliveries for each affected day and channel.

    One row from a fact's earliest delivery is the original, and all others are duplicates. Duplicate and overall
    totals are computed in the same aggregation, since a join would shuffle every day and channel a second time.
    """
    deliveries = select_deliveries(Tables(spark, data_dir).facts)
    return (
        deliveries.unionByName(
            count_duplicate_deliveries(deliveries), allowMissingColumns=True
        )
        .groupBy("created_day", "media_channel")
        .agg(
            count("cents").alias("n_rows"),
            total("n_extra").alias("n_extra"),
            from_cents(sum_cents("cents")).alias("revenue"),
            from_cents(sum_cents("extra_cents")).alias("extra_revenue"),
            F.max("last_repeat_at").alias("last_repeat_at"),
        )
        .filter(col("n_extra") > 0)
    )
