"""Ingest and deduplicate facts, quarantining those that no extract can use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, datediff, when

from monthcast.functions.amounts import MONEY_TYPE
from monthcast.functions.dates import load_deadline
from monthcast.operators.extract import REVENUE, clean_facts, deduplicate_deliveries
from monthcast.operators.frames import counted_lookup
from monthcast.periods import EXTRACT_DAYS
from monthcast.sinks.layers import LayeredTable
from monthcast.sources.tables import Tables
from monthcast.storage import new_temp_path
from monthcast.streaming.runner import replay_facts

QUARANTINE_REASONS = ("UNDATED", "AHEAD", "TOO_LATE")

# Name suffix for layers that contain only previously unseen facts and therefore supersede no existing rows.
_NEW_FACTS_SUFFIX = "-new"


def arrival() -> Column:
    """Classify a fact by its load time relative to its date: a quarantine reason, ``LATE`` or ``ON_TIME``."""
    lag_days = datediff("loaded_at", "created_day")
    return (
        when(lag_days.isNull(), "UNDATED")
        .when(lag_days < 0, "AHEAD")
        .when(lag_days > EXTRACT_DAYS, "TOO_LATE")
        .when(col("loaded_at") > load_deadline("created_day"), "LATE")
        .otherwise("ON_TIME")
    )


class FactIngestion:
    """Appends each batch's ``accepted`` and ``quarantine`` layers in a single commit.

    If a fact's deliveries arrive out of order, the earlier one is also appended, with ``replaces`` set to the load
    time of the row it supersedes. Superseded rows are filtered out on read. New facts are stored separately from
    replacement rows, so finding the replacements does not require a full table scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        kind = when(col("arrival").isin(*QUARANTINE_REASONS), "quarantine").otherwise(
            "accepted"
        )
        kind = concat(
            kind, when(col("replaces").isNull(), _NEW_FACTS_SUFFIX).otherwise("")
        )
        self.table = LayeredTable(
            spark, f"{path}/facts", lambda df: df.orderBy("fact_id"), kind
        )

    def prepare(self, facts_df: DataFrame) -> DataFrame:
        """Return the facts unchanged. ``apply`` scans each batch twice and would recompute any column added here."""
        return facts_df

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        id_range = tuple(
            bound or 0 for bound in rows.agg(F.min("fact_id"), F.max("fact_id")).first()
        )
        # IDs mostly increase over time, so few layers overlap the batch's ID range.
        existing_df = (
            self.table.read(
                self.table.layers(overlapping=id_range),
                schema=rows.select("fact_id", "loaded_at").schema,
            )
            .filter(col("fact_id").between(*id_range))
            .groupBy("fact_id")
            .agg(F.min("loaded_at").alias("replaces"))
        )
        upserts_df = (
            deduplicate_deliveries(rows)
            .withColumn("arrival", arrival())
            .join(existing_df, "fact_id", "left")
            .filter(col("replaces").isNull() | (col("loaded_at") < col("replaces")))
        )
        self.table.append(upserts_df, batch_id, id_range)

    def read(self, kind: str | None = None) -> DataFrame:
        """Read the ``accepted`` or ``quarantine`` facts (both by default) with all their columns plus ``arrival``."""
        version = self.table.version()
        updates_df = self.table.read(
            [name for name in version.entries if not name.endswith(_NEW_FACTS_SUFFIX)],
            version,
        )
        superseded_df = updates_df.select(
            "fact_id", col("replaces").alias("loaded_at")
        ).dropna()
        facts_df = self.table.read(self.table.layers(kind))
        return facts_df.join(
            counted_lookup(superseded_df), ["fact_id", "loaded_at"], "left_anti"
        ).drop("replaces")


def stream_fact_intake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream all facts through ingestion and return one row per fact with its arrival status."""
    job = FactIngestion(spark, output_dir or new_temp_path(spark, "stream-intake"))
    replay_facts(Tables(spark, data_dir), job)
    return clean_facts(job.read(), REVENUE).select(
        "fact_id",
        "created_day",
        "campaign_id",
        "loaded_at",
        col("revenue").cast(MONEY_TYPE),
        "arrival",
        col("arrival").isin(*QUARANTINE_REASONS).alias("quarantined"),
    )
