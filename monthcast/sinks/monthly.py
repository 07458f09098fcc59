"""Month-partitioned tables of daily rows, updated by rewriting only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc

from monthcast.sinks.versioned import StagedWrite, VersionedTable


def month_key() -> Column:
    """Return the partition key: the first day of the row's month, as a string."""
    return trunc("day_date", "month").cast("string")


def collect_month_keys(df: DataFrame) -> list[str]:
    return [month for (month,) in df.select(month_key()).distinct().collect()]


class MonthlyTable(VersionedTable):
    """A versioned table with one partition per month of ``day_date``.

    A change at a given ``rank`` is applied to the last version written only by lower ranks. A retry after a failure
    therefore starts from the same rows and is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, month_key())

    def stage(self, df: DataFrame, partition_expr: Column | None = None) -> StagedWrite:
        """Rebalance before staging, so small months get one file each and large months are split across tasks."""
        keyed_df = df.select("*", month_key().alias("table_month"))
        return super().stage(
            keyed_df.hint("rebalance", "table_month").drop("table_month"),
            partition_expr,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], rank: int) -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        months = collect_month_keys(df)
        existing_df = self.read(months, self.version(before=rank), df.schema)
        self.replace(
            df.unionByName(existing_df.join(df, list(keys), "left_anti")), months, rank
        )
