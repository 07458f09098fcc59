"""Snapshot sink backed by a catalog table, so other tools can query it by name.

``INSERT OVERWRITE`` deletes the old files before writing, so a failure would lose data and readers could see a partial
snapshot. Instead, this sink writes to a new subdirectory of the table and swaps the location with one ``ALTER TABLE``.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from monthcast.functions.dates import timestamp_ntz_literal
from monthcast.sinks.snapshots import AUDIT_COLUMNS, AuditColumns, with_audit_columns

_FORMATS = ("parquet", "orc")
_VERSIONS_DIR = "/_snapshots/"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class SnapshotCatalogTable:
    """A ``SnapshotTarget`` backed by a Parquet or ORC ``database.table``, created on first write if missing.

    An existing table keeps its schema, including column order and types. Forecast columns are matched by name,
    case-insensitively, and any other table columns are null in the new rows. If the table is partitioned by its date
    column, only one partition is swapped; an unpartitioned table is fully rewritten. Runs must not overlap.

    If ``keep_newer`` is false, a run overwrites its date even when existing rows have a later timestamp.
    """

    spark: SparkSession
    table: str
    audit: AuditColumns = AUDIT_COLUMNS
    keep_newer: bool = True

    def replace(self, forecast_df: DataFrame, run_ts: datetime) -> bool:
        snapshot_df = with_audit_columns(forecast_df, run_ts, self.audit)
        if not self.spark.catalog.tableExists(self._name):
            snapshot_df.limit(0).write.saveAsTable(
                self._name, "parquet", partitionBy=self.audit.date
            )
        self.spark.catalog.refreshTable(self._name)
        aligned_df = self._in_table_layout(snapshot_df)
        file_format, location, is_partitioned = self._storage()
        is_run_date = col(_quote_identifier(self.audit.date)).eqNullSafe(run_ts.date())
        newer_df = self.read().filter(
            is_run_date
            & (col(_quote_identifier(self.audit.time)) > timestamp_ntz_literal(run_ts))
        )
        if self.keep_newer and not newer_df.isEmpty():
            return False

        new_location = (
            f"{location.partition(_VERSIONS_DIR)[0]}{_VERSIONS_DIR}{uuid.uuid4().hex}"
        )
        location_clause = (
            "LOCATION '" + new_location.replace("\\", "\\\\").replace("'", "\\'") + "'"
        )
        if is_partitioned:
            aligned_df.drop(self.audit.date).write.save(new_location, file_format)
            partition_spec = (
                f"PARTITION ({_quote_identifier(self.audit.date)} = '{run_ts.date()}')"
            )
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_spec} {location_clause}"
            )
            self.spark.sql(
                f"ALTER TABLE {self._name} {partition_spec} SET {location_clause}"
            )
        else:
            self.read().filter(~is_run_date).union(aligned_df).write.save(
                new_location, file_format
            )
            self.spark.sql(f"ALTER TABLE {self._name} SET {location_clause}")
        return True

    def read(self) -> DataFrame:
        return self.spark.table(self._name)

    @property
    def _name(self) -> str:
        return ".".join(map(_quote_identifier, self.table.split(".")))

    def _in_table_layout(self, df: DataFrame) -> DataFrame:
        columns = {name.lower(): col(_quote_identifier(name)) for name in df.columns}
        schema = self.read().schema
        if missing := sorted(columns.keys() - {name.lower() for name in schema.names}):
            raise ValueError(f"{self.table} lacks the columns {', '.join(missing)}")
        return df.select(
            [
                columns.get(field.name.lower(), lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            ]
        )

    def _storage(self) -> tuple[str, str, bool]:
        """Return the table's file format, its location and whether it is partitioned by its date column."""
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self._name}").collect()
        }
        stored_as = (
            f"{metadata.get('Provider')} {metadata.get('Serde Library')}".lower()
        )
        formats = [name for name in _FORMATS if name in stored_as]
        columns = self.spark.catalog.listColumns(self._name)
        partition_columns = [
            column.name.lower() for column in columns if column.isPartition
        ]
        if (
            not formats
            or "Num Buckets" in metadata
            or partition_columns not in ([], [self.audit.date.lower()])
        ):
            raise ValueError(
                f"{self.table} must be Parquet or ORC, and be split by {self.audit.date} or not at all"
            )
        return formats[0], metadata["Location"], bool(partition_columns)
