"""CSV exports of forecasts for loaders outside the cluster.

Each export is written to a new numbered subdirectory. Once it completes, earlier exports are archived: their
directories get a leading underscore and their files a ``.retired`` suffix, so reading the whole directory returns no
duplicates. Deleting archived exports is left to a retention policy.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from monthcast.functions.dates import format_date
from monthcast.operators.frames import upper_case_columns
from monthcast.sources.delimited import read_delimited, write_delimited
from monthcast.storage import Folder

_EXPORT_NAME_PATTERN = re.compile(r"export-[0-9]{8}")


def format_for_export(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Format dates and dimensions as strings, with missing values left empty."""
    date_columns = {name: format_date(name) for name in ("day_date", "mapped_from")}
    dimension_columns = {
        name: coalesce(col(name).cast("string"), lit("")) for name in dimensions
    }
    return df.withColumns(date_columns | dimension_columns)


class TextExport:
    """The CSV export directory for a single forecast."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimensions: Sequence[str],
        measures: Sequence[str],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._dimensions = dimensions
        string_columns = ("day_date", "mapped_from", "record_type", *dimensions)
        self._schema = StructType(
            [StructField(name, StringType()) for name in string_columns]
            + [StructField(name, DoubleType()) for name in measures]
        )

    def replace(self, df: DataFrame) -> str:
        """Export a forecast with uppercase headers and return the output directory."""
        previous_exports = self._exports()
        export_number = (
            max((int(name[-8:]) for name in previous_exports), default=0) + 1
        )
        path = f"{self._folder.path}/export-{export_number:08d}"
        write_delimited(
            upper_case_columns(
                format_for_export(df, self._dimensions).select(self._schema.names)
            ),
            path,
        )
        for name in previous_exports:
            self._retire(name)
        return path

    def read(self) -> DataFrame:
        """Read the latest complete export."""
        for name in reversed(self._exports()):
            if self._folder.holds(f"{name}/_SUCCESS"):
                return read_delimited(
                    self._spark, f"{self._folder.path}/{name}", self._schema
                )
        raise FileNotFoundError(f"{self._folder.path} holds no complete export")

    def _retire(self, name: str) -> None:
        """Archive an export. The directory is renamed last so the next export can finish an interrupted attempt."""
        export_dir = Folder(self._spark, f"{self._folder.path}/{name}")
        for file_name in export_dir.names():
            if file_name.endswith(".csv"):
                export_dir.rename(file_name, f"{file_name}.retired")
        self._folder.rename(name, f"_{name}")

    def _exports(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _EXPORT_NAME_PATTERN.fullmatch(name)
        ]
