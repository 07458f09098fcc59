"""Read and write delimited files using a single CSV dialect that round-trips any string."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads even a quoted empty field as null unless nullValue is overridden. Use a value that no file contains.
_NULL_SENTINEL = uuid.uuid4().hex


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write files with headers to a new folder. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.csv(path, sep=sep, lineSep="\n", **_CSV_OPTIONS)


def _cast_field(field: StructField) -> Column:
    """Cast a string column to its declared type. Empty non-string fields become null, whether quoted or not."""
    raw_col = col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_col
    cast_error = raise_error(
        concat(lit(f"{field.name} is no {field.dataType.simpleString()}: "), raw_col)
    )
    return when(
        raw_col != "", coalesce(raw_col.try_cast(field.dataType), cast_error)
    ).alias(field.name)


def _read_as_strings(
    spark: SparkSession, path: str, header: list[str], sep: str
) -> DataFrame:
    """Read every column as a string.

    Quoted fields may contain line breaks, so the files are not splittable. Deliver large tables as multiple files.
    """
    string_schema = StructType([StructField(name, StringType()) for name in header])
    strict_options = {
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.csv(
        path, string_schema, sep=sep, **strict_options, **_CSV_OPTIONS
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read files whose header matches ``schema``, failing on any malformed record."""
    return _read_as_strings(spark, path, schema.names, sep).select(
        [_cast_field(field) for field in schema]
    )


def read_by_header(
    spark: SparkSession, path: str, schema: str, sep: str = ","
) -> DataFrame:
    """Read the columns of ``schema`` by header name, ignoring column order, header case and extra columns."""
    expected_schema = StructType.fromDDL(schema)
    header = [
        name.lower() for name in spark.read.csv(path, sep=sep, **_CSV_OPTIONS).columns
    ]
    if missing := [name for name in expected_schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return _read_as_strings(spark, path, header, sep).select(
        [_cast_field(field) for field in expected_schema]
    )
