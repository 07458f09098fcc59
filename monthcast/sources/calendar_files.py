"""Read, write and validate holiday calendar files.

``parse_calendar_lines`` validates submitted files, assigning each line a status so errors can be reported to the
author. ``read_calendar_file`` loads the active calendar and defers row validation to the run's checks. Both split
lines with ``_parse_fields``, so a file that passes validation is parsed the same way when loaded.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    count,
    format_string,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    try_to_date,
    upper,
    when,
)
from pyspark.sql.types import StructType

from monthcast.functions.amounts import MISSING_AMOUNTS
from monthcast.functions.dates import US_FORMAT, parse_us_date
from monthcast.operators.frames import upper_case_columns
from monthcast.operators.holidays import is_valid_modifier
from monthcast.sources.delimited import write_delimited
from monthcast.sources.tables import CALENDAR_SCHEMA

# Supported file extensions and their separators.
SEPARATORS = {".csv": ",", ".txt": "\t"}

ENTRY_SCHEMA = (
    "file_name string, line_no bigint, status string, "
    "day_date date, day_comments string, softener double, magnifier double, line_text string"
)

_MODIFIER_PATTERN = r"\A([0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Matches a non-empty record, which may span multiple lines if a quoted field contains line breaks.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^\r\n])++'

# Sentinel for a non-numeric modifier. It always fails validation and is never applied to a forecast.
_UNPARSEABLE_SENTINEL = float("-inf")


def _infer_separator(path: str) -> str:
    extension = posixpath.splitext(path.rstrip("/"))[1]
    if extension not in SEPARATORS:
        raise ValueError(f"a calendar must be a {' or '.join(SEPARATORS)} file: {path}")
    return SEPARATORS[extension]


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        "_metadata.file_name", regexp_replace("value", "\\A\ufeff", "").alias("text")
    )


def _parse_fields(line: Column, sep: Column) -> Column:
    """Split a line into fields and unquote them, or return null if its quoting is malformed.

    Empty unquoted fields become null. Spark's CSV parser is not used because it silently repairs malformed quoting,
    which must be reported here.
    """
    field_pattern = format_string(r'\G("(?:[^"]++|"")*+"|[^"\Q%1$s\E]*+)\Q%1$s\E', sep)
    fields = regexp_extract_all(concat(line, sep), field_pattern)

    def unquote(text: Column) -> Column:
        unescaped = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), unescaped).when(text != "", text)

    return when(
        call_function("array_join", fields, sep) == line, transform(fields, unquote)
    )


def _get_field(name: str) -> Column:
    """Look up a value in ``fields`` by its column name in ``header``."""
    return get("fields", array_position("header", name).cast("int") - 1)


def _is_malformed() -> Column:
    return ~array_size("fields").eqNullSafe(array_size("header"))


def read_calendar_file(
    spark: SparkSession,
    path: str,
    sep: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Read a calendar, matching headers case-insensitively. ``sep`` is inferred from the file extension by default.

    If ``date_format`` is given, dates are normalized from it to ``M/d/yyyy``. Malformed lines get a null date and
    non-numeric modifiers get an invalid sentinel value, so the run reports them instead of crashing.
    """
    default_sep = _infer_separator(path)
    separator = lit(sep or default_sep)
    records = regexp_extract_all("text", lit(_RECORD_PATTERN), 0)
    column_names = transform(
        _parse_fields(get(records, 0), separator), lambda name: upper(name)
    )
    files_df = _read_whole_files(spark, path).withColumn("header", column_names)
    for (header,) in files_df.select("header").collect() or [(None,)]:
        if missing := [
            name.lower()
            for name in ("DAY_DATE", "HOLIDAY_PCT_MODIFIER")
            if name not in (header or [])
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    day = _get_field("DAY_DATE")
    modifier = _get_field("HOLIDAY_PCT_MODIFIER")
    if date_format:
        day = F.date_format(try_to_date(day, date_format), US_FORMAT)
    parsed_modifier = when(
        modifier != "",
        coalesce(modifier.try_cast("double"), lit(_UNPARSEABLE_SENTINEL)),
    )
    columns = {
        "day_date": day,
        "day_comments": _get_field("DAY_COMMENTS"),
        "holiday_pct_modifier": parsed_modifier,
    }
    return (
        files_df.select("header", posexplode(records).alias("place", "record"))
        .filter(col("place") > 0)
        .withColumn("fields", _parse_fields(col("record"), separator))
        .withColumns(
            {name: when(~_is_malformed(), value) for name, value in columns.items()}
        )
        .to(StructType.fromDDL(CALENDAR_SCHEMA))
    )


def write_calendar_file(calendar_df: DataFrame, path: str) -> None:
    """Write a calendar to a new path in the format expected by ``read_calendar_file``."""
    write_delimited(upper_case_columns(calendar_df), path, _infer_separator(path))


def read_calendar_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or every file in a directory, as one row per line with 1-based line numbers."""
    df = _read_whole_files(spark, path).select(
        "file_name", posexplode(split("text", "\r\n|\r|\n"))
    )
    return df.select("file_name", col("pos").cast("bigint") + 1, "col").toDF(
        "file_name", "line_no", "line_text"
    )


def file_separator(file_name: Column) -> Column:
    """Return the separator for a file's extension, or null if the extension is unsupported."""
    return coalesce(
        *(
            when(file_name.endswith(extension), sep)
            for extension, sep in SEPARATORS.items()
        )
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Filter to lines from supported file types and add the parsed ``fields`` column."""
    sep = file_separator(col("file_name"))
    return lines_df.filter(sep.isNotNull()).withColumn(
        "fields", _parse_fields(col("line_text"), sep)
    )


def get_valid_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` for files with exactly one date column and one modifier column."""

    def appears_once(name: str) -> Column:
        return size("header") - size(array_remove("header", name)) == 1

    headers_df = _split_fields(lines_df.filter(col("line_no") == 1)).select(
        "file_name", col("fields").alias("header")
    )
    return headers_df.filter(
        appears_once("DAY_DATE") & appears_once("HOLIDAY_PCT_MODIFIER")
    )


def parse_calendar_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate every accepted file, returning one row per entry with its ``status`` and ``line_text``.

    The status is ``MALFORMED``, ``BAD_DATE``, ``BAD_MODIFIER``, ``DUPLICATE`` or ``OK``. The date, comment and both
    adjustment factors are populated only for the last two. A blank modifier defaults to 1.0 (no adjustment).
    """
    day = parse_us_date(_get_field("DAY_DATE"))
    modifier = _get_field("HOLIDAY_PCT_MODIFIER")
    parsed_modifier = modifier.try_cast("double")
    holiday_factor = when(
        modifier.isNull() | modifier.isin(*MISSING_AMOUNTS), 1.0
    ).when(
        modifier.rlike(_MODIFIER_PATTERN) & is_valid_modifier(parsed_modifier),
        parsed_modifier,
    )
    error_code = (
        when(_is_malformed(), "MALFORMED")
        .when(day.isNull(), "BAD_DATE")
        .when(holiday_factor.isNull(), "BAD_MODIFIER")
    )
    columns = {
        "day_date": day,
        "day_comments": nullif(_get_field("DAY_COMMENTS"), lit("")),
        "softener": holiday_factor,
        "magnifier": 1 / holiday_factor,
    }
    is_duplicate = (
        count("day_date").over(Window.partitionBy("file_name", "day_date")) > 1
    )
    status = coalesce("fault", when(is_duplicate, "DUPLICATE").otherwise("OK"))
    return (
        _split_fields(lines_df.filter((col("line_no") > 1) & (col("line_text") != "")))
        .join(get_valid_headers(lines_df), "file_name")
        .withColumn("fault", error_code)
        .withColumns(
            {
                name: when(col("fault").isNull(), value)
                for name, value in columns.items()
            }
        )
        .withColumn("status", status)
        .to(StructType.fromDDL(ENTRY_SCHEMA))
    )
