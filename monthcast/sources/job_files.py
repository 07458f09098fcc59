"""Load the two files that define a job: its SQL extract query and its spec."""

import csv
import io
import logging
import posixpath
import re
from collections.abc import Mapping
from datetime import date
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators.extract import covered_facts
from monthcast.periods import DayRange
from monthcast.spec import JobSpec
from monthcast.storage import Folder

logger = logging.getLogger(__name__)

# The header of a spec file. The last field is optional.
SPEC_FIELDS = ("DIMENSIONS", "MEASURES", "DATE_COL_NAME", "TABLE", "DATE_FORMAT")


def _read_text(spark: SparkSession, path: str | Traversable) -> str:
    """Read text from a Hadoop-compatible file system or a package resource."""
    if not isinstance(path, str):
        return path.read_text(encoding="utf-8-sig")
    folder, name = posixpath.split(path)
    return Folder(spark, folder or ".").read_text(name).removeprefix("\ufeff")


def run_sql_file(
    spark: SparkSession,
    path: str | Traversable,
    run_day: date,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL file, binding the run date to ``:run_day`` and the extract's start date to ``:first_day``.

    The query references catalog tables by name and entries of ``tables`` as ``{name}``; other braces are literal.
    No temporary views remain in the session, so concurrent runs cannot see each other's input. If ``tables``
    includes ``revenue_facts``, ``{covered_facts}`` exposes that table with the standard labels and measures.
    """
    query, tables = _read_text(spark, path), dict(tables or {})
    if "{covered_facts}" in query and "revenue_facts" in tables:
        tables.setdefault("covered_facts", covered_facts(tables["revenue_facts"]))
    aliases = {f"{{{name}}}": f"table_{index}" for index, name in enumerate(tables)}
    if aliases:
        # When passed tables, Spark applies Python string formatting, so literal braces must be escaped by doubling.
        pattern = re.compile("|".join([*map(re.escape, aliases), "[{}]"]))
        query = pattern.sub(
            lambda match: (
                f"{{{aliases[match[0]]}}}" if match[0] in aliases else match[0] * 2
            ),
            query,
        )
    date_params = {"run_day": run_day, "first_day": DayRange.before(run_day).first}
    return spark.sql(
        query, args=date_params, **dict(zip(aliases.values(), tables.values()))
    )


def read_spec_file(spark: SparkSession, path: str) -> JobSpec:
    """Read a job spec from a CSV or TSV file with a header (in any case and order) and exactly one data row."""
    text = _read_text(spark, path).lstrip("\r\n")
    reader = csv.reader(
        io.StringIO(text, newline=""),
        delimiter="\t" if "\t" in text.partition("\n")[0] else ",",
    )
    rows = [fields for fields in reader if "".join(fields).strip()]
    if len(rows) != 2:
        raise ValueError(f"{path} must hold a header and exactly one row")
    header, row = rows
    field_values = dict(zip((name.strip().upper() for name in header), row))
    if unknown := [name for name in field_values if name not in SPEC_FIELDS]:
        logger.warning("%s has fields that no spec uses: %s", path, ", ".join(unknown))
    spec = JobSpec.from_text(*(field_values.get(name) for name in SPEC_FIELDS))
    if "." not in spec.target_table:
        logger.warning(
            "%s names the table %s without its database", path, spec.target_table
        )
    return spec
