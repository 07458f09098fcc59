"""Test reading calendars, specs, feeds and delimited files. All malformed input here is synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest

from monthcast.operators.findings import calendar_findings
from monthcast.operators.holidays import holiday_modifiers
from monthcast.operators.rollup import bind_date_column, cast_measures
from monthcast.plans.calendars import calendar_file_load, validate_calendar_files
from monthcast.plans.feeds import feed_ingest
from monthcast.sinks.versioned import VersionedTable
from monthcast.sources.calendar_files import (
    parse_calendar_lines,
    read_calendar_file,
    read_calendar_lines,
    write_calendar_file,
)
from monthcast.sources.delimited import read_by_header, write_delimited
from monthcast.sources.feeds import parse_feed_rows
from monthcast.sources.job_files import read_spec_file, run_sql_file
from monthcast.sources.tables import CALENDAR_SCHEMA
from tests.awkward_data import CALENDAR, CALENDAR_FILES, CHANNELS
from tests.support import assert_same_rows, make_df, rows_of, read_table_rows


@pytest.mark.parametrize("name", ["holidays.csv", "holidays.txt"])
def test_calendar_round_trip_preserves_valid_and_invalid_rows(spark, tmp_path, name):
    calendar_df = make_df(spark, CALENDAR, CALENDAR_SCHEMA)
    write_calendar_file(calendar_df, f"{tmp_path}/{name}")
    assert_same_rows(
        rows_of(read_calendar_file(spark, f"{tmp_path}/{name}")), rows_of(calendar_df)
    )


@pytest.mark.parametrize(
    ("name", "text", "error"),
    [
        ("holidays.tsv", "DAY_DATE\tHOLIDAY_PCT_MODIFIER\n", r"\.csv or \.txt"),
        ("holidays.csv", "DAY_DATE,FACTOR\n", "holiday_pct_modifier"),
        ("holidays.csv", "", "day_date"),
    ],
)
def test_unreadable_calendar_is_rejected(spark, tmp_path, name, text, error):
    (tmp_path / name).write_text(text)
    with pytest.raises(Exception, match=error):
        read_calendar_file(spark, f"{tmp_path}/{name}").collect()


def test_calendar_load_assigns_status_per_line(spark, empty, tmp_path):
    (tmp_path / "faulty.csv").write_text(
        "\ufeff" + "\r\n".join(CALENDAR_FILES["faulty.csv"]) + "\n", "utf-8"
    )
    entries = (
        calendar_file_load(spark, empty, calendar_dir=str(tmp_path))
        .orderBy("line_no")
        .collect()
    )
    statuses = (
        ["DUPLICATE"] * 2
        + ["BAD_MODIFIER", "OK", "OK"]
        + ["MALFORMED"] * 6
        + ["BAD_DATE"]
    )
    assert [entry.status for entry in entries] == statuses + ["BAD_MODIFIER"] * 7
    assert [entry.day_comments for entry in entries[:5]] == [
        'say "hello", twice',
        None,
        None,
        None,
        " spaces stay ",
    ]


def test_invalid_calendar_lines_are_quarantined_with_raw_text(spark, awkward, tmp_path):
    calendar_file_load(spark, awkward, output_dir=str(tmp_path))
    table = VersionedTable(spark, str(tmp_path))
    assert {row.status for row in table.read(["calendar"]).collect()} == {"OK"}
    assert ("soon,0.5", "BAD_DATE") in table.read(["quarantine"]).select(
        "line_text", "status"
    ).collect()


def test_undated_feed_rows_are_quarantined_with_raw_text(spark, awkward, tmp_path):
    feed_ingest(spark, awkward, output_dir=str(tmp_path))
    table = VersionedTable(spark, str(tmp_path))
    assert table.read(["daily"]).filter("day_date IS NULL").isEmpty()
    assert "Total" in {
        row.delivered.created_day for row in table.read(["quarantine"]).collect()
    }


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        *CHANNELS,
        '"',
        '""',
        "\\",
        '\\"',
        "\t",
        "\r",
        "\r\n",
        "\x00",
        "a\x00b",
        "\ufeff",
        "\\N",
        "\x1a",
        "\uffff",
    ]
    schema = "a string, x double, b string"
    df = make_df(
        spark,
        [(text, 0.1 + index / 3, text) for index, text in enumerate(texts)],
        schema,
    )
    write_delimited(df, f"{tmp_path}/files")
    assert_same_rows(
        rows_of(read_by_header(spark, f"{tmp_path}/files", schema)), rows_of(df), 0
    )


def test_numeric_column_reads_quoted_empty_as_null_and_rejects_non_numeric_text(
    spark, tmp_path
):
    (tmp_path / "totals.csv").write_text('"NAME","AMOUNT"\n"",""\n,"1.50"\n')
    schema = "name string, amount decimal(12,2)"
    assert read_by_header(spark, f"{tmp_path}/totals.csv", schema).collect() == [
        ("", None),
        (None, Decimal("1.5")),
    ]
    (tmp_path / "worded.csv").write_text("NAME,AMOUNT\na,lots\n")
    with pytest.raises(Exception, match="amount is no decimal.*lots"):
        read_by_header(spark, f"{tmp_path}/worded.csv", schema).collect()


def test_usable_calendars_parse_identically_in_validation_and_daily_job(
    spark, sample, tmp_path
):
    for line in sorted(
        read_table_rows(sample, "calendar_lines"), key=lambda line: line["line_no"]
    ):
        with (tmp_path / line["file_name"]).open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    (tmp_path / "quoted_empty.csv").write_text(
        'X,X,"DAY_DATE","HOLIDAY_PCT_MODIFIER"\n,"y","12/24/2024",""\n'
    )
    lines_df = read_calendar_lines(spark, str(tmp_path))
    usable_files = [
        row.file_name
        for row in validate_calendar_files(lines_df, date(2024, 11, 14))
        .filter("usable")
        .collect()
    ]
    parsed_entries = parse_calendar_lines(lines_df).collect()
    assert "quoted_empty.csv" in usable_files
    for name in usable_files:
        calendar_df = read_calendar_file(spark, f"{tmp_path}/{name}")
        assert (
            calendar_findings(calendar_df, date(2024, 11, 14))
            .filter("severity = 'ERROR'")
            .isEmpty()
        )
        expected = {
            entry.day_date: entry.softener
            for entry in parsed_entries
            if entry.file_name == name
        }
        assert dict(holiday_modifiers(calendar_df).collect()) == expected


def test_feed_column_names_resolve_case_insensitively(spark):
    raw_df = make_df(
        spark, [("n/a", "-1.5", "3/1/2024")], "Cost string, SALES string, Booked string"
    )
    parsed_row = parse_feed_rows(raw_df, "BOOKED", ["sales", "COST"]).first()
    assert (parsed_row.day_date, parsed_row.sales, parsed_row.cost) == (
        date(2024, 3, 1),
        Decimal("-1.5"),
        None,
    )
    assert parsed_row.n_bad_amounts == 1
    with pytest.raises(ValueError, match="margin"):
        parse_feed_rows(raw_df, "booked", ["margin"])


def test_parses_custom_date_format_and_casts_nan_and_non_numeric_measures_to_null(
    spark,
):
    df = make_df(
        spark,
        [("01.03.2024", math.nan, "many", "2.5")],
        "day string, a double, b string, c string",
    )
    parsed_row = cast_measures(
        bind_date_column(df, "DAY", "dd.MM.yyyy"), ["a", "b", "c"]
    ).first()
    assert (parsed_row.day_date, parsed_row.a, parsed_row.b, parsed_row.c) == (
        date(2024, 3, 1),
        None,
        None,
        2.5,
    )


def test_sql_file_reads_catalog_tables_by_name(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers")
    (tmp_path / "extract.sql").write_text(
        "SELECT count(*), :run_day, '{kept}' FROM numbers"
    )
    result_df = run_sql_file(spark, f"{tmp_path}/extract.sql", date(2024, 11, 14))
    assert tuple(result_df.first()) == (3, date(2024, 11, 14), "{kept}")


def test_sql_file_preserves_literal_braces_when_binding_tables(spark, tmp_path):
    (tmp_path / "extract.sql").write_text(
        "SELECT id, '{{x} {}' FROM {my-years} WHERE string(id) RLIKE '^[0-9]{4}'"
    )
    result_df = run_sql_file(
        spark,
        f"{tmp_path}/extract.sql",
        date(2024, 11, 14),
        {"my-years": spark.range(999, 1001)},
    )
    assert result_df.collect() == [(1000, "{{x} {}")]


def test_spec_file_with_multiple_rows_is_rejected(spark, tmp_path):
    (tmp_path / "spec.csv").write_text(
        "DIMENSIONS,MEASURES,DATE_COL_NAME,TABLE\na,b,c,d.e\n\nf,g,h,i.j\n"
    )
    with pytest.raises(ValueError, match="exactly one row"):
        read_spec_file(spark, f"{tmp_path}/spec.csv")


def test_spec_file_with_missing_field_is_rejected(spark, tmp_path):
    (tmp_path / "spec.txt").write_text(
        "DIMENSIONS\tMEASURE\tDATE_COL_NAME\tTABLE\na, b\tc\td\te.f\n"
    )
    with pytest.raises(ValueError, match="measures"):
        read_spec_file(spark, f"{tmp_path}/spec.txt")
