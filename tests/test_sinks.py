"""Test that snapshot replacement is atomic and idempotent, and that readers never see partial writes."""

import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit
from monthcast.sinks import layers
from monthcast.sinks.layers import LayeredTable
from monthcast.sinks.monthly import MonthlyTable
from monthcast.sinks.text_export import TextExport
from monthcast.sinks.versioned import VersionedTable
from monthcast.storage import Folder

NOON = datetime(2024, 11, 14, 12)
EARLIER = NOON - timedelta(hours=6)
YESTERDAY = NOON - timedelta(1)


def make_forecast(spark, n_rows):
    day = date_add(lit(date(2024, 11, 1)), (col("id") % 30).cast("int"))
    return spark.range(n_rows, numPartitions=4).select(
        day.alias("day_date"), col("id").cast("double").alias("value")
    )


def count_rows_per_run(snapshots_df) -> dict[datetime, int]:
    return dict(snapshots_df.groupBy("updated_at").count().collect())


def execute(spark, url, statement):
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(statement)
    connection.close()


@pytest.fixture
def table_name() -> str:
    return f"default.snapshots_{uuid.uuid4().hex}"


def test_commit_is_rejected_after_concurrent_partition_update(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    base_version = table.version()
    staged = table.stage(make_forecast(spark, 2))
    VersionedTable(spark, str(tmp_path)).replace(make_forecast(spark, 3))
    assert (
        not table.publish(staged, based_on=base_version) and table.read().count() == 3
    )


def test_opening_table_reads_only_latest_commit(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    read_text = Folder.read_text
    files_read = []
    staged = table.stage(make_forecast(spark, 2))
    for rank in range(200):
        table.publish(staged, rank=rank)
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name) or read_text(folder, name),
    )
    monkeypatch.delattr(Folder, "names")
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2 and files_read == [
        "200.json"
    ]


def test_layers_compact_at_fan_in_and_appends_are_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "FAN_IN", 2)
    table = LayeredTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    layer_counts = []
    for batch_id in [0, 1, 1, 2, 3, 4]:
        table.append(
            spark.range(10**batch_id, 10**batch_id + 1),
            batch_id,
            (-batch_id, -batch_id),
        )
        layer_counts.append(len(table.layers()))
    assert layer_counts == [1, 1, 1, 2, 1, 2] and table.merged().first().id == 11111
    assert table.read(table.layers(overlapping=(-2, -2))).first().id == 1111


def test_data_columns_do_not_collide_with_partition_column(spark, tmp_path):
    df = make_forecast(spark, 1).withColumns({"part": lit("bolt"), "month": lit(3)})
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(df)
    assert table.read().collect() == df.collect()
    assert list(table.partitions()) == ["2024-11-01"]


def test_staged_rows_are_not_visible_until_published(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    staged = table.stage(make_forecast(spark, 2))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(staged)
    assert table.read().count() == 2


def test_export_replaces_last_completed_export(spark, tmp_path):
    export = TextExport(spark, str(tmp_path), ["shop"], ["value"])
    labels = {
        "mapped_from": lit(None).cast("date"),
        "record_type": lit("Actual"),
        "shop": lit(None),
    }
    for n_rows in (9, 4):
        export_dir = export.replace(make_forecast(spark, n_rows).withColumns(labels))
    (tmp_path / "export-00000003").mkdir()
    assert [tuple(row)[1:4] for row in export.read().collect()] == [
        ("", "Actual", "")
    ] * 4
    assert (
        sum(len(path.read_text().splitlines()) - 1 for path in tmp_path.rglob("*.csv"))
        == 4
    )
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 4
    )
    headers = {
        path.read_text().splitlines()[0] for path in Path(export_dir).glob("*.csv")
    }
    assert headers == {"DAY_DATE,MAPPED_FROM,RECORD_TYPE,SHOP,VALUE"}
