"""Tests that streaming job output is independent of row order, micro-batch boundaries and restarts."""

import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from monthcast.operators.holidays import holidays_of
from monthcast.sinks import layers
from monthcast.sources.tables import FACT_SCHEMA, Tables
from monthcast.streaming import intake, runner
from monthcast.streaming.daily_rollup import DailyRollup, stream_daily_rollup
from monthcast.streaming.intake import FactIngestion, stream_fact_intake
from monthcast.streaming.live_forecast import LiveForecast, stream_forecast_refresh
from monthcast.streaming.readiness import DayReadiness, stream_day_readiness
from monthcast.streaming.runner import start_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    days,
    run_reference_query,
    fact,
    make_df,
    morning_after,
    rows_of,
    stop_at_commit,
)
from tests.test_plans import get_formatted_plan


def apply(spark, job, batch_id, facts):
    job.apply(job.prepare(make_df(spark, facts, FACT_SCHEMA)), batch_id)
    return job.read().collect()


@pytest.mark.parametrize(
    ("job", "n_commits"),
    [
        (stream_daily_rollup, 1),
        (stream_fact_intake, 1),
        (stream_day_readiness, 2),
        (stream_forecast_refresh, 2),
    ],
)
def test_replaying_uncheckpointed_batch_is_idempotent(
    spark, awkward, tmp_path, job, n_commits
):
    with stop_at_commit(n_commits, after_it=True):
        job(spark, awkward, output_dir=str(tmp_path))
    assert_same_rows(
        rows_of(job(spark, awkward, output_dir=str(tmp_path))),
        run_reference_query(job.__name__, awkward),
    )
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()


@pytest.mark.parametrize(
    "job",
    [
        stream_daily_rollup,
        stream_fact_intake,
        stream_day_readiness,
        stream_forecast_refresh,
    ],
)
def test_incremental_runs_match_single_full_run(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runner, "MIN_REPLAY_BATCHES", 1)
    monkeypatch.setattr(layers, "FAN_IN", 2)
    facts = pq.read_table(f"{awkward}/revenue_facts.parquet")
    table_dir = tmp_path / "my data" / "revenue_facts.parquet"
    table_dir.mkdir(parents=True)
    shutil.copy(f"{awkward}/holiday_calendar.parquet", table_dir.parent)
    for part in range(3):
        pq.write_table(facts[part::3], table_dir / f"part-{part}.parquet")
        job(spark, str(table_dir.parent), output_dir=f"{tmp_path}/job")
    rerun_df = job(spark, str(table_dir.parent), output_dir=f"{tmp_path}/job")
    assert_same_rows(rows_of(rerun_df), run_reference_query(job.__name__, awkward))
    assert not list((tmp_path / "job" / "landing").rglob("*.parquet"))


@pytest.mark.parametrize(("max_file_rows", "n_batches"), [(1_000, 3), (10, 4)])
def test_replay_limits_batch_size_without_extra_batches(
    spark, tmp_path, monkeypatch, max_file_rows, n_batches
):
    monkeypatch.setattr(runner, "MAX_FILE_ROWS", max_file_rows)
    cores = spark.sparkContext.defaultParallelism
    table_dir = tmp_path / "revenue_facts.parquet"
    batch_sizes = []
    table_dir.mkdir()
    for n_rows in (1, 30 * cores - 1):
        pq.write_table(
            make_arrow_table([fact(date(2024, 11, 1))] * n_rows, FACT_SCHEMA),
            table_dir / f"{n_rows}.parquet",
        )
    job = SimpleNamespace(
        path=f"{tmp_path}/job",
        prepare=lambda df: df,
        apply=lambda df, _: batch_sizes.append(df.count()),
    )
    runner.replay_facts(Tables(spark, str(tmp_path)), job)
    assert (
        len(batch_sizes) == n_batches
        and sum(batch_sizes) == 30 * cores
        and max(batch_sizes) <= cores * max_file_rows
    )


def test_late_fact_rewrites_only_affected_days(spark, tmp_path):
    late_day = date(2024, 10, 3)
    for job in (
        DailyRollup(spark, str(tmp_path)),
        DayReadiness(spark, str(tmp_path), holidays_of(spark, {})),
    ):
        apply(spark, job, 0, map(fact, days(date(2024, 9, 20), date(2024, 10, 31))))
        existing_files = set(tmp_path.rglob("*.parquet"))
        apply(spark, job, 1, [fact(late_day)])
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        written_days = {
            day
            for file in new_files
            for day in pq.read_table(file)["day_date"].to_pylist()
        }
        assert {late_day} <= written_days <= {late_day, late_day + timedelta(7)}


def test_restarted_stream_processes_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = DailyRollup(spark, f"{tmp_path}/job")
    landing_dir.mkdir()
    for file_index, days_late in enumerate([0, 400]):
        rows = [
            fact(
                date(2023, 10, 1),
                10,
                loaded_at=morning_after(date(2023, 10, 1), days_late=days_late),
            )
        ]
        pq.write_table(
            make_arrow_table(rows, FACT_SCHEMA), landing_dir / f"{file_index}.parquet"
        )
        start_stream(spark, str(landing_dir), job, files_per_batch=1).awaitTermination()
    assert [(row.click_revenue, row.n_facts) for row in job.read().collect()] == [
        (20, 2)
    ]


def test_live_forecast_advances_month_with_latest_load_time(spark, tmp_path):
    job = LiveForecast(spark, str(tmp_path), holidays_of(spark, {}))

    def apply_and_get_state(batch_id, facts):
        return {
            (row.day_date.month, row.gate_status, row.refreshed_at)
            for row in apply(spark, job, batch_id, facts)
        }

    october_facts = [fact(day) for day in days(date(2024, 10, 1), date(2024, 10, 30))]
    future_dated_fact = fact(date(2024, 11, 1), 30, loaded_at=datetime(2024, 10, 5))
    out_of_scope_fact = fact(None, vertical="Loans", loaded_at=datetime(2024, 11, 2, 9))
    assert apply_and_get_state(0, [*october_facts, future_dated_fact]) == {
        (10, "PASS", datetime(2024, 10, 31, 3))
    }
    assert apply_and_get_state(1, [out_of_scope_fact]) == {
        (11, "FAIL", datetime(2024, 11, 2, 9))
    }
    assert apply_and_get_state(2, [fact(date(2024, 11, 1), 20)]) == {
        (11, "WARN", datetime(2024, 11, 2, 9))
    }
    assert (
        apply_and_get_state(
            3, [out_of_scope_fact | {"loaded_at": datetime(2025, 1, 1)}]
        )
        == set()
    )


def test_late_facts_update_next_week_expectation_and_refund_preserves_readiness(
    spark, tmp_path
):
    job = DayReadiness(spark, str(tmp_path), holidays_of(spark, {}))
    day = date(2024, 11, 3)
    load_times = [
        morning_after(day) + timedelta(seconds=seconds)
        for seconds in (0, 10, 10, 70, 80, 7200)
    ]
    day_facts = [
        fact(day, amount, loaded_at=ts)
        for amount, ts in zip([30, 50, -50, 30, 1, -60], load_times)
    ]

    def apply_and_get_readiness(batch_id, facts):
        return [
            (row.expected, row.ready_at)
            for row in apply(spark, job, batch_id, facts)
            if row.day_date == day
        ]

    assert apply_and_get_readiness(0, day_facts) == [(None, None)]
    assert apply_and_get_readiness(1, [fact(day - timedelta(7), 100)]) == [
        (100, load_times[4])
    ]
    assert apply_and_get_readiness(2, [fact(day - timedelta(7), 100)]) == [(200, None)]


def test_out_of_order_earlier_delivery_moves_fact_out_of_quarantine(spark, tmp_path):
    job = FactIngestion(spark, str(tmp_path))
    original = fact(date(2024, 9, 1))
    duplicate = original | {"loaded_at": datetime(2024, 11, 1)}
    assert [row.arrival for row in apply(spark, job, 0, [duplicate, duplicate])] == [
        "TOO_LATE"
    ]
    assert job.read("accepted").isEmpty()
    apply(spark, job, 1, [original])
    apply(spark, job, 2, [])
    apply(spark, job, 3, [duplicate, original])
    assert job.read("quarantine").isEmpty()
    [accepted] = rows_of(job.read("accepted"))
    assert accepted.items() >= (original | {"arrival": "ON_TIME"}).items()


@pytest.mark.parametrize("fan_in", [2, 16])
def test_superseded_row_lookup_scans_only_replacement_rows(
    spark, tmp_path, monkeypatch, fan_in
):
    monkeypatch.setattr(layers, "FAN_IN", fan_in)
    job = FactIngestion(spark, str(tmp_path))
    originals = [fact(date(2024, 9, 1)) for _ in range(50)]
    apply(
        spark,
        job,
        0,
        [originals[0] | {"loaded_at": datetime(2024, 11, 1)}, *originals[1:]],
    )
    lookup_dfs = []
    monkeypatch.setattr(
        intake, "counted_lookup", lambda df: lookup_dfs.append(df) or df
    )
    assert [row.arrival for row in apply(spark, job, 1, originals)] == ["ON_TIME"] * 50
    [lookup_df] = lookup_dfs
    assert spark.read.parquet(*lookup_df.inputFiles()).count() == 1


def test_facts_with_null_id_date_or_load_time_survive_deduplication_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "FAN_IN", 2)
    job = FactIngestion(spark, str(tmp_path))
    day = date(2024, 9, 1)
    null_date_facts = [
        fact(None, fact_id=1, loaded_at=morning_after(day, hour)) for hour in (3, 2, 1)
    ]
    null_load_time_fact = fact(day, fact_id=2, loaded_at=None)
    null_id_fact = fact(day, fact_id=None)
    assert apply(spark, job, 0, []) == []
    apply(spark, job, 1, [null_date_facts[0], null_load_time_fact, null_id_fact] * 2)
    apply(spark, job, 2, [null_date_facts[1], null_load_time_fact])
    rows = apply(spark, job, 3, null_date_facts)
    assert job.read("quarantine").count() == 3 and job.read("accepted").count() == 1
    assert Counter((row.fact_id, row.loaded_at, row.arrival) for row in rows) == {
        (1, morning_after(day, 1), "UNDATED"): 1,
        # Facts with a null load time are not deduplicated across batches.
        (2, None, "UNDATED"): 2,
        (None, morning_after(day), "ON_TIME"): 1,
    }


def test_layer_with_mixed_inserts_and_updates_supersedes_old_rows(spark, tmp_path):
    job = FactIngestion(spark, str(tmp_path))
    original = fact(date(2024, 9, 1))
    job.table = layers.LayeredTable(
        spark, job.table.path, lambda df: df, lit("accepted")
    )
    apply(spark, job, 0, [original | {"loaded_at": datetime(2024, 9, 5)}])
    apply(spark, job, 1, [original, fact(date(2024, 9, 2))])
    rows_after_restart = apply(
        spark, FactIngestion(spark, str(tmp_path)), 2, [fact(date(2024, 9, 3))]
    )
    assert [row.arrival for row in rows_after_restart] == ["ON_TIME"] * 3


def test_arrival_status_is_computed_after_deduplication(
    spark, sample, tmp_path, monkeypatch
):
    job = FactIngestion(spark, str(tmp_path))
    appended_dfs = []
    monkeypatch.setattr(job.table, "append", lambda df, *_: appended_dfs.append(df))
    job.apply(job.prepare(Tables(spark, sample).facts), 0)
    plan = get_formatted_plan(*appended_dfs)
    assert plan.index("UNDATED") > plan.rindex("row_number()")
    assert appended_dfs[0].columns[-2:] == ["arrival", "replaces"]
