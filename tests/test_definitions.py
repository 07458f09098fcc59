"""Test that every job expressible in SQL matches its reference query on typical, edge-case and empty tables."""

import pytest
from monthcast.operators import frames
from monthcast.plans import calendars, feeds, replay
from monthcast.reports import (
    arrivals,
    fact_quality,
    snapshots,
)
from monthcast.streaming import daily_rollup, intake, readiness
from tests.support import assert_same_rows, run_reference_query, rows_of


@pytest.mark.parametrize(
    "job",
    [
        calendars.calendar_scenarios,
        fact_quality.repeated_delivery_audit,
        feeds.feed_forecasts,
        feeds.feed_gated_publish,
        feeds.reconcile_totals,
        intake.stream_fact_intake,
        replay.snapshot_backfill,
        snapshots.snapshot_accuracy,
        snapshots.snapshot_revisions,
    ],
)
def test_matches_reference_when_lookups_exceed_broadcast_limit(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        rows_of(job(spark, awkward)), run_reference_query(job.__name__, awkward)
    )
