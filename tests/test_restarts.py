"""Test that restarted jobs produce the same output as an uninterrupted run."""

from datetime import date

import pytest
from monthcast.plans import daily_table, feeds
from monthcast.sources.tables import FEED_SCHEMA
from tests.support import (
    assert_same_rows,
    days,
    run_reference_query,
    make_df,
    rows_of,
    stop_at_commit,
)


@pytest.mark.parametrize("after_it", [False, True])
@pytest.mark.parametrize(
    "job",
    [daily_table.daily_table_refresh, feeds.feed_gated_publish, feeds.reconcile_totals],
)
def test_job_recovers_from_failure_at_second_commit(
    spark, sample, tmp_path, job, after_it
):
    with stop_at_commit(1, after_it):
        job(spark, sample, output_dir=str(tmp_path))
    assert_same_rows(
        rows_of(job(spark, sample, output_dir=str(tmp_path))),
        run_reference_query(job.__name__, sample),
    )


def make_feed_delivery(spark, *feed_ids: int):
    history = days(date(2024, 10, 25), date(2024, 11, 5))
    return make_df(
        spark,
        [
            (feed, str(day), "a", "b", *["1"] * 6)
            for feed in feed_ids
            for day in history
        ],
        FEED_SCHEMA,
    )
