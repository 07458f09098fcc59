"""Test the shuffle against a reference Fisher-Yates implementation and validate the resulting shards."""

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from monthcast.llm.sharding import fisher_yates, shuffle_into_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    get_physical_plan,
    with_clashing_columns,
    write_corpus,
)
from tests.support import make_df, rows_of


def reference_shuffle(swap_indices: list[int]) -> list[int]:
    values = list(range(len(swap_indices)))
    for i in reversed(range(len(swap_indices))):
        values[i], values[swap_indices[i]] = values[swap_indices[i]], values[i]
    return values


def assert_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def make_documents(spark, n_rows: int, n_partitions: int = 3):
    return spark.range(n_rows, numPartitions=n_partitions).selectExpr(
        "id AS doc_id", "'same text' AS text"
    )


def test_fisher_yates_matches_in_place_reference(spark):
    rng = Random(0)
    cases = [[rng.randint(0, i) for i in range(n)] for n in [*range(1, 40), 3000]]
    longest_chains = [[max(i - 1, 0) for i in range(n)] for n in (2, 64, 65, 1000)]
    cases += [
        *longest_chains,
        *([0, 0, 0, *chain[3:]] for chain in longest_chains),
        [0] * 100,
        list(range(100)),
    ]
    shuffled_df = make_df(spark, zip(cases), "picks array<int>").select(
        "picks", fisher_yates(col("picks"))
    )
    assert all(
        permutation == reference_shuffle(swap_indices)
        for swap_indices, permutation in shuffled_df.collect()
    )


def test_order_is_random_seeded_and_independent_of_partitioning(spark):
    def run_shuffle(n_partitions: int, seed: int) -> list[dict]:
        return collect_sorted_by_id(
            shuffle_into_shards(
                make_documents(spark, 5003, n_partitions), 7, seed, bucket_bytes=100_000
            )
        )

    results = [run_shuffle(1, seed) for seed in range(4)]
    correlations = []
    for rows in results:
        assert_balanced_and_contiguous(rows, 7)
        order = [
            row["doc_id"]
            for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
        ]
        correlations.append(
            [
                np.corrcoef(order, range(5003))[0, 1],
                np.corrcoef(order[1:], order[:-1])[0, 1],
            ]
        )
    standard_error = (4 * 5003) ** -0.5
    assert np.abs(np.mean(correlations, axis=0)).max() < 3 * standard_error
    assert run_shuffle(6, seed=0) == results[0] != results[1]


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    df = make_documents(spark, 15_000).withColumn(
        "doc_id", when(col("doc_id") < 5_000, col("doc_id"))
    )
    sharded = rows_of(
        shuffle_into_shards(df, 10).withColumn("task", spark_partition_id())
    )
    assert_balanced_and_contiguous(sharded, 10)
    assert Counter(row["doc_id"] for row in sharded) == Counter(
        [*range(5_000), *[None] * 10_000]
    )
    assert max(Counter(row["task"] for row in sharded).values()) < 1_700


@pytest.mark.parametrize("n_copies", [0, 1, 2])
def test_fewer_rows_than_shards_with_clashing_columns(spark, n_copies):
    df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS), "Shard", "position", "permutation"
    )
    rows = rows_of(shuffle_into_shards([df.limit(0), df, df.union(df)][n_copies], 24))
    assert_balanced_and_contiguous(rows, 24)
    assert Counter(row["text"] for row in rows) == Counter(
        EDGE_CASE_TEXTS * n_copies
    ) and preserves_clashing_columns(rows)


def test_plan_shuffles_texts_once_without_python_udfs(spark, sample):
    plan = get_physical_plan(
        shuffle_into_shards(spark.read.parquet(f"{sample}/documents.parquet"), 24)
    )
    assert not re.search("Python|Arrow|Pandas|Broadcast", plan)
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
