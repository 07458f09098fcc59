"""Test that source mixing meets its target, fills each token budget and ignores input order and partitioning."""

import re
from collections import Counter

import numpy as np
import pytest

from monthcast.llm import frames
from monthcast.llm.mixing import MixTarget, mix_sources, temperature_weights
from tests.llm.corpus import (
    collect_sorted_by_id,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows_of

SCHEMA = "doc_id bigint, source string, text string"
TOKEN_COUNTS = np.array([9000, 700, 250, 50])
MAX_DOC_WORDS = 20
SKEWED_ROWS = [
    (doc_id, source, "word " * (doc_id % MAX_DOC_WORDS + 1))
    for doc_id, source in enumerate(["hot"] * 2000 + ["warm"] * 300 + [None] * 200)
]


def compute_weights(spark, target: MixTarget) -> tuple[float, np.ndarray]:
    sources = make_df(
        spark, enumerate(TOKEN_COUNTS.tolist()), "source int, source_tokens long"
    )
    rows = collect_sorted_by_id(temperature_weights(sources, target), "source")
    exponent = rows[0]["exponent"]
    weights = np.array([row["weight"] for row in rows])
    assert weights == pytest.approx(
        TOKEN_COUNTS**exponent / (TOKEN_COUNTS**exponent).sum()
    )
    return exponent, weights


def test_exponent_meets_target_entropy(spark):
    _, weights = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=100))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(4), abs=1e-5)


def test_max_epochs_takes_precedence_over_entropy(spark):
    _, weights = compute_weights(spark, MixTarget(entropy=1, max_epochs=3, budget=0.5))
    assert max(weights * 0.5 * TOKEN_COUNTS.sum() / TOKEN_COUNTS) == pytest.approx(
        3, abs=1e-4
    )


def test_each_source_fills_budget_with_full_epochs_and_one_partial_epoch(
    spark, monkeypatch
):
    df = make_df(spark, SKEWED_ROWS, SCHEMA)
    mix = rows_of(mix_sources(df, n_blocks=16))
    corpus_tokens = sum(len(text.split()) for *_, text in SKEWED_ROWS)
    for source in ("hot", "warm", None):
        sampled = [row for row in mix if row["source"] == source]
        overshoot = sum(len(row["text"].split()) for row in sampled) - round(
            sampled[0]["weight"] * corpus_tokens
        )
        occurrences = Counter(row["doc_id"] for row in sampled)
        counts = {
            occurrences[doc_id]
            for doc_id, doc_source, _ in SKEWED_ROWS
            if doc_source == source
        }
        assert (
            0 <= overshoot < MAX_DOC_WORDS
            and max(counts) - min(counts) == 1
            and (min(counts) == 0) == (source == "hot")
        )
        assert all(
            0 <= row["position"] < 1 and row["epoch"] < occurrences[row["doc_id"]]
            for row in sampled
        )

    sample_order = sorted(
        (row["position"], row["doc_id"], row["epoch"])
        for row in mix
        if row["source"] is None
    )
    first_epoch, second_epoch = (
        [doc_id for _, doc_id, doc_epoch in sample_order if doc_epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        rows_of(
            mix_sources(
                make_df(spark, SKEWED_ROWS[::-1], SCHEMA).repartition(5), n_blocks=16
            )
        ),
        mix,
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 200_000),
        (2, "a", None),
        (3, "a", ""),
        (4, "b", None),
    ]
    mix = collect_sorted_by_id(
        mix_sources(
            with_clashing_columns(make_df(spark, rows, SCHEMA), "Epoch", "last_draw")
        )
    )
    assert [(row["doc_id"], row["epoch"]) for row in mix] == [
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (None, 0),
    ]
    assert preserves_clashing_columns(mix) and "Epoch" not in mix[0]


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(max_epochs=2, budget=3)
