"""Test the linear-chain CRF against brute-force enumeration, and the classifier on held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from monthcast.llm import crf
from monthcast.llm.quality_classifier import (
    QualityModel,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    BLANK_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import make_df, rows_of

BOUNDS = np.array([0, 4, 4, 5, 8])
EMISSIONS = np.random.default_rng(0).normal(0, 2, 8)
TRANSITIONS = np.array([[1.0, -0.5], [0.3, 2.0]])


def enumerate_labellings(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every possible label sequence and its probability."""
    states = np.array(list(product([0, 1], repeat=len(emissions))))
    edge_starts = np.array(
        [i for start, end in pairwise(BOUNDS) for i in range(start, end - 1)]
    )
    potentials = np.exp(
        states @ emissions
        + transitions[states[:, edge_starts], states[:, edge_starts + 1]].sum(axis=1)
    )
    return states, potentials / potentials.sum()


def test_marginals_match_brute_force():
    states, probabilities = enumerate_labellings(EMISSIONS, TRANSITIONS)
    assert crf.marginals(EMISSIONS, BOUNDS, TRANSITIONS) == pytest.approx(
        probabilities @ states
    )


def test_loss_and_gradients_match_brute_force():
    def reference_loss(weights: np.ndarray) -> float:
        return -np.log(
            enumerate_labellings(weights[:8], weights[8:].reshape(2, 2))[1][0b10011010]
        )

    weights = np.append(EMISSIONS, TRANSITIONS)
    states = np.array([1, 0, 0, 1, 1, 0, 1, 0])
    loss, emission_grad, transition_grad = crf.negative_log_likelihood(
        EMISSIONS, BOUNDS, TRANSITIONS, states
    )
    numerical_grad = [
        (reference_loss(weights + step) - reference_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    assert loss == pytest.approx(reference_loss(weights))
    assert np.append(emission_grad, transition_grad) == pytest.approx(
        numerical_grad, abs=1e-6
    )


@pytest.fixture(scope="module")
def model() -> QualityModel:
    return QualityModel.fit(
        pa.array([(junk, prose)[n % 5 > 0](n) for n in range(200)]),
        np.sign(np.arange(200) % 5),
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_lines = prose(1000, 200).split("\n")
    bad_lines = junk(1002, 400).split("\n")
    lines = [*good_lines, *bad_lines, *good_lines[:2]]
    [row] = rows_of(score_quality(documents(spark, ["\n\n".join(lines)]), model))
    assert (
        np.mean(np.round(row["line_scores"]) == [line in good_lines for line in lines])
        > 0.85
    )
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=[len(line) for line in lines])
    )
    assert 0.15 < row["score"] < 0.45


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"{prose(1, 60_000)}\n{junk(3, 120_000)}"]
    scores = [
        row["score"]
        for row in collect_sorted_by_id(score_quality(documents(spark, texts), model))
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[: len(BLANK_TEXTS)] == [0] * len(BLANK_TEXTS) and 0.2 < scores[-1] < 0.35
    )


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark, model):
    df = with_clashing_columns(documents(spark, [prose(1000), junk(1000)]), "score")
    assert (
        rows_of(filter_by_quality(df.union(df), model))
        == collect_sorted_by_id(df)[:1] * 2
    )
    scored = collect_sorted_by_id(score_quality(df, model))
    assert scored[0]["score"] > 0.9 > 0.1 > scored[1][
        "score"
    ] and preserves_clashing_columns(scored)
    assert score_quality(df.limit(0), model).isEmpty()


def test_keeps_all_non_blank_texts_without_valid_labels(spark):
    docs_df = documents(spark, [prose(0), junk(1), junk(2), None])
    labels_df = make_df(
        spark,
        [(1, 0), (1, 1), (2, None), (2, 7), (None, 0), (99, 0)],
        SCHEMAS["labels"],
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            filter_by_quality(docs_df, train_quality_model(docs_df, labels_df))
        )
    ] == [0, 1, 2]


def test_learns_quality_from_vocabulary_alone():
    texts = pa.array(
        [
            prose(n, 60, ["ab", "cd", "ef"] if n % 2 else ["gh", "ij", "kl"])
            for n in range(140)
        ]
    )
    scores = (
        QualityModel.fit(texts[:100], np.arange(100) % 2)
        .assess(texts[100:])
        .field("score")
        .to_numpy()
    )
    assert ((scores >= 0.7) == np.arange(40) % 2).all()
