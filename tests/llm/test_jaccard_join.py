"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat_ws, lit

from monthcast.llm import frames
from monthcast.llm.components import connected_components
from monthcast.llm.jaccard_join import BlockSize, drop_near_duplicates, jaccard_classes
from monthcast.llm.minhash import VALUE_TYPE, SimilarityConfig, prune_pairs
from monthcast.storage import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tests.support import make_df


def make_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [word.decode() for word in (text or "").lower().encode().split()]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_jaccard_join(texts: list[str | None]) -> list[dict]:
    shingle_sets = [make_shingles(text) for text in texts]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a & b and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    classes, previous = list(range(len(texts))), None
    while classes != previous:
        classes, previous = [
            min(classes[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ], classes
    return [
        {"doc_id": i, "class_id": classes[i], "n_links": len(neighbors)}
        for i, neighbors in enumerate(adjacency)
    ]


def make_edge_case_corpus() -> list[str | None]:
    """Generate near-duplicates of varying similarity, a chain, exact copies, a shared passage and borderline pairs."""
    rng = Random(0)
    base_text = prose(1, 120)
    long_text = prose(2, 60_000)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *(
            replace_words(base_text, *rng.sample(range(120), rng.randint(1, 4)))
            for _ in range(90)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 8)),
        *[prose(3), prose(3).upper(), replace_words(prose(3), 0)] * 30,
        *(f"{prose(4, 60)} {prose(seed, 25)}" for seed in range(100, 140)),
        *(
            "a b c d e f g h i",
            "a b c d e f g h",
            "a b c d e f g",
            "one two",
            "One  two",
            "one",
            long_text,
            replace_words(long_text, 7),
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_classes_and_links_match_brute_force(spark):
    texts = make_edge_case_corpus()
    assert collect_sorted_by_id(
        jaccard_classes(documents(spark, texts)).drop("n_copies")
    ) == reference_jaccard_join(texts)


def test_matches_brute_force_with_small_blocks_small_batches_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    texts = make_edge_case_corpus()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    classes = jaccard_classes(documents(session, texts), block_size=BlockSize(texts=16))
    assert collect_sorted_by_id(classes.drop("n_copies")) == reference_jaccard_join(
        texts
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    class NoExactComparisonConfig(SimilarityConfig):
        def exact(self, texts: pa.Array) -> np.ndarray:
            raise AssertionError("two copies were compared")

    near_duplicates = (
        spark.range(20_000)
        .select("id", concat_ws(" ", lit(prose(1)), "id"))
        .toDF("doc_id", "text")
    )
    classes = jaccard_classes(near_duplicates, NoExactComparisonConfig())
    assert classes.groupBy("class_id", "n_links").count().collect() == [
        (0, 19_999, 20_000)
    ]


def test_keeps_one_row_per_class_with_duplicates_and_nulls(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, replace_words(text_a, 0)),
        (None, text_a),
        (None, text_a),
        (8, None),
        (9, None),
    ]
    rows += [(-3, text_b), (4, text_b), (6, prose(3)), (6, prose(4))]
    df = with_clashing_columns(make_df(spark, rows, "doc_id int, text string"), "stays")
    deduplicated = collect_sorted_by_id(drop_near_duplicates(df))
    assert [row["doc_id"] for row in deduplicated] == [-3, 5, 6, 8, 9, None, None]
    assert list(deduplicated[0]) == df.columns and preserves_clashing_columns(
        deduplicated
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    likelihood = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        likelihood[grid >= 0.8].sum() / likelihood.sum(), rel=1e-4
    )


@pytest.mark.parametrize(("n_shared", "n_survivors"), [(50, 0), (160, 500)])
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    n_shared, n_survivors
):
    config, shift = SimilarityConfig(), 180 - n_shared
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 184))
        for pair in range(500)
        for start in (0, shift)
    ]
    signatures = np.frombuffer(
        b"".join(config.sketch(pa.array(texts)).field("signature").to_pylist()),
        VALUE_TYPE,
    )
    left = np.arange(0, 1000, 2)
    assert (
        len(
            prune_pairs(
                signatures.reshape(1000, -1), left, left + 1, config.pruning_steps()
            )[0]
        )
        == n_survivors
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(40), 40)
    edges = make_df(
        spark,
        [*pairwise(chain), *((200, leaf) for leaf in range(100, 200)), (300, 300)],
        "a long, b long",
    )
    with scratch_tables(spark, "test") as store:
        components = dict(connected_components(edges, store).collect())
    assert components == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 201), 100
    )
