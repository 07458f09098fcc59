"""Test benchmark contamination detection against a brute-force n-gram search."""

import re
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from monthcast.llm.decontamination import WindowSet, decontaminate, find_contamination
from monthcast.llm.texts import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tests.support import make_df, rows_of

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> dict:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + n]
            for start in range(len(item_words) - n + 1)
            if n
        ]
        for start in range(len(words)):
            if words[start : start + n] in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(map(str, item_ids - {None})),
    }


@pytest.mark.parametrize("max_benchmark_bytes", [1 << 20, 100])
def test_hits_match_brute_force_in_single_and_multiple_passes(
    spark, max_benchmark_bytes
):
    rng = Random(0)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"]) + rng.choice(" _,\n")
            for _ in range(n_words)
        )

    items = [(item_id, make_text(rng.randint(2, 7))) for item_id in range(5, 17)]
    items += [items[0], (100, items[1][1]), (None, "x"), (1, None), (2, "?!")]
    texts = [*EDGE_CASE_TEXTS, *(make_text(rng.randint(1, 25)) for _ in range(150))]
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    actual = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            benchmark,
            4,
            max_benchmark_bytes=max_benchmark_bytes,
        )
    )
    for row, text in zip(actual, texts, strict=True):
        assert row.items() >= reference_contamination(text, items, 4).items()
        assert (
            sum(
                len(tokenize(text[span["start"] : span["end"]]))
                for span in row["spans"]
            )
            == row["n_hit"]
        )


def test_hash_collisions_are_not_hits(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.ids), np.uint64)
    )
    window_set = WindowSet.of(pa.array(["1", "2"]), pa.array(["red fox", "old dog"]), 2)
    starts, _ = window_set.occurrences(
        Words.of(pa.array(["red dog old", "dog old dog"]))
    )
    assert starts.tolist() == [4]


def test_removes_contaminated_spans_at_end_of_long_text(spark):
    clean_prefix = f"é{prose(1, 250_000)} "
    df = documents(
        spark,
        [
            f"{clean_prefix}{BENCHMARK_TEXT.upper()}! ñ {BENCHMARK_TEXT}",
            BENCHMARK_TEXT[:-11],
            None,
        ],
    )
    benchmark = make_df(spark, [(1, BENCHMARK_TEXT)], SCHEMAS["benchmark"])
    cleaned = [
        row["text"]
        for row in collect_sorted_by_id(decontaminate(df, benchmark, "spans"))
    ]
    assert cleaned == [f"{clean_prefix}\n! ñ \n", BENCHMARK_TEXT[:-11], None]
    assert [
        row["doc_id"] for row in collect_sorted_by_id(decontaminate(df, benchmark))
    ] == [1, 2]


def test_handles_duplicate_rows_clashing_columns_and_empty_tables(spark):
    df = with_clashing_columns(
        documents(spark, [prose(1), BENCHMARK_TEXT]), "n_hit", "spans"
    )
    benchmark = make_df(spark, [(1, BENCHMARK_TEXT)], SCHEMAS["benchmark"])
    assert (
        rows_of(decontaminate(df.union(df), benchmark))
        == collect_sorted_by_id(df)[:1] * 2
    )
    actual = collect_sorted_by_id(find_contamination(df, benchmark))
    assert [row["n_hit"] for row in actual] == [0, 11] and preserves_clashing_columns(
        actual
    )
    assert collect_sorted_by_id(
        decontaminate(df, benchmark.limit(0), "spans")
    ) == collect_sorted_by_id(df)
    assert decontaminate(df.limit(0), benchmark).isEmpty()
