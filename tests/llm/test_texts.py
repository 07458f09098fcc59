"""Test the vectorized word and line helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from monthcast.llm import frames
from monthcast.llm.arrays import chunk_by_size
from monthcast.llm.texts import Words, map_texts, split_lines

batches = st.lists(st.text("ab \n\té\U0001f600", max_size=30), max_size=8)


def split_segments(values: list, bounds: np.ndarray) -> list[list]:
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]


@settings(deadline=None)
@given(batches)
def test_splits_sliced_batch_into_words_and_lines(texts):
    batch = pa.array(["before", *texts, "after"])[1:-1]
    words, (lines, bounds) = Words.of(batch), split_lines(batch)
    assert split_segments(
        words.vocabulary.take(words.ids).to_pylist(), words.bounds
    ) == [text.split() for text in texts]
    assert split_segments(lines.to_pylist(), bounds) == [
        re.findall(r".*\S.*", text) for text in texts
    ]


@settings(deadline=None)
@given(batches, st.integers(1, 6))
def test_window_codes_map_one_to_one_to_ngrams(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    codes = words.window_codes(width)[words.windows(width)[0]].tolist()
    ngrams = [
        ngram
        for text in texts
        for ngram in zip(*(text.split()[offset:] for offset in range(width)))
    ]
    assert len(codes) == len(ngrams) and len(set(codes)) == len(set(ngrams)) == len(
        set(zip(codes, ngrams))
    )


def test_chunks_respect_size_limit_except_for_oversized_elements():
    assert list(chunk_by_size(np.array([4, 6, 1, 30, 0, 0]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_map_texts_replaces_invalid_utf8(spark):
    invalid_utf8 = lit(b"A\xffB").cast("string")
    assert (
        spark.range(1)
        .select(map_texts(pc.utf8_lower, "string", invalid_utf8))
        .first()[0]
        == "a�b"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(300).select(
        "id", when(col("id") < 200, 0).when(col("id") < 290, col("id")).alias("key")
    )
    lookup_df = spark.range(0, 250, 2).selectExpr("id AS key", "-id AS value")
    assert sorted(
        frames.skew_safe_join(skewed_df, lookup_df, ["key"], "id", how).collect(),
        key=lambda row: row.id,
    ) == sorted(skewed_df.join(lookup_df, "key", how).collect(), key=lambda row: row.id)
