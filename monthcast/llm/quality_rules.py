"""Heuristic document quality rules and filtering policies.

Texts are scanned once to produce per-document metrics and a bitmask of failed rules. A policy is a mask over those
bits, so applying a new policy or measuring a rule's impact does not require rereading the text.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from monthcast.llm.arrays import (
    range_mask,
    is_repeated,
    factorize_pairs,
    segment_sums,
    to_numpy,
)
from monthcast.llm.texts import Words, factorize_lines, map_texts, split_lines

REPEAT_WIDTH = 8

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in a run of eight that the text has more than once",
    "n_lines": "lines with a word",
    "line_chars": "code points in those lines",
    "dup_line_chars": "code points in lines that equal an earlier line",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words of several letters, all in upper case",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# SQL failure condition for each rule. Order determines the bit positions in stored results, so only append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * line_chars",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The ``rules`` a document must pass to be kept. Bump ``version`` whenever the policy changes."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("v1", ("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy("v2", tuple(RULES))


def _measure_texts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    starts, text_ids = words.windows(REPEAT_WIDTH)
    repeat_starts = starts[
        is_repeated(factorize_pairs(text_ids, words.window_codes(REPEAT_WIDTH)[starts]))
    ]
    lines, offsets = split_lines(texts)
    line_chars = to_numpy(pc.utf8_length(lines))
    is_duplicate_line = np.ones(len(lines), bool)
    is_duplicate_line[
        np.unique(factorize_lines(lines, offsets), return_index=True)[1]
    ] = False
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": segment_sums(is_duplicate_line, offsets),
        "n_repeat_words": segment_sums(
            range_mask(repeat_starts, repeat_starts + REPEAT_WIDTH, len(words.ids)),
            words.bounds,
        ),
        "n_lines": np.diff(offsets),
        "line_chars": segment_sums(line_chars, offsets),
        "dup_line_chars": segment_sums(line_chars * is_duplicate_line, offsets),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"^(\PL*\p{Lu}){2,}\PL*$")
        ),
        "n_bullet_lines": segment_sums(
            to_numpy(pc.match_substring_regex(lines, r"^\s*[-*•‣◦▪]\s")), offsets
        ),
        "n_ellipsis_lines": segment_sums(
            to_numpy(pc.match_substring_regex(lines, r"(\.\.\.|…)\s*$")), offsets
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in MEASUREMENTS], list(MEASUREMENTS)
    )


def evaluate_rules(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` and ``failure_bits`` for each row, in one pass without a shuffle.

    Texts are not truncated. For null or empty texts, all metrics are 0 and only ``too_short`` fails. A metric
    exactly at its threshold passes. Duplicate rows and null ids are preserved, and other columns are dropped.
    Empty input produces empty output.
    """
    metrics = map_texts(
        _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS), text_column
    )
    doc_metrics = documents.select(
        col(id_column).alias("doc_id"), metrics.alias("figures")
    )
    bits = (
        when(expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return doc_metrics.select("doc_id", "figures.*").withColumn(
        "failure_bits", reduce(operator.add, bits)
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, the policy's comma-separated ``failed_rules``, and ``policy_version``."""
    failed = (
        when(col("failure_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": concat_ws(",", *failed),
            "policy_version": lit(policy.version),
        }
    )


def rule_ablations(
    rule_results: DataFrame,
    policies: Iterable[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY),
) -> DataFrame:
    """Count the documents and words each policy keeps, both as configured and with each rule toggled individually.

    Results are pre-aggregated by ``failure_bits``. Empty input produces empty output.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("enforced"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(bit).cast("long").alias("bit"),
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    ]

    def sum_passing(mask: Column, count_column: str) -> Column:
        return F.sum(
            when(
                col("failure_bits").bitwiseAND(mask) == 0, col(count_column)
            ).otherwise(0)
        )

    mask = col("mask")
    toggled_mask = col("mask").bitwiseXOR(col("bit"))
    return (
        bitmask_counts.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            (F.sum("n") - sum_passing(col("bit"), "n")).alias("n_failed"),
            sum_passing(mask, "n").alias("n_kept"),
            sum_passing(toggled_mask, "n").alias("n_kept_if_toggled"),
            sum_passing(mask, "n_words").alias("words_kept"),
            sum_passing(toggled_mask, "n_words").alias("words_kept_if_toggled"),
        )
    )
