"""Test quality rule metrics against a pure Python reference, and the policies and ablations that use them."""

import re
from collections import Counter

import pytest
from monthcast.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    QualityPolicy,
    apply_policy,
    rule_ablations,
    evaluate_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    get_physical_plan,
    prose,
    with_clashing_columns,
)
from tests.support import rows_of


def reference_quality_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "b\nb\nb \n \n ", prose(1), prose(1)]
    texts.append(f"{prose(2, 250_000)} {prose(2, 50)}")
    for row, text in zip(
        collect_sorted_by_id(evaluate_rules(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert row.items() >= reference_quality_counts(text).items()


def test_each_rule_can_fail_in_isolation(spark):
    words = [f"word{first}{second}" for first in "abcde" for second in "abcdefgh"]
    cases = {
        "": " ".join(words[:20]),
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:8]),
        "odd_word_length": " ".join(word * 3 for word in words),
        "many_symbols": "# ".join(words),
        "few_letters": " 1234 ".join(words),
        "repeated_lines": "\nread more\n".join(words),
        "shouting": " ".join(words).upper(),
        "bullet_list": "\n- ".join(f"{word} and some more words" for word in words),
        "cut_off_lines": "...\n".join(words),
    }
    assert cases.keys() == {"", *RULES}
    rule_results_df = evaluate_rules(documents(spark, cases.values()))
    assert [
        row["failed_rules"]
        for row in collect_sorted_by_id(apply_policy(rule_results_df))
    ] == list(cases)
    assert [
        row["kept"]
        for row in collect_sorted_by_id(apply_policy(rule_results_df, BASE_POLICY))
    ] == [True, False, False] + [True] * 7


def test_ratio_equal_to_threshold_passes(spark):
    words = [f"word{i}" for i in range(85)]
    rows = collect_sorted_by_id(
        apply_policy(
            evaluate_rules(
                documents(spark, [" ".join(words + words[:n]) for n in (15, 16)])
            )
        )
    )
    assert [(row["n_repeat_words"], row["kept"]) for row in rows] == [
        (30, True),
        (32, False),
    ]


def test_ablation_matches_policy_with_rule_toggled(spark):
    rule_results_df = evaluate_rules(
        documents(spark, [*BLANK_TEXTS, *map(prose, range(5)), *map(junk, range(9))])
    )
    failures = [
        (set(row["failed_rules"].split(",")), row["n_words"])
        for row in rows_of(apply_policy(rule_results_df))
    ]
    ablations = rows_of(rule_ablations(rule_results_df))
    assert len(ablations) == 2 * len(RULES)
    for row in ablations:
        rules = set(
            BASE_POLICY.rules if row["policy_version"] == BASE_POLICY.version else RULES
        )
        kept_word_counts = [
            n_words
            for failed, n_words in failures
            if not failed & (rules ^ {row["rule"]})
        ]
        assert (row["n_kept_if_toggled"], row["words_kept_if_toggled"]) == (
            len(kept_word_counts),
            sum(kept_word_counts),
        )
        assert row["n_kept"] == sum(not failed & rules for failed, _ in failures)
        assert row["n_failed"] == sum(row["rule"] in failed for failed, _ in failures)


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    df = with_clashing_columns(
        documents(spark, [prose(1)]), "figures", "n_words", "failure_bits"
    )
    assert [row["n_words"] for row in rows_of(evaluate_rules(df.union(df)))] == [
        100,
        100,
    ]
    assert (
        evaluate_rules(df.limit(0)).isEmpty()
        and rule_ablations(evaluate_rules(df.limit(0))).isEmpty()
    )


def test_plan_has_single_udf_call_and_no_shuffle(spark):
    plan = get_physical_plan(apply_policy(evaluate_rules(documents(spark, [prose(1)]))))
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 1
        and "Exchange" not in plan
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_long"):
        QualityPolicy("v3", ("too_long",))
