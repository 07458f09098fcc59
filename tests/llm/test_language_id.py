"""Test language identification on held-out texts in three small synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest
from monthcast.llm.language_id import (
    LanguageModel,
    LanguageTrainingConfig,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import make_df

# The first two languages share most syllables, which makes their short texts ambiguous.
SYLLABLES = {
    "aa": "ka lo mi na su ti".split(),
    "bb": "ka lo mi na ve ro".split(),
    "cc": "да ле 漢 字".split(),
}


def make_examples(seeds: range, n_words: int) -> tuple[pa.Array, np.ndarray]:
    languages = [list(SYLLABLES)[seed % 3] for seed in seeds]
    texts = [
        prose(seed, n_words, SYLLABLES[language])
        for seed, language in zip(seeds, languages)
    ]
    return pa.array(texts), np.array(languages, object)


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    return LanguageModel.fit(*make_examples(range(300), 80), LanguageTrainingConfig())


def test_scores_are_calibrated_and_rejection_meets_target_precision(model):
    texts, languages = make_examples(range(1000, 4000), 2)
    predictions = model.predict(texts)
    is_correct = np.array(predictions.field("lang_pred").to_pylist()) == languages
    is_rejected = np.array(predictions.field("rejected").to_pylist())
    assert predictions.field("score").to_numpy().mean() == pytest.approx(
        is_correct.mean(), abs=0.03
    )
    assert (
        is_correct[~is_rejected].mean()
        > is_correct.mean()
        > is_correct[is_rejected].mean()
    )

    texts, languages = map(
        np.concatenate,
        zip(*(make_examples(range(1000, 1600), n) for n in (1, 2, 4, 8, 16, 32))),
    )
    labelled_predictions = zip(model.predict(pa.array(texts)).to_pylist(), languages)
    assert (
        np.mean(
            [
                row["lang_pred"] == label
                for row, label in labelled_predictions
                if not row["rejected"]
            ]
        )
        > 0.98
    )


def test_only_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        "€ … ١٢",
        f"{prose(1, 50_000, SYLLABLES['aa'])} {prose(2, 200_000, SYLLABLES['cc'])}",
    ]
    rows = collect_sorted_by_id(identify_language(documents(spark, texts), model))
    for row, text in zip(rows, texts, strict=True):
        if any(character.isalpha() for character in text or ""):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    assert rows[-1]["lang_pred"] == "cc"


def test_training_sample_includes_rare_language_despite_class_imbalance(spark):
    languages = ["cc"] * 2 + ["aa"] * 2000 + [None] * 5
    rows = [
        (n, prose(n, 20, SYLLABLES[lang or "bb"]), lang, None, None)
        for n, lang in enumerate(languages)
    ]
    config = LanguageTrainingConfig(max_texts=40, steps_per_language=50)
    model = train_language_model(
        make_df(spark, [*rows, (9000, "123", "dd", None, None)], DOCUMENT_SCHEMA),
        config,
    )
    assert model.languages == ("aa", "cc")


def test_handles_duplicate_rows_clashing_columns_and_no_training_labels(spark, model):
    df = with_clashing_columns(
        documents(spark, [prose(1, 30, SYLLABLES["bb"])]), "lang_pred", "SCORE"
    )
    first, second = collect_sorted_by_id(identify_language(df.union(df), model))
    assert (
        first == second
        and first["lang_pred"] == "bb"
        and preserves_clashing_columns([first])
    )
    assert identify_language(df.limit(0), model).isEmpty()
    [untrained_prediction] = collect_sorted_by_id(
        identify_language(df, train_language_model(df))
    )
    assert (untrained_prediction["lang_pred"], untrained_prediction["rejected"]) == (
        "und",
        True,
    )
