"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' hashed character n-grams. Mean pooling discards text
length, so the logits are scaled by a fitted function of the n-gram count before the softmax. Predictions below a
calibrated confidence threshold are flagged as rejected.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, try_element_at

from monthcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_numpy,
)
from monthcast.llm.frames import fit_on_sample, with_struct_fields
from monthcast.llm.texts import (
    NOT_ALPHABETIC,
    Words,
    map_texts,
    utf8_bytes,
    window_hashes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_BUCKET_BITS = 17
_MAX_SUBWORD_CHARS = 4
_MAX_SNIPPET_WORDS = 40
_BATCH_SNIPPETS = 32
_CALIBRATION_SNIPPETS = 4_000


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling, training and calibration settings for the language classifier.

    The sample contains at most ``max_texts`` documents, roughly balanced across languages, and excludes documents
    longer than ``max_chars`` characters. Every fifth document per language is held out for calibration.
    ``precision`` is the target fraction of accepted predictions that are correct.
    """

    max_texts: int = 2_000
    max_chars: int = 20_000
    dimensions: int = 16
    steps_per_language: int = 250
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 0


def _words(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_ALPHABETIC).normalized(pc.utf8_lower)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each ``<word>`` and return the bucket ids and per-word offsets."""
    delimited = pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        utf8_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(to_numpy(pc.utf8_length(delimited)))
    max_widths = np.minimum(
        offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(code_points)),
        _MAX_SUBWORD_CHARS,
    )
    buckets = np.zeros((len(code_points), _MAX_SUBWORD_CHARS), np.int32)
    for column, hashes in enumerate(window_hashes(code_points, _MAX_SUBWORD_CHARS)):
        buckets[: len(hashes), column] = hashes >> np.uint64(64 - _BUCKET_BITS)
    return (
        buckets[np.arange(_MAX_SUBWORD_CHARS) < max_widths[:, None]],
        lengths_to_offsets(max_widths)[offsets],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _sample_snippets(
    words: Words, text_indices: np.ndarray, rng: np.random.Generator
) -> Words:
    """Sample a span of words from each selected text, favouring short spans because they are harder to classify."""
    word_counts = words.counts[text_indices]
    lengths = np.minimum(
        (_MAX_SNIPPET_WORDS ** rng.random(len(text_indices))).astype(np.int64),
        word_counts,
    )
    starts = words.bounds[text_indices] + rng.integers(word_counts - lengths + 1)
    return Words(
        words.vocabulary,
        words.ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    )


def _fit_sgd(
    words: Words,
    train_indices: np.ndarray,
    targets: np.ndarray,
    training: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy on sampled snippets using SGD with linear learning rate decay."""
    buckets, offsets = _hash_subwords(words.vocabulary)
    ngrams_per_word = np.diff(offsets)
    embeddings = np.zeros((training.dimensions, 1 << _BUCKET_BITS), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (targets.max() + 1, training.dimensions)
    )
    for lr in np.linspace(
        training.learning_rate,
        0,
        training.steps_per_language * len(weights),
        endpoint=False,
    ):
        batch = rng.choice(train_indices, _BATCH_SNIPPETS)
        snippets = _sample_snippets(words, batch, rng)
        batch_buckets = buckets[
            concat_ranges(offsets[snippets.ids], ngrams_per_word[snippets.ids])
        ].astype(np.int64)
        counts = segment_sums(ngrams_per_word[snippets.ids], snippets.bounds)
        means = (
            np.add.reduceat(
                embeddings.take(batch_buckets, axis=1),
                lengths_to_offsets(counts)[:-1],
                axis=1,
            )
            / counts
        )
        logit_grads = _softmax(weights @ means)
        logit_grads[targets[batch], np.arange(len(batch))] -= 1
        updates = (-lr * weights.T @ logit_grads / counts).astype(np.float32)
        weights -= lr * logit_grads @ means.T / len(batch)
        for dimension, update in zip(embeddings, np.repeat(updates, counts, axis=1)):
            np.add.at(dimension, batch_buckets, update)
    return embeddings, weights


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier that scales logits by ``sharpness * n / (n + half_evidence)`` for ``n`` n-grams."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    min_confidence: float = 0.5

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, training: LanguageTrainingConfig
    ) -> "LanguageModel":
        """Train and calibrate a model. Each text must contain at least one letter."""
        if not len(texts):
            return cls(
                (UNDETERMINED,),
                np.zeros((1, 1 << _BUCKET_BITS), np.float32),
                np.zeros((1, 1)),
            )
        languages, targets = np.unique(labels, return_inverse=True)
        words = _words(texts)
        rng = np.random.default_rng(training.seed)
        holdout = np.concatenate(
            [
                np.flatnonzero(targets == target)[4::5]
                for target in range(len(languages))
            ]
        )
        embeddings, weights = _fit_sgd(
            words, np.setdiff1d(np.arange(len(texts)), holdout), targets, training, rng
        )
        # Only the row space of the weights affects the logits, and its rank is at most the number of languages.
        weights, projection = np.linalg.qr(weights)
        model = cls(
            tuple(languages), (projection @ embeddings).astype(np.float32), weights
        )
        if not len(holdout):
            return model
        sample = rng.choice(holdout, _CALIBRATION_SNIPPETS)
        return model._calibrated(
            _sample_snippets(words, sample, rng), targets[sample], training.precision
        )

    def _logits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits (one column per text) and each text's n-gram count."""
        buckets, offsets = _hash_subwords(words.vocabulary)
        buckets, word_ids = buckets.astype(np.int64), words.ids.astype(np.int64)
        counts = segment_sums(np.diff(offsets)[word_ids], words.bounds)
        word_sums = (
            segment_sums(dimension[buckets], offsets).astype(np.float64)
            for dimension in self.embeddings
        )
        text_sums = np.stack(
            [segment_sums(dimension[word_ids], words.bounds) for dimension in word_sums]
        )
        return self.weights @ text_sums / np.maximum(counts, 1), counts

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * counts / (counts + self.half_evidence)
        )

    def _calibrated(
        self, snippets: Words, targets: np.ndarray, precision: float
    ) -> "LanguageModel":
        logits, counts = self._logits(snippets)

        def log_loss(model: LanguageModel) -> float:
            return -np.log(
                model._probabilities(logits, counts)[targets, np.arange(len(targets))]
                + 1e-12
            ).sum()

        grid = product(2 ** np.arange(-2, 4.5, 0.5), 2.0 ** np.arange(10))
        best_model = min(
            (
                replace(self, sharpness=scale, half_evidence=midpoint)
                for scale, midpoint in grid
            ),
            key=log_loss,
        )
        probabilities = best_model._probabilities(logits, counts)
        confidence = probabilities.max(axis=0)
        descending_order = np.argsort(-confidence)
        n_correct = np.cumsum(
            (probabilities.argmax(axis=0) == targets)[descending_order]
        )
        valid_thresholds = confidence[descending_order][
            n_correct >= precision * np.arange(1, len(targets) + 1)
        ]
        return replace(
            best_model,
            min_confidence=max(self.min_confidence, valid_thresholds.min(initial=1.0)),
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probabilities = self._probabilities(*self._logits(_words(texts)))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        languages = pc.if_else(
            has_letter,
            pa.array(self.languages).take(probabilities.argmax(axis=0)),
            UNDETERMINED,
        )
        scores = np.where(
            to_numpy(pc.equal(languages, UNDETERMINED)), 0.0, probabilities.max(axis=0)
        )
        rejected = pa.array(scores < self.min_confidence)
        return pa.StructArray.from_arrays(
            [languages, scores, rejected], ["lang_pred", "score", "rejected"]
        )


def train_language_model(
    documents: DataFrame, training: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier on a bounded sample of ``(doc_id, text, lang)`` rows.

    Rows with a null language or no letters are ignored, and duplicate rows count once. Without training data, the
    model predicts ``und`` for every text. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """
    examples = documents.select("doc_id", "text", col("lang").alias("label")).dropna(
        subset="label"
    )
    label_counts = dict(
        examples.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    quota = training.max_texts / max(len(label_counts), 1)
    fractions = create_map(
        *(
            lit(value)
            for label, count in label_counts.items()
            for value in (label, quota / count)
        )
    )
    fraction = try_element_at(fractions.cast("map<string, double>"), col("label"))
    valid_examples = examples.filter(col("text").rlike(r"\p{L}"))
    fit = partial(LanguageModel.fit, training=training)
    return LanguageModel(
        **fit_on_sample(
            valid_examples,
            fit,
            fraction,
            training.max_texts,
            training.max_chars,
            training.seed,
        )
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    ``rejected`` marks low-confidence predictions. Null texts and texts without letters are labelled ``und``, score
    0 and are rejected. Ties are broken alphabetically. Texts are scored independently and without truncation, so
    duplicate rows get the same prediction and no shuffle is needed. Existing columns with the same names are
    overwritten. Empty input produces empty output.
    """
    prediction = map_texts(
        model.predict, "lang_pred string, score double, rejected boolean", text_column
    )
    return with_struct_fields(documents, prediction, ["lang_pred", "score", "rejected"])
