"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is classified as good or bad from its own shape and word features and the shape features of
adjacent lines. Transition weights model dependencies between adjacent labels. A document's score is the
length-weighted mean probability that its lines are good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from monthcast.llm import crf
from monthcast.llm.arrays import (
    lengths_to_offsets,
    is_repeated,
    offsets_to_segment_ids,
    factorize_pairs,
    segment_means,
    segment_sums,
    to_numpy,
)
from monthcast.llm.frames import fit_on_sample, with_struct_fields
from monthcast.llm.texts import (
    Words,
    factorize_lines,
    map_texts,
    split_lines,
    text_chunks,
)

KEEP_THRESHOLD = 0.7
WORD_BUCKETS = 1 << 16

# Each pattern defines one feature: the fraction of a line's words that match it.
WORD_PATTERNS = {
    "letter": r"\pL",
    "digit": r"\pN",
    "capitalized": r"^\p{Lu}",
    "upper_case": r"\p{Lu}{2}",
    "symbol": r"[^\pL\pM\pN.,;:!?'\"()-]",
    "sentence_end": r"\.$",
    "exclamation": r"[!?]",
    "comma": r"[,;:]$",
    "short": r"^\pL{1,3}\PL*$",
}

# Prior log-odds of a good line, chosen so that an untrained model accepts every non-blank text.
PRIOR_LOG_ODDS = 2.0

_TRAINING_CHAIN_LINES = 64
_TRAINING_STEPS = 40
_SHAPE_PENALTY, _WORD_PENALTY = 1.0, 0.3
# Scaling down neighbour features increases their effective L2 penalty, favouring a line's own features.
_NEIGHBOUR_SCALE = 0.25


@dataclass(frozen=True)
class _Lines:
    """Line features for a batch of texts.

    ``bounds`` holds each text's line offsets, and ``word_bounds`` holds each line's word offsets.
    """

    bounds: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray
    word_buckets: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        lines, offsets = split_lines(texts)
        words = Words.of(lines)
        lengths = to_numpy(pc.utf8_length(lines))
        lowercased = words.normalized(pc.utf8_lower)

        def duplicate_ngram_ratio(width: int, group_ids: np.ndarray) -> np.ndarray:
            starts, line_ids = lowercased.windows(width)
            is_duplicate = is_repeated(
                factorize_pairs(
                    group_ids[line_ids], lowercased.window_codes(width)[starts]
                )
            )
            return (
                np.bincount(line_ids[is_duplicate], minlength=len(lines)) / words.counts
            )

        pattern_masks = (
            pc.match_substring_regex(words.vocabulary, pattern)
            for pattern in WORD_PATTERNS.values()
        )
        shape_features = [
            *(words.total(mask) / words.counts for mask in pattern_masks),
            np.log(words.counts) / 4,
            np.log(lengths / words.counts),
            duplicate_ngram_ratio(1, np.arange(len(lines))),
            duplicate_ngram_ratio(4, offsets_to_segment_ids(offsets)),
            is_repeated(factorize_lines(lines, offsets)),
            to_numpy(pc.match_substring_regex(lines, r"[.!?。][\"')]?\s*$")),
        ]
        buckets = (lowercased.hashes() % WORD_BUCKETS).astype(np.int64)
        return cls(
            offsets, lengths, np.column_stack(shape_features), buckets, words.bounds
        )

    @classmethod
    def of_many(cls, texts: pa.Array) -> "_Lines":
        """Extract the same features as ``of``, in chunks to limit peak memory."""
        chunks = [
            cls.of(texts[chunk_slice])
            for chunk_slice in (slice(0), *text_chunks(texts))
        ]
        return cls(
            bounds=lengths_to_offsets(
                np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
            ),
            lengths=np.concatenate([chunk.lengths for chunk in chunks]),
            shapes=np.concatenate([chunk.shapes for chunk in chunks]),
            word_buckets=np.concatenate([chunk.word_buckets for chunk in chunks]),
            word_bounds=lengths_to_offsets(
                np.concatenate([np.diff(chunk.word_bounds) for chunk in chunks])
            ),
        )

    def in_context(self, chain_offsets: np.ndarray) -> np.ndarray:
        """Concatenate each line's shape features with those of the previous and next lines.

        At a chain boundary, the line itself replaces the missing neighbour. Features are scaled by the log word
        count because they are more reliable for longer lines.
        """
        line_ids = np.arange(len(self.shapes))
        chain_ids = offsets_to_segment_ids(chain_offsets)
        prev_ids = np.maximum(line_ids - 1, chain_offsets[chain_ids])
        next_ids = np.minimum(line_ids + 1, chain_offsets[chain_ids + 1] - 1)
        bias = np.ones(len(line_ids))
        features = (
            np.column_stack([self.shapes, bias])
            * np.log(np.diff(self.word_bounds))[:, None]
        )
        return np.column_stack(
            [
                features,
                _NEIGHBOUR_SCALE * features[prev_ids],
                _NEIGHBOUR_SCALE * features[next_ids],
                bias,
            ]
        )

    def word_evidence(self, word_weights: np.ndarray) -> np.ndarray:
        return segment_means(word_weights[self.word_buckets], self.word_bounds)


def _training_chains(text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split lines into bounded-length chains, mostly at text boundaries to match inference.

    All lines in a text share a label, so every fourth text is concatenated with the next to provide examples of
    transitions between good and bad lines.
    """
    boundaries = np.delete(text_offsets, np.s_[1:-1:4])
    return np.union1d(boundaries, np.arange(0, boundaries[-1], _TRAINING_CHAIN_LINES))


@dataclass(frozen=True)
class QualityModel:
    shape_weights: np.ndarray
    word_weights: np.ndarray
    transitions: np.ndarray
    wordless_score: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "QualityModel":
        """Fit the CRF by maximizing the L2-regularized log-likelihood. Each line inherits its text's label."""
        lines = _Lines.of_many(texts)
        line_labels = np.repeat(labels, np.diff(lines.bounds))
        chain_offsets = _training_chains(lines.bounds)
        features = lines.in_context(chain_offsets)
        n_words = np.diff(lines.word_bounds)
        param_sizes = [features.shape[1], WORD_BUCKETS, 4]
        split_indices = np.cumsum(param_sizes)[:-1]
        penalties = np.repeat(
            [_SHAPE_PENALTY, _WORD_PENALTY, _SHAPE_PENALTY], param_sizes
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            shape_weights, word_weights, transitions = np.split(weights, split_indices)
            emissions = (
                PRIOR_LOG_ODDS
                + features @ shape_weights
                + lines.word_evidence(word_weights)
            )
            loss, emission_grad, transition_grad = crf.negative_log_likelihood(
                emissions, chain_offsets, transitions.reshape(2, 2), line_labels
            )
            word_grad = np.bincount(
                lines.word_buckets,
                np.repeat(emission_grad / n_words, n_words),
                WORD_BUCKETS,
            )
            gradient = np.concatenate(
                [emission_grad @ features, word_grad, transition_grad.ravel()]
            )
            return loss + 0.5 * penalties @ weights**2, gradient + penalties * weights

        weights = crf.minimize_lbfgs(
            objective, np.zeros(sum(param_sizes)), _TRAINING_STEPS
        )
        shape_weights, word_weights, transitions = np.split(weights, split_indices)
        blank_text_labels = labels[np.diff(lines.bounds) == 0]
        return cls(
            shape_weights,
            word_weights,
            transitions.reshape(2, 2),
            blank_text_labels.sum() / (len(blank_text_labels) + 1),
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        lines = _Lines.of(texts)
        logits = lines.in_context(
            lines.bounds
        ) @ self.shape_weights + lines.word_evidence(self.word_weights)
        line_probs = crf.marginals(
            PRIOR_LOG_ODDS + logits, lines.bounds, self.transitions
        )
        text_lengths = segment_sums(lines.lengths, lines.bounds)
        scores = segment_sums(line_probs * lines.lengths, lines.bounds) / np.maximum(
            text_lengths, 1
        )
        scores[text_lengths == 0] = self.wordless_score
        line_scores = pa.ListArray.from_arrays(
            lines.bounds.astype(np.int32), line_probs
        )
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 3_000,
    max_chars: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``(doc_id, text)`` rows whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    The model is fitted on a uniform sample of at most ``max_texts`` labelled documents, excluding those longer
    than ``max_chars`` characters. Null ids, other label values and documents with conflicting labels are ignored.
    Duplicate rows count once. Without labels, the model accepts every non-blank text.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("long").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter(col("label") == col("highest"))
    )
    examples = documents.select("doc_id", "text").join(valid_labels, "doc_id")
    n_labelled = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    ).count()
    fraction = max_texts / max(n_labelled, 1)
    return QualityModel(
        **fit_on_sample(
            examples, QualityModel.fit, fraction, max_texts, max_chars, seed
        )
    )


def _quality_scores(model: QualityModel, text_column: str) -> Column:
    return map_texts(
        model.assess, "score double, line_scores array<double>", text_column
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``line_scores`` (one per non-blank line).

    Texts are scored independently and without truncation, so duplicate rows get the same score and no shuffle is
    needed. Null or blank texts get the smoothed positive rate of such texts in training, or 0 if there were none.
    Existing columns with the same names are overwritten. Empty input produces empty output.
    """
    return with_struct_fields(
        documents, _quality_scores(model, text_column), ["score", "line_scores"]
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = KEEP_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving the input schema."""
    return documents.filter(_quality_scores(model, text_column)["score"] >= threshold)
