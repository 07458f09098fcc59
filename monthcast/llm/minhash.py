"""MinHash sketches of word shingles, Bayesian candidate pair pruning, and exact Jaccard similarity.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Corresponding MinHash values of two texts match with
probability equal to their Jaccard similarity, so the observed matches give a posterior for that similarity.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from monthcast.llm.arrays import lengths_to_offsets, concat_ranges
from monthcast.llm.texts import Words, window_hashes

# Signatures store 16 bits per MinHash value. Collisions only make pruning more conservative.
VALUE_TYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32
_MAX_RARE_SHINGLE_DOCS = 16
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for detecting near-duplicates: texts whose shingle sets have Jaccard similarity >= ``threshold``.

    A shingle is ``shingle_words`` consecutive lowercased, whitespace-delimited words; a shorter text forms a single
    shingle. ``tolerance`` is both the false negative rate of LSH banding for a pair exactly at the threshold and the
    pruning cutoff: a candidate is dropped if its posterior probability of meeting the threshold falls below it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_values: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**self.band_values))
        )

    @property
    def n_values(self) -> int:
        return self.n_bands * self.band_values

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior, computing the beta tail as a binomial sum."""
        n = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return sum(
            math.exp(math.log(math.comb(n, k)) + k * log_p + (n - k) * log_q)
            for k in range(n_matches + 1)
        )

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning step."""
        steps = []
        for start in range(0, self.n_values, _VALUES_PER_STEP):
            end = min(start + _VALUES_PER_STEP, self.n_values)
            min_matches = bisect_left(
                range(end), self.tolerance, key=lambda k, n=end: self.posterior(k, n)
            )
            steps.append((slice(start, end), min_matches))
        return steps

    def _words(self, texts: pa.Array) -> Words:
        return Words.of(texts).normalized(pc.utf8_lower).padded(self.shingle_words)

    def _shingle_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and its word count."""
        words = self._words(texts)
        starts, text_ids = words.windows(self.shingle_words)
        *_, hashes = window_hashes(words.hashes(), self.shingle_words)
        hashes_per_text = np.split(
            hashes[starts], np.searchsorted(text_ids, np.arange(1, len(texts)))
        )
        return [_sorted_unique(shingles) for shingles in hashes_per_text], words.counts

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a 128-bit shingle set digest, word count and MinHash signature for each text."""
        shingle_sets, n_words = self._shingle_sets(texts)
        keys = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(n_words)
        starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[
            non_empty
        ]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_values, dtype=np.uint32
            )
            | 1
        )
        signatures = np.zeros((len(texts), self.n_values), VALUE_TYPE)
        for column, multiplier in enumerate(multipliers):
            signatures[non_empty, column] = np.minimum.reduceat(
                keys * multiplier, starts
            )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        fields = [
            pa.array(digests),
            n_words,
            pa.array([row.tobytes() for row in signatures]),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "n_words", "signature"])

    def centre(self, texts: pa.Array) -> bytes:
        """Return the cluster centre: the packed hashes of shingles that occur in more than half of the texts."""
        shingles, doc_freq = np.unique(
            np.concatenate(self._shingle_sets(texts)[0]), return_counts=True
        )
        return shingles[2 * doc_freq > len(texts)].tobytes()

    def near_centre(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Flag texts close enough to their cluster centre to be near-duplicates of all flagged texts in the cluster.

        A pair's intersection is at least the centre minus both texts' missing shingles, and its union is at most the
        centre plus their extra shingles. It therefore suffices to check this bound with each text's counts doubled.
        """
        is_near = []
        for shingles, centre_bytes in zip(
            self._shingle_sets(texts)[0], centres.to_pylist()
        ):
            centre = np.frombuffer(centre_bytes, np.uint64)
            n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
            n_missing = len(centre) - n_shared
            n_extra = len(shingles) - n_shared
            is_near.append(
                (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_extra)
                >= self.threshold
            )
        return pa.array(is_near)

    def exact(self, texts: pa.Array) -> np.ndarray:
        """Compute the exact Jaccard similarity matrix, comparing words rather than their hashes.

        The group must be bounded in size, and each text must contain at least one word.
        """
        words = self._words(texts)
        starts, window_text_ids = words.windows(self.shingle_words)
        codes = words.window_codes(self.shingle_words)[starts].astype(np.int64)
        shingles, text_ids = np.divmod(
            _sorted_unique(codes << 32 | window_text_ids), 1 << 32
        )
        intersections = _intersection_counts(shingles, text_ids, len(texts))
        sizes = np.diag(intersections)
        return intersections / (sizes[:, None] + sizes - intersections)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _intersection_counts(
    shingles: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the shingles shared by each pair of texts, given sorted, distinct (shingle, text id) pairs.

    Rare shingles are counted by enumerating text pairs; frequent shingles use matrix multiplication.
    """
    doc_freq = np.bincount(shingles)[shingles]
    is_rare = doc_freq <= _MAX_RARE_SHINGLE_DOCS
    paired_ids = text_ids[
        concat_ranges(np.searchsorted(shingles, shingles[is_rare]), doc_freq[is_rare])
    ]
    flat_indices = (
        np.repeat(text_ids[is_rare], doc_freq[is_rare]) * n_texts + paired_ids
    )
    intersections = np.bincount(flat_indices, minlength=n_texts**2).reshape(
        n_texts, n_texts
    )

    chunk_ids, columns = np.divmod(
        np.unique(shingles[~is_rare], return_inverse=True)[1], _MATRIX_COLUMNS
    )
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        incidence = np.zeros((n_texts, _MATRIX_COLUMNS), np.float32)
        incidence[
            text_ids[~is_rare][chunk_ids == chunk_id], columns[chunk_ids == chunk_id]
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    steps: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``signatures`` row indices that pass every step. Pruned pairs skip the remaining steps."""
    n_matches = np.zeros(len(left), np.int64)
    for columns, min_matches in steps:
        n_matches += (signatures[left, columns] == signatures[right, columns]).sum(
            axis=1, dtype=np.uint8
        )
        keep_mask = n_matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        n_matches = n_matches[keep_mask]
    return left, right
