"""Vectorized word, line and n-gram operations on text batches, and an Arrow UDF wrapper to run them in Spark."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from monthcast.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    offsets_to_segment_ids,
    factorize_pairs,
    concat_ranges,
    segment_sums,
    to_numpy,
)

# Bytes of text a task processes at a time, unless a single text is longer. Its arrays use about 30 times as much.
CHUNK_BYTES = 1 << 20

# Word separator bytes. All are ASCII, so multibyte characters are never split.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# 2**64 divided by the golden ratio: an odd number with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_size(to_numpy(pc.binary_length(texts)), CHUNK_BYTES)


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_columns: Column
) -> Column:
    """Apply ``func(texts, *extra_columns)`` to chunks of complete texts in an Arrow UDF.

    Null texts are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in text_chunks(columns[0])
            ]
        )

    return arrow_udf(apply, result_type)(
        coalesce(make_valid_utf8(text), lit("")), *extra_columns
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the bytes that belong to a word, and each word's start and end offsets."""
    lookup_table = bytearray([1]) * 256
    for separator in separators:
        lookup_table[separator] = 0
    in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        in_word,
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        data, offsets = utf8_bytes(texts)
        in_word, starts, ends = word_spans(data, offsets, separators)
        buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
            data[in_word]
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            to_numpy(encoded.indices),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def normalized(self, normalize: Callable[[pa.Array], pa.Array]) -> "Words":
        encoded = normalize(self.vocabulary).dictionary_encode()
        return replace(
            self, vocabulary=encoded.dictionary, ids=to_numpy(encoded.indices)[self.ids]
        )

    def padded(self, width: int) -> "Words":
        """Pad texts of fewer than ``width`` words with empty words to form one n-gram. Skip texts with no words."""
        pad_lengths = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        ids = np.insert(
            self.ids, np.repeat(self.bounds[1:], pad_lengths), len(self.vocabulary)
        )
        return Words(vocabulary, ids, lengths_to_offsets(self.counts + pad_lengths))

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(to_numpy(vocab_values)[self.ids], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ``ids``, hashes are stable across batches."""
        entries = to_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), offsets_to_segment_ids(
            lengths_to_offsets(counts)
        )

    def window_codes(self, width: int) -> np.ndarray:
        """Encode the n-gram of ``width`` words at each position. Codes are equal if and only if the n-grams are."""
        codes, current_width = self.ids, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            codes = factorize_pairs(codes[:-step], codes[step:])
            current_width = current_width + step
        return codes


def window_hashes(hashes: np.ndarray, max_width: int) -> Iterator[np.ndarray]:
    """Yield the rolling hashes at every start position, for each window width from 1 to ``max_width``."""
    rolling_hashes = np.ones(len(hashes) + 1, np.uint64)
    for offset in range(max_width):
        rolling_hashes = (rolling_hashes[:-1] + hashes[offset:]) * HASH_MULTIPLIER
        yield rolling_hashes


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the offsets that delimit each text's lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.match_substring_regex(lines, r"[^ \t-\r]")
    return (
        lines.filter(is_non_blank),
        lengths_to_offsets(to_numpy(is_non_blank))[to_numpy(line_lists.offsets)],
    )


def factorize_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return an integer code for each line, shared by identical lines within the same text."""
    return factorize_pairs(
        offsets_to_segment_ids(offsets), to_numpy(lines.dictionary_encode().indices)
    )
