"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every document window is looked up in the set, and
each match is verified word by word to rule out hash collisions. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from monthcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    range_mask,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_numpy,
)
from monthcast.llm.frames import replace_spans, unpack_struct
from monthcast.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    map_texts,
    utf8_bytes,
    window_hashes,
    word_spans,
)
from monthcast.storage import materialize, scratch_tables

WINDOW_WORDS = 10

# This much benchmark text produces a hash set of about 150 MB.
MAX_BENCHMARK_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_CONTAMINATION_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "spans": _SPANS_TYPE,
}


def _normalize_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class WindowSet:
    """Hash set of the distinct word windows in a batch of benchmark items, sorted by hash.

    Windows are bucketed by hash prefix, and bucket ``b`` spans ``slots[b]:slots[b + 1]``. Window ``w`` consists of
    ``widths[w]`` words starting at ``word_ids[starts[w]]``, and ``items[w]`` lists the items that contain it.
    """

    slots: np.ndarray
    shift: np.uint64
    hashes: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    distinct_widths: list[int]
    word_ids: np.ndarray
    vocabulary: pa.Array
    items: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> "WindowSet":
        unpadded = _normalize_words(texts)
        words = unpadded.padded(width)
        starts, text_indices = words.windows(width)
        widths = np.minimum(unpadded.counts, width)[text_indices]
        hashes = np.zeros(len(starts), np.uint64)
        for n_words, rolling_hashes in enumerate(
            window_hashes(words.hashes(), width), 1
        ):
            hashes[widths == n_words] = rolling_hashes[starts[widths == n_words]]

        codes = words.window_codes(width)[starts]
        order = np.lexsort((codes, hashes))
        is_first = np.diff(codes[order], prepend=-1) != 0
        distinct = order[is_first]
        encoded_ids = item_ids.dictionary_encode()
        items = to_list_array(
            encoded_ids.indices.take(text_indices[order]),
            np.cumsum(is_first) - 1,
            len(distinct),
        )

        n_bits = (4 * len(distinct) + 1).bit_length()
        shift = np.uint64(64 - n_bits)
        bucket_sizes = np.bincount(
            (hashes[distinct] >> shift).astype(np.int64), minlength=1 << n_bits
        )
        return cls(
            slots=lengths_to_offsets(bucket_sizes).astype(np.int32),
            shift=shift,
            hashes=hashes[distinct],
            starts=starts[distinct].astype(np.int32),
            widths=widths[distinct].astype(np.int32),
            distinct_widths=np.unique(widths).tolist(),
            word_ids=words.ids,
            vocabulary=words.vocabulary,
            items=items,
            item_ids=encoded_ids.dictionary,
        )

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the window index of every hash match."""
        buckets = (hashes >> self.shift).view(np.int64)
        starts = self.slots[buckets]
        sizes = self.slots[1:][buckets] - starts
        non_empty = np.flatnonzero(sizes)
        positions = np.repeat(non_empty, sizes[non_empty])
        windows = concat_ranges(starts[non_empty], sizes[non_empty])
        is_match = self.hashes[windows] == hashes[positions]
        return positions[is_match], windows[is_match]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and window index of every match, verified word by word."""
        matches = [np.zeros((2, 0), np.int64)]
        for width, hashes in enumerate(
            window_hashes(words.hashes(), max(self.distinct_widths, default=0)), 1
        ):
            if width not in self.distinct_widths:
                continue
            starts, windows = self._probe(hashes)
            text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
            is_match = (starts + width <= text_ends) & (self.widths[windows] == width)
            for offset in range(width):
                document_words = words.vocabulary.take(words.ids[starts + offset])
                benchmark_words = self.vocabulary.take(
                    self.word_ids[self.starts[windows] + offset]
                )
                is_match &= to_numpy(pc.equal(document_words, benchmark_words))
            matches.append(np.stack([starts[is_match], windows[is_match]]))
        return tuple(np.concatenate(matches, axis=1))

    def items_per_text(
        self, text_indices: np.ndarray, windows: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return, for each text, the distinct IDs of the benchmark items that contain its matched windows."""
        text_indices, windows = np.divmod(
            np.unique(text_indices << 32 | windows), 1 << 32
        )
        items = self.items.take(windows)
        pairs = pa.table(
            {
                "owner": text_indices[to_numpy(items.value_parent_indices())],
                "item": items.flatten(),
            }
        )
        distinct = (
            pairs.drop_null()
            .group_by(["owner", "item"], use_threads=False)
            .aggregate([])
            .sort_by("owner")
        )
        return to_list_array(
            self.item_ids.take(distinct["item"].to_numpy()),
            distinct["owner"].to_numpy(),
            n_texts,
        )


def _matched_spans(texts: pa.Array, words: Words, is_match: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive matched words in each text, with code point and word offsets."""
    continues_span = np.zeros(len(is_match) + 1, bool)
    continues_span[1:-1] = is_match[:-1] & is_match[1:]
    continues_span[words.bounds] = False
    first_idx = np.flatnonzero(is_match & ~continues_span[:-1])
    last_idx = np.flatnonzero(is_match & ~continues_span[1:])
    text_indices = np.searchsorted(words.bounds, first_idx, "right") - 1

    data, text_offsets = utf8_bytes(texts)
    _, word_starts, word_ends = word_spans(data, text_offsets, NOT_ALPHANUMERIC)
    byte_offsets = np.stack(
        [text_offsets[text_indices], word_starts[first_idx], word_ends[last_idx]]
    )
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        start - text_start,
        end - text_start,
        first_idx - words.bounds[text_indices],
        last_idx - first_idx + 1,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "first_word", "n_words"]),
        text_indices,
        len(texts),
    )


def _scan_texts(
    window_set: WindowSet, texts: pa.Array, prev_spans: pa.ListArray
) -> pa.StructArray:
    words = _normalize_words(texts)
    starts, windows = window_set.occurrences(words)
    prev_flat = prev_spans.flatten()
    prev_starts = words.bounds[
        offsets_to_segment_ids(to_numpy(prev_spans.offsets))
    ] + to_numpy(prev_flat.field("first_word"))
    is_match = range_mask(
        np.concatenate([starts, prev_starts]),
        np.concatenate(
            [
                starts + window_set.widths[windows],
                prev_starts + to_numpy(prev_flat.field("n_words")),
            ]
        ),
        len(words.ids),
    )
    item_ids = window_set.items_per_text(
        np.searchsorted(words.bounds, starts, "right") - 1, windows, len(texts)
    )
    fields = [
        words.counts,
        segment_sums(is_match, words.bounds),
        item_ids,
        _matched_spans(texts, words, is_match),
    ]
    return pa.StructArray.from_arrays(fields, list(_CONTAMINATION_FIELDS))


def _with_matches(
    scanned_df: DataFrame, text: Column, items: DataFrame, width: int
) -> DataFrame:
    """Merge matches against ``items`` with those from previous passes. ``items`` must fit in memory."""
    table = items.toArrow()
    window_set = WindowSet.of(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), width
    )
    broadcast_windows = scanned_df.sparkSession.sparkContext.broadcast(vars(window_set))
    matches = map_texts(
        lambda texts, spans: _scan_texts(
            WindowSet(**broadcast_windows.value), texts, spans
        ),
        ", ".join(
            f"{name} {data_type}" for name, data_type in _CONTAMINATION_FIELDS.items()
        ),
        text,
        col("spans"),
    )
    merged_columns = {name: matches[name] for name in _CONTAMINATION_FIELDS}
    merged_columns["item_ids"] = sort_array(
        array_union("item_ids", matches["item_ids"])
    )
    return scanned_df.withColumns(merged_columns)


def _split_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into batches whose measured size exceeds ``max_bytes`` by at most one item."""
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_batches = math.ceil((items.select(F.sum(item_bytes)).first()[0] or 1) / max_bytes)
    while n_batches > 1:
        batch_id = pmod(xxhash64("item_id", "text"), lit(n_batches))
        batch_sizes = items.groupBy(batch_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        if batch_sizes.filter(col("size") > max_bytes).isEmpty():
            return [items.filter(batch_id == i) for i in range(n_batches)]
        n_batches += 1
    return [items]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    text_column: str = "text",
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``(item_id, text)`` rows of ``benchmark``.

    A window is ``width`` consecutive words of an item; a shorter item forms a single window. These columns are
    added, replacing any with the same name:

    - ``n_words``: number of words in the document.
    - ``n_hit``: number of words covered by a matched window.
    - ``item_ids``: distinct IDs of the matched items, sorted as strings.
    - ``spans``: spans of consecutive matched words (``start:end`` in code points).

    Texts are scanned in full. Null or empty text has no words, in either input. Items with a null ID still match but
    are omitted from ``item_ids``. Duplicate items count once, while duplicate documents each keep their row. An empty
    benchmark matches nothing. A benchmark larger than ``max_benchmark_bytes`` is broadcast in batches, with one
    materialized pass per batch.
    """
    items = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    )
    *earlier_batches, last_batch = _split_benchmark(
        items.dropna(subset="text").distinct(), max_benchmark_bytes
    )
    text = col("document").getField(text_column)
    scanned_df = documents.select(
        struct("*").alias("document"),
        array().cast("array<string>").alias("item_ids"),
        array().cast(_SPANS_TYPE).alias("spans"),
    )
    with scratch_tables(documents.sparkSession, "contamination-passes") as store:
        for batch in earlier_batches:
            scanned_df = store(_with_matches(scanned_df, text, batch, width))
        scanned_df = _with_matches(scanned_df, text, last_batch, width)
        if earlier_batches:
            scanned_df = materialize(scanned_df, "contamination")
    return unpack_struct(
        scanned_df, "document", {name: col(name) for name in _CONTAMINATION_FIELDS}
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    width: int = WINDOW_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, or replace each matched span with a newline.

    The output has exactly the input columns. Uncontaminated rows, including those with null text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    packed_df = documents.select(
        struct("*").alias("original"), col(text_column).alias("text")
    )
    scanned_df = find_contamination(packed_df, benchmark, width)
    if remove == "documents":
        return unpack_struct(scanned_df.filter(col("n_hit") == 0), "original", {})
    cleaned_struct = col("original").withField(
        text_column, replace_spans(col("text"), col("spans"), "\n")
    )
    return unpack_struct(
        scanned_df.select(cleaned_struct.alias("original")), "original", {}
    )
