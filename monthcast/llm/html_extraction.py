"""Extract the main text of web pages by splitting them into blocks and classifying each with a decision tree."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    split,
    xxhash64,
)

from monthcast.llm.arrays import lengths_to_offsets, to_numpy
from monthcast.llm.decision_tree import Tree, tree_to_column, fit_tree
from monthcast.llm.html_blocks import FEATURES, extract_block_features
from monthcast.llm.texts import map_texts


def _extract_blocks_batch(pages: pa.Array) -> pa.ListArray:
    page_blocks = [extract_block_features(page) for page in to_numpy(pages)]
    texts = pa.array(
        [text for blocks in page_blocks for text, _ in blocks], pa.string()
    )
    matrix = np.array(
        [features for blocks in page_blocks for _, features in blocks], np.float64
    )
    features = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), matrix.ravel()
    )
    offsets = lengths_to_offsets([len(blocks) for blocks in page_blocks]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([texts, features], ["text", "features"])
    )


def text_blocks(html: Column | str) -> Column:
    """Parse a page into an ordered array of ``(text, features)`` blocks, with features ordered as in ``FEATURES``."""
    return map_texts(
        _extract_blocks_batch,
        "array<struct<text: string, features: array<double>>>",
        html,
    )


def train_block_tree(
    labelled_pages: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 10,
    leaf_cost: float = 12,
) -> Tree:
    """Fit the tree on ``(html, main_text)`` rows. A block is labelled positive if it matches a line of ``main_text``.

    Training uses a deterministic sample of at most ``max_blocks`` blocks. A null ``main_text`` indicates a
    page without an article. If the training set is empty, the tree classifies every block as main text.
    """
    is_main = coalesce(
        array_contains(split("main_text", "\n"), col("text")), lit(False)
    )
    blocks = labelled_pages.select("main_text", inline(text_blocks("html")))
    examples = blocks.select(
        xxhash64("text", "features").alias("draw"), "features", is_main.alias("is_main")
    )
    sample = examples.orderBy(*examples.columns).limit(max_blocks).toArrow()
    features = to_numpy(sample["features"].combine_chunks().flatten()).reshape(
        -1, len(FEATURES)
    )
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, leaf_cost)


def extract_main_text(
    pages: DataFrame, tree: Tree, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main text, one per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. ``<br>`` ends a block.
    Scripts, styles, comments and hidden elements are excluded. Long or malformed pages are parsed in full.
    Null or empty pages, and pages without an article, yield an empty string. Rows are processed independently,
    with no deduplication or shuffle. An existing ``text`` column is overwritten. Empty input yields empty output.
    """
    main_blocks = F.filter(
        text_blocks(html_column),
        lambda block: tree_to_column(tree, block["features"].getItem),
    )
    return pages.withColumn("text", array_join(main_blocks["text"], "\n"))
