"""Self-join documents on the Jaccard similarity of their word shingles, using MinHash LSH.

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. Nodes that match on a band of their MinHash signatures share an LSH *bucket* and become candidates.
3. Candidates are grouped into *families*, each partitioned into *blocks* of bounded size. A *block pair* is compared
   in one task, which receives only the nodes that have a candidate in the other block's family.
4. A first pass over the block pairs compares signatures incrementally and prunes node pairs that are unlikely to
   reach the threshold. A second pass fetches texts for the remaining nodes only and computes exact similarities.
5. The connected components of the resulting links are the near-duplicate classes.

Node pairs are never materialized as rows: a block pair returns one row per node. In a large family, the nodes very
close to its centre form a *core*. They are guaranteed to be linked to each other and skip pairwise comparison, so many
lightly edited copies take linear time. All other pairs in a family must be compared to count the links; that work is
quadratic in the family size, but is distributed across as many tasks as needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from monthcast.llm.components import connected_components
from monthcast.llm.frames import (
    broadcast_if_small,
    skew_safe_join,
    uniform,
    unpack_struct,
)
from monthcast.llm.minhash import VALUE_TYPE, SimilarityConfig, prune_pairs
from monthcast.llm.texts import map_texts
from monthcast.storage import Store, materialize, scratch_tables

# A hot bucket holds over 1 / MAX_HOT_BUCKETS of all entries, which bounds how many are broadcast (24 bytes each).
MAX_HOT_BUCKETS = 100_000


@dataclass(frozen=True)
class BlockSize:
    """Approximate number of texts and words per block. These limits bound per-task memory."""

    texts: int = 512
    words: int = 250_000

    def n_blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of nodes requires."""
        return ceil(
            greatest(count("*") / self.texts, F.sum("n_words") / self.words)
        ).alias("n_blocks")


def _block_index() -> Column:
    """Hash-partition a node into one of its group's ``n_blocks`` blocks."""
    return floor(uniform("node") * col("n_blocks"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute one MinHash sketch row per document."""
    sketch = map_texts(
        similarity.sketch, "digest binary, n_words long, signature binary", "text"
    )
    deduplicated = texts.groupBy("doc_id").agg(
        F.min(struct("text_hash", sketch.alias("sketch"))).alias("first")
    )
    return deduplicated.select("doc_id", "first.text_hash", "first.sketch.*")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, keyed by its smallest document id."""
    first = F.min(
        struct(col("doc_id").alias("node"), "text_hash", "n_words", "signature")
    )
    grouped = (
        sketches.filter("n_words > 0")
        .groupBy("digest")
        .agg(first.alias("first"), count("*").alias("n_copies"))
    )
    return grouped.select("digest", "first.*", "n_copies")


def _with_texts(nodes: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    joined = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(store(nodes)), ["node", "text_hash"]
    )
    return joined.dropDuplicates(["node"])


def _shared_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, block_size: BlockSize, store: Store
) -> DataFrame:
    """Return one row per ``node`` and shared LSH ``bucket``, with the bucket's ``size`` and ``smallest`` node.

    The few hot buckets are broadcast to avoid shuffling their entries. Each near-duplicate produces dozens of other
    buckets, so those always use a sort-merge join.
    """
    width = similarity.band_values * VALUE_TYPE.itemsize
    bands = [
        xxhash64(lit(n), substring("signature", n * width + 1, width))
        for n in range(similarity.n_bands)
    ]
    entries = nodes.select("node", explode(array(*bands)).alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("smallest")
    )
    shared_buckets = store(bucket_stats.filter("size > 1"))
    is_hot = col("size") > max(
        block_size.texts, nodes.count() * similarity.n_bands // MAX_HOT_BUCKETS
    )
    hot_buckets = broadcast(shared_buckets.filter(is_hot))
    non_skewed = entries.join(hot_buckets, "bucket", "anti").join(
        shared_buckets.filter(~is_hot).hint("merge"), "bucket"
    )
    return entries.join(hot_buckets, "bucket").unionByName(non_skewed)


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, block_size: BlockSize, store: Store
) -> DataFrame:
    """Return nodes that share a bucket, with their shared ``buckets`` and the smallest node in them as ``leader``.

    Oversized buckets take precedence when choosing the leader, so their nodes are grouped under few leaders.
    """
    leader = coalesce(
        F.min(when(col("size") > block_size.texts, col("smallest"))), F.min("smallest")
    )
    return (
        _shared_buckets(nodes, similarity, block_size, store)
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), leader.alias("leader"))
        .join(nodes.drop("digest"), "node")
    )


def _with_cores(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: BlockSize,
    store: Store,
) -> DataFrame:
    """Add the ``in_core`` flag and replace each core node's ``leader`` with the hash of the core's centre."""
    large_groups = store(
        candidates.groupBy("leader").agg(block_size.n_blocks()).filter("n_blocks > 1")
    )
    if large_groups.isEmpty():
        return candidates.withColumn("in_core", lit(False))

    def compute_centre(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "leader": block["leader"][:1],
                "centre": [similarity.centre(block["text"].combine_chunks())],
            }
        )

    members = skew_safe_join(
        candidates.select("node", "text_hash", "leader"),
        large_groups,
        ["leader"],
        spread_by="node",
    )
    members = store(_with_texts(members, texts, store))
    first_blocks = members.filter(_block_index() == 0)
    centres = store(
        first_blocks.groupBy("leader").applyInArrow(
            compute_centre, "leader long, centre binary"
        )
    )
    cores = (
        skew_safe_join(members, centres, ["leader"], spread_by="node")
        .filter(map_texts(similarity.near_centre, "boolean", "text", col("centre")))
        .select("node", xxhash64("centre").alias("core"))
    )
    core_columns = {
        "leader": coalesce("core", "leader"),
        "in_core": col("core").isNotNull(),
    }
    return store(candidates.join(cores, "node", "left").withColumns(core_columns))


def _assign_blocks(
    candidates: DataFrame, block_size: BlockSize, store: Store
) -> DataFrame:
    """Add each node's ``family`` and ``block``, plus the family's smallest node and document count."""
    keys = ["leader", "in_core"]
    aggregates = (
        block_size.n_blocks(),
        F.min("node").alias("root"),
        F.sum("n_copies").alias("family_copies"),
    )
    members = skew_safe_join(
        candidates,
        store(candidates.groupBy(keys).agg(*aggregates)),
        keys,
        spread_by="node",
    )
    family = struct(*keys, "n_blocks")
    return members.withColumns(
        {"family": family, "block": xxhash64(family, _block_index())}
    )


def _build_block_pairs(members: DataFrame, store: Store) -> DataFrame:
    """Return ``(low_block, high_block, node)`` rows for nodes in one block that may have a candidate in the other."""
    entries = members.select(
        "node", "family", "block", explode("buckets").alias("bucket")
    )
    mixed_buckets = (
        entries.groupBy("bucket")
        .agg(collect_set("family").alias("families"))
        .filter(size("families") > 1)
    )
    cross_family = (
        skew_safe_join(entries, store(mixed_buckets), ["bucket"], spread_by="node")
        .groupBy("node", "family", "block")
        .agg(
            array_except(flatten(collect_list("families")), array("family")).alias(
                "families"
            )
        )
        .select("node", "block", explode("families"))
    )
    probes = (
        members.filter(~col("in_core"))
        .select("node", "block", "family")
        .union(cross_family)
    )
    other_block = xxhash64("family", "part")
    return probes.withColumn(
        "part", explode(sequence(lit(0), col("family.n_blocks") - 1))
    ).select(
        least("block", other_block).alias("low_block"),
        greatest("block", other_block).alias("high_block"),
        "node",
    )


def _group_by_block_pair(block_pairs: DataFrame, nodes: DataFrame) -> GroupedData:
    return block_pairs.join(nodes, "node").groupBy("low_block", "high_block")


def _pair_mask(block_pair: pa.Table) -> np.ndarray:
    """Return a mask of node pairs to compare. Nodes in the same block are compared only in that block's self-pair."""
    side_ids = block_pair[
        "node" if block_pair["low_block"][0] == block_pair["high_block"][0] else "block"
    ].to_numpy()
    return side_ids[:, None] != side_ids


def _prune_block_pairs(
    block_pairs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter ``block_pairs`` to nodes in at least one pair that passes signature pruning."""
    steps = similarity.pruning_steps()

    def prune_group(group: pa.Table) -> pa.Table:
        signatures = np.frombuffer(
            b"".join(group["signature"].to_numpy()), VALUE_TYPE
        ).reshape(len(group), -1)
        pairs = prune_pairs(signatures, *np.nonzero(np.triu(_pair_mask(group))), steps)
        return group.select(["low_block", "high_block", "node"]).take(
            np.union1d(*pairs)
        )

    schema = "low_block long, high_block long, node long"
    return _group_by_block_pair(
        block_pairs, members.select("node", "block", "signature")
    ).applyInArrow(prune_group, schema)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the smallest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify_links(
    block_pairs: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare texts exactly and return each linked node's linked-document count and component root per block pair."""

    def verify_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group["node"].to_numpy()
        n_copies = group["n_copies"].to_numpy()
        adjacency = _pair_mask(group) & (
            similarity.exact(group["text"].combine_chunks()) >= similarity.threshold
        )
        links = pa.table(
            {
                "node": nodes,
                "root": nodes[_component_roots(adjacency)],
                "n_links": adjacency @ n_copies,
            }
        )
        return links.filter(adjacency.any(axis=1))

    return _group_by_block_pair(block_pairs, node_texts).applyInArrow(
        verify_group, "node long, root long, n_links long"
    )


def _find_links(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: BlockSize,
    store: Store,
) -> DataFrame:
    """Return ``(node, root, n_links)`` edges connecting each node to its class, with partial link counts to sum."""
    candidates = store(_find_candidates(nodes, similarity, block_size, store))
    members = _assign_blocks(
        _with_cores(candidates, texts, similarity, block_size, store), block_size, store
    )
    block_pairs = store(
        _prune_block_pairs(_build_block_pairs(members, store), members, similarity)
    )
    nodes_to_verify = members.select("node", "text_hash", "block", "n_copies").join(
        block_pairs, "node", "semi"
    )
    core_links = members.filter("in_core").select(
        "node", "root", col("family_copies") - col("n_copies")
    )
    return _verify_links(
        block_pairs, _with_texts(nodes_to_verify, texts, store), similarity
    ).union(core_links)


def _assign_classes(
    texts: DataFrame, similarity: SimilarityConfig, block_size: BlockSize, store: Store
) -> DataFrame:
    texts = texts.dropna(subset="doc_id").withColumn("text_hash", xxhash64("text"))
    sketches = store(_compute_sketches(texts, similarity))
    nodes = store(_deduplicate_sketches(sketches))
    links = store(_find_links(nodes, texts, similarity, block_size, store))
    linked_nodes = store(
        nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root"), store), "node", "left")
        .filter("n_copies > 1 OR n_links > 0")
        .select(
            "digest",
            coalesce("component", "node").alias("class_id"),
            "n_copies",
            "n_links",
        )
    )
    joined = skew_safe_join(
        sketches.select("doc_id", "digest"),
        linked_nodes,
        ["digest"],
        spread_by="doc_id",
        how="left",
    )
    return joined.fillna({"n_copies": 1, "n_links": 0}).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        (col("n_links") + col("n_copies") - 1).alias("n_links"),
        "n_copies",
    )


def _select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )


def jaccard_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return one row per integer id, materialized to a new table on shared storage.

    ``class_id`` is the smallest ``doc_id`` in the connected component. ``n_links`` counts the other documents that
    meet the similarity threshold. ``n_copies`` counts documents with an identical shingle set, including this one.

    Texts are compared in full, and the threshold is inclusive. Null texts and texts without words have no links.
    Rows with a null id are dropped. Rows with the same id are treated as one document, represented by the text with
    the smallest hash. Other columns are ignored. Empty input yields empty output.
    """
    with scratch_tables(documents.sparkSession, "jaccard-join") as store:
        classes = _assign_classes(
            _select_id_and_text(documents, id_column, text_column),
            similarity,
            block_size,
            store,
        )
        return materialize(classes, "jaccard-classes")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_classes`` class, preserving the input columns.

    Rows with the same id are deduplicated to the one with the smallest text hash. All rows with a null id are kept.
    """
    texts = _select_id_and_text(documents, id_column, text_column)
    with scratch_tables(documents.sparkSession, "jaccard-join") as store:
        classes = _assign_classes(texts, similarity, block_size, store)
        doc_stats = classes.join(
            texts.groupBy("doc_id").agg(count("*").alias("n_rows")), "doc_id"
        )
        duplicates = doc_stats.filter("class_id != doc_id OR n_rows > 1").selectExpr(
            "doc_id", "class_id = doc_id stays"
        )
        duplicates = materialize(duplicates, "near-copies")

    packed = documents.select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("document")
    )
    text_hash = xxhash64(col("document").getField(text_column))
    deduplicated = skew_safe_join(
        packed, duplicates, ["doc_id"], spread_by=text_hash, how="anti", narrow=False
    )
    if not (duplicate_ids := duplicates.filter("stays")).isEmpty():
        duplicate_rows = skew_safe_join(
            packed,
            duplicate_ids,
            ["doc_id"],
            spread_by=text_hash,
            how="semi",
            narrow=False,
        )
        canonical_row = min_by("document", struct(text_hash, to_json("document")))
        deduplicated = deduplicated.unionByName(
            duplicate_rows.groupBy("doc_id").agg(canonical_row.alias("document"))
        )
    return unpack_struct(deduplicated, "document", {})
