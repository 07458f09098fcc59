"""Shuffle records into equal-sized shards, using only built-in DataFrame functions.

The first pass partitions records by a seeded hash into buckets that fit in a task's memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation of all records, and shards
are equal-sized ranges of it. Each bucket is therefore written by the task that shuffled it, so records move only once.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from monthcast.llm.frames import unpack_struct

BUCKET_BYTES = 32 << 20

# Memory overhead per record: its row header and its entries in the permutation.
_OVERHEAD_BYTES = 256
_COPIES_PER_ROW = 4096


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text (zero for null), plus eight bytes for its id."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 8


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often a lambda inside ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def fisher_yates(swap_targets: Column) -> Column:
    """Permute ``0 .. n - 1`` by swapping element ``i`` with element ``swap_targets[i] <= i``, for descending ``i``.

    SQL arrays are immutable, and copying on every swap would be O(n^2), so the swaps are traced instead.
    Swap ``i`` reads two positions: ``swap_targets[i]``, whose value becomes final at ``i``, and ``i``, whose value
    moves to the target. A read returns the value last swapped into that position, or the position's index if there is
    none. Sorting the reads by position links each to the read it depends on, and pointer doubling resolves the links
    in O(n log n). ``swap_targets`` should be a precomputed column because it is referenced many times.
    """
    n = F.size(swap_targets)

    def build_read(position: Column, swap: Column, read_id: Column) -> Column:
        return struct(
            position.alias("place"), swap.alias("swap"), read_id.alias("number")
        )

    def build_links(reads: Column) -> Column:
        def link_to_source(read: Column, index: Column) -> Column:
            prior_read = get(reads, index + 1)
            source = when(
                prior_read["place"] == read["place"], n + prior_read["swap"]
            ).otherwise(read["number"])
            return struct(read["number"].alias("number"), source.alias("source"))

        return sort_array(transform(reads, link_to_source))["source"]

    target_reads = transform(
        swap_targets, lambda target, swap: build_read(target, swap, swap)
    )
    index_reads = transform(
        swap_targets, lambda _, swap: build_read(swap, swap, n + swap)
    )
    roots = aggregate(
        sequence(lit(0), ceil(log2(n))),
        _let(sort_array(concat(target_reads, index_reads)), build_links),
        lambda sources, _: transform(sources, lambda source: sources[source]),
    )
    return transform(
        F.slice(roots, 1, n),
        lambda root: when(root < n, swap_targets[root]).otherwise(root - n),
    )


def _number_duplicates(records: DataFrame) -> DataFrame:
    """Index each record's duplicates. To avoid skew, count them before the shuffle and repartition hot records."""
    chunk_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_ROW))
    copy_indices = sequence(
        "first_copy", least(col("first_copy") + _COPIES_PER_ROW, "count") - 1
    )
    chunks = (
        records.groupBy("record")
        .count()
        .withColumn("first_copy", explode(chunk_starts))
    )
    is_hot = col("count") > _COPIES_PER_ROW
    rebalanced = chunks.filter(~is_hot).unionByName(
        chunks.filter(is_hot).repartition("first_copy")
    )
    return rebalanced.select("record", explode(copy_indices).alias("copy"))


def _bucket_permutations(bucketed: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Return each bucket's global ``offset`` and its ``permutation``, computed in the task that holds the bucket."""
    # This unpartitioned window has only one row per second-pass task.
    offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    swaps = sequence(lit(0), col("count").cast("int") - 1)
    swap_targets = transform(
        swaps,
        lambda swap: pmod(xxhash64(lit(seed), "bucket", swap), swap + 1).cast("int"),
    )
    return (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("offset", offset)
        .repartitionById(n_buckets, "bucket")
        .withColumn("picks", swap_targets)
        .select("bucket", "offset", fisher_yates(col("picks")).alias("permutation"))
    )


def shuffle_into_shards(
    records: DataFrame,
    n_shards: int,
    seed: int = 0,
    size: Column | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Shuffle records, adding a zero-based ``shard`` and a consecutive zero-based ``slot`` within each shard.

    Shard sizes differ by at most one row. ``size`` estimates a record's bytes, by default from its ``text``. The
    result depends on the rows and arguments, but not on input order or partitioning. Each partition is sorted by
    shard and slot.

    All rows are kept, including those with nulls, and a long text only makes its bucket larger. Duplicate rows are
    shuffled independently; distinguishing them costs an extra shuffle, which is skipped if the ids are unique. With
    fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = text_size("text") if size is None else size
    n_rows, n_ids, n_bytes = records.select(
        count("*"), count_distinct(id_column), F.sum(size)
    ).first()
    n_buckets = max(
        n_shards, math.ceil(((n_bytes or 0) + n_rows * _OVERHEAD_BYTES) / bucket_bytes)
    )

    packed = records.select(struct("*").alias("record"))
    if n_ids == n_rows:
        keyed = packed.withColumn(
            "key", xxhash64(lit(seed), col("record").getField(id_column))
        )
    else:
        keyed = _number_duplicates(packed).withColumn(
            "key", xxhash64(lit(seed), to_json("record"), "copy")
        )
    bucketed = keyed.select(
        "record", "key", pmod("key", lit(n_buckets)).cast("int").alias("bucket")
    )

    index = row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    assigned = (
        bucketed.repartitionById(n_buckets, "bucket")
        .withColumn("index", index)
        # Force a sort-merge join: the planner estimates an array at a few bytes and would broadcast all permutations.
        .join(_bucket_permutations(bucketed, n_buckets, seed).hint("merge"), "bucket")
        .select(
            "record",
            (col("offset") + col("permutation")[col("index")]).alias("position"),
        )
        .withColumn("shard", expr(f"position * {n_shards} div {max(n_rows, 1)}"))
        .withColumn(
            "slot",
            expr(f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards}"),
        )
    )
    sharded = unpack_struct(
        assigned, "record", {"shard": col("shard").cast("int"), "slot": col("slot")}
    )
    return sharded.sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new directory and read it back.

    Each shard is a ``shard=N`` partition directory. Reading its Parquet files in name order yields rows in slot order.
    """
    sharded.write.partitionBy("shard").parquet(output_dir)
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(output_dir)
        .to(sharded.schema.toNullable())
    )
