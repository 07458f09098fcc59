"""Shared DataFrame utilities for the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftrightunsigned,
    size,
    substr,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from monthcast.llm.arrays import to_numpy
from monthcast.operators.frames import fits_broadcast

# Maximum broadcast size worth the memory cost when it avoids shuffling full texts.
MAX_BROADCAST_BYTES = 48 << 20
# Narrow rows are cheap to shuffle, so their broadcast threshold is only this fraction of the maximum.
NARROW_BROADCAST_FRACTION = 1 / 12

# Number of salt values used to distribute a hot key across tasks.
SALT_BUCKETS = 1024


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})


def unpack_struct(
    df: DataFrame, struct_column: str, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Select the fields of ``struct_column``, then ``extra_columns``, which take precedence on a name collision."""
    field_names = [
        name
        for name in df.schema[struct_column].dataType.names
        if name.lower() not in extra_columns
    ]
    field_columns = (
        col(struct_column).getField(name).alias(name) for name in field_names
    )
    return df.select(
        *field_columns, *(column.alias(name) for name, column in extra_columns.items())
    )


def is_broadcastable(table: DataFrame, size_fraction: float = 1.0) -> bool:
    """Check whether a materialized table's row count and byte size are within the broadcast limits."""
    if not fits_broadcast(table.count()):
        return False
    n_bytes = table.select(F.sum(octet_length(to_json(F.struct("*"))))).first()[0] or 0
    return n_bytes <= size_fraction * MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if is_broadcastable(table) else table


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join on keys salted by a hash of ``spread_by``, replicating ``table`` rows only for salts present in ``df``."""
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(SALT_BUCKETS)))
    replicated_df = salted_df.select(*keys, "salt").distinct().join(table, [*keys])
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    narrow: bool = True,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a materialized ``table`` with few rows per key.

    Broadcasts small tables and falls back to ``salted_join``. ``narrow=False`` raises the broadcast threshold.
    """
    if is_broadcastable(table, NARROW_BROADCAST_FRACTION if narrow else 1.0):
        return df.join(broadcast(table), [*keys], how)
    return salted_join(df, table, keys, spread_by, how)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def fit_on_sample(
    examples: DataFrame,
    fit: Callable[[pa.Array, np.ndarray], object],
    sample_rate: Column | float,
    max_texts: int,
    max_chars: int,
    seed: int,
) -> dict[str, object]:
    """Run ``fit(texts, labels)`` on a deterministic sample of ``(doc_id, text, label)`` and return the model's fields.

    Rows are sampled with probability ``sample_rate``, excluding texts longer than ``max_chars``. At most ``max_texts``
    are used, in random order. Training runs in a single task, and only the model is collected to the driver.
    """
    text = coalesce(make_valid_utf8("text"), lit(""))
    scored_df = examples.select(
        (uniform(lit(seed), "doc_id") / sample_rate).alias("draw"),
        text.alias("text"),
        "label",
    )
    eligible_df = scored_df.filter((col("draw") < 1) & (length("text") <= max_chars))
    sample_df = eligible_df.distinct().orderBy("draw", "text", "label").limit(max_texts)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            batch = pa.concat_batches(batch_list)
            yield pa.record_batch(
                {
                    "model": [
                        pickle.dumps(vars(fit(batch["text"], to_numpy(batch["label"]))))
                    ]
                }
            )

    model_rows = (
        sample_df.coalesce(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else vars(fit(pa.array([], pa.string()), np.array([], int)))
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each ``start:end`` span with ``replacement``. The spans must be sorted and must not overlap."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    segments = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    return when(size(spans) > 0, array_join(segments, replacement)).otherwise(text)
