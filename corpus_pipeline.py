"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
directory containing the labelled documents and the benchmark. Every stage except the last preserves the input
columns, including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from monthcast.llm.decontamination import decontaminate
from monthcast.llm.frames import unpack_struct
from monthcast.llm.jaccard_join import drop_near_duplicates
from monthcast.llm.jobs import N_SHARDS, quality_model
from monthcast.llm.mixing import mix_sources
from monthcast.llm.quality_classifier import filter_by_quality
from monthcast.llm.sharding import shuffle_into_shards, write_shards
from monthcast.llm.tables import CorpusTables
from monthcast.storage import new_temp_path, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null and empty texts are also dropped, unless the training data labels such texts as good.
    """
    return filter_by_quality(docs, quality_model(CorpusTables(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per group.

    Rows with no words or a null ID are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, CorpusTables(spark, sf_dir).benchmark)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    A null source is treated as its own group.
    """
    mixed_df = mix_sources(
        docs.select("doc_id", "source", "text", struct("*").alias("original"))
    )
    return unpack_struct(mixed_df, "original", {})


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique ``(shard, slot)`` pair to every row, including duplicates."""
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", balance_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the shards, and read them back.

    Intermediate results are materialized as Parquet on shared storage. Only the final shards are retained.
    """
    docs = CorpusTables(spark, sf_dir).documents
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return write_shards(
            final_stage(spark, docs, sf_dir),
            output_dir or new_temp_path(spark, "shards"),
        )
