"""Run a streaming job over a directory of fact files."""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from monthcast.sources.tables import FACT_SCHEMA, Tables
from monthcast.storage import Folder

# Maximum rows per replayed file, and per core in each micro-batch.
MAX_FILE_ROWS = 1_000_000
MIN_REPLAY_BATCHES = 3


class StreamJob(Protocol):
    """A streaming job that stores all its tables under ``path``."""

    path: str

    def prepare(self, facts: DataFrame) -> DataFrame:
        """Apply row-level transformations. These run in the streaming plan, so they can still prune the file scan."""

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Update the tables with one prepared micro-batch. Must be idempotent."""


def start_stream(
    spark: SparkSession,
    source_dir: str,
    job: StreamJob,
    files_per_batch: int,
    every: str | None = None,
) -> StreamingQuery:
    """Stream ``source_dir`` at a trigger interval such as ``"5 minutes"``, or process available files and stop.

    The checkpoint is stored alongside the job's tables because their batch IDs must stay in sync. For the same
    reason, a job's ``source_dir`` must never change.
    """
    facts = (
        spark.readStream.schema(FACT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = job.prepare(facts).writeStream.foreachBatch(job.apply)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{job.path}/checkpoint")


@contextmanager
def _stage_new_files(tables: Tables, landing: Folder) -> Iterator[int]:
    """Split new fact files into a new subdirectory of ``landing`` and yield the number of files per batch.

    The subdirectory is published atomically with a manifest of its source files. The staged facts are deleted once
    the ``with`` block has streamed them; if it is interrupted, they are retained for the next run.
    """
    spark = tables.spark
    cores = spark.sparkContext.defaultParallelism
    staged_sources = {
        source
        for name in landing.names()
        for source in json.loads(landing.read_text(f"{name}/sources.json"))
    }
    new_sources = sorted(set(tables.facts.inputFiles()) - staged_sources)
    if landing.names() and not new_sources:
        yield cores
        return

    facts = spark.read.schema(FACT_SCHEMA).parquet(*map(unquote, new_sources))
    name = uuid.uuid4().hex
    rows_per_file = min(
        math.ceil(facts.count() / (MIN_REPLAY_BATCHES * cores)), MAX_FILE_ROWS
    )
    facts.write.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{landing.path}/_{name}/facts"
    )
    landing.create_text(f"_{name}/sources.json", json.dumps(new_sources))
    landing.rename(f"_{name}", f"delivery-{name}")
    staging_dir = Folder(spark, f"{landing.path}/delivery-{name}/facts")
    yield min(
        math.ceil(len(staging_dir.names()) / MIN_REPLAY_BATCHES),
        cores * MAX_FILE_ROWS // max(rows_per_file, 1),
    )
    staging_dir.discard()


def replay_facts(tables: Tables, job: StreamJob) -> None:
    """Replay a stored fact table through a job in several bounded micro-batches, regardless of its file layout.

    Later calls resume from the checkpoint and pick up new files. If the table's files are already batch-sized,
    they do not need splitting: stream them in place with ``start_stream``.
    """
    landing = Folder(tables.spark, f"{job.path}/landing")
    with _stage_new_files(tables, landing) as files_per_batch:
        start_stream(
            tables.spark, f"{landing.path}/delivery-*/facts", job, files_per_batch
        ).awaitTermination()
