"""Utilities for working folders and small files on shared cluster storage."""

import json
import logging
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

Store = Callable[[DataFrame], DataFrame]


class Folder:
    """A folder on any file system accessible through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, purpose: str) -> Iterator[str]:
        """Yield a unique temporary folder path and delete the folder on exit."""
        folder = cls(spark, new_temp_path(spark, purpose))
        try:
            yield folder.path
        finally:
            folder.discard()

    def discard(self) -> None:
        """Delete the folder recursively. Use only on a randomly named folder that the caller just created."""
        self._fs.delete(self._root, True)

    def names(self) -> list[str]:
        """List entry names, excluding those Spark treats as hidden. Return an empty list if the folder is missing."""
        if not self._fs.isDirectory(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if another writer has already created it."""
        temp_name = f"_{uuid.uuid4().hex}"
        temp_path = self._hadoop_path(self._root, temp_name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        try:
            if (
                uri := self._fs.makeQualified(self._root).toUri()
            ).getScheme() == "file":
                # A local rename would overwrite a concurrent writer's file; a hard link fails if the target exists.
                os.link(f"{uri.getPath()}/{temp_name}", f"{uri.getPath()}/{name}")
            else:
                self.rename(temp_name, name)
        finally:
            self._fs.delete(temp_path, False)

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(
            self._hadoop_path(self._root, name), self._hadoop_path(self._root, new_name)
        ):
            raise (FileExistsError if self.holds(new_name) else OSError)(
                f"could not create {self.path}/{new_name}"
            )

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must be on the same file system and must not exist."""
        target = self._hadoop_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._root, target):
            raise OSError(f"could not move {self.path} to {path}")


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="monthcast-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, for jobs with no configured output folder."""
    return (
        f"{get_shared_root(spark).rstrip('/')}/monthcast/{purpose}-{uuid.uuid4().hex}"
    )


def next_run_folder(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    """Return the path of the next ``run-NNNN`` subfolder, so that reruns can share one ``output_dir``."""
    folder = Folder(spark, output_dir or new_temp_path(spark, purpose))
    run_numbers = [
        int(match[1])
        for name in folder.names()
        if (match := re.fullmatch("run-([0-9]+)", name))
    ]
    return f"{folder.path}/run-{max(run_numbers, default=0) + 1:04d}"


def write_report(
    spark: SparkSession, folder: str, name: str, metrics: Mapping[str, object]
) -> None:
    """Log run metrics and write them to a new JSON file."""
    logger.info("%s/%s: %s", folder, name, metrics)
    Folder(spark, folder).create_text(name, json.dumps(metrics, indent=2, default=str))


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage by writing the DataFrame to shared storage and reading it back.

    Unlike a cache, the stored table survives executor loss and gives the planner accurate size statistics.
    """
    return _write_and_read(rows, new_temp_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""
    with Folder.scratch(spark, purpose) as path:
        yield lambda rows: _write_and_read(rows, f"{path}/{uuid.uuid4().hex}")


@contextmanager
def scratch_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary table that is deleted on exit."""
    with Folder.scratch(rows.sparkSession, purpose) as path:
        yield _write_and_read(rows, path)
