"""Atomic replacement of Parquet partitions using staged writes and a commit log.

Spark's overwrite deletes old files before the new ones are in place, so a concurrent read or a crash can expose a
partial table. It also cannot clear a partition that has no new rows. Here, every write is staged in a new directory
and becomes visible only when a small commit file references it::

    <path>/data/<write_id>/table_part=<partition>/*.parquet
    <path>/commits/<number>.json

Each commit is a full table manifest, so opening the table reads one file. Only one writer can create a given commit
number, and the others retry. As with streaming checkpoints, this requires a file system with atomic rename. Files are
never deleted, so readers keep a consistent snapshot of the version they opened.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from monthcast.operators.frames import empty_frame
from monthcast.storage import Folder

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"

PartitionEntries = dict[str, dict]


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    name: str
    partitions: frozenset[str]
    schema: StructType


@dataclass(frozen=True)
class Version:
    """A commit: the write ID (``draft``) and ``rank`` of each non-empty partition, and the highest rank so far.

    Ranks are run timestamps or batch IDs. They prevent a slow or retried writer from overwriting newer data.
    """

    number: int = 0
    rank: int = -1
    schema: dict | None = None
    entries: PartitionEntries = field(default_factory=dict)

    def rank_of(self, partition: str) -> int:
        return self.entries[partition]["rank"] if partition in self.entries else -1


def _partition_path(partition: str, entry: dict) -> str:
    return f"data/{entry['draft']}/{_PARTITION_COLUMN}={partition}"


class VersionedTable:
    """A Parquet table with atomic, versioned commits.

    ``partition_expr`` must evaluate to a path-safe string. If it is omitted, the table has a single partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_expr: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self._partition = partition_expr
        self._commits = Folder(spark, f"{path}/commits")
        self._latest = Version()

    def stage(self, df: DataFrame, partition_expr: Column | None = None) -> StagedWrite:
        """Write data without committing it. ``partition_expr`` overrides the table's partition expression."""
        write_id = uuid.uuid4().hex
        staging_dir = Folder(self.spark, f"{self.path}/data/{write_id}")
        partition_expr = next(
            expr
            for expr in (partition_expr, self._partition, lit(_DEFAULT_PARTITION))
            if expr is not None
        )
        keyed_df = df.select("*", partition_expr.alias(_PARTITION_COLUMN))
        keyed_df.write.partitionBy(_PARTITION_COLUMN).parquet(staging_dir.path)
        return StagedWrite(
            write_id,
            frozenset(child.partition("=")[2] for child in staging_dir.names()),
            df.schema,
        )

    def publish(
        self,
        staged: StagedWrite,
        partitions: Collection[str] | None = None,
        rank: int = 0,
        based_on: Version | None = None,
    ) -> bool:
        """Commit a staged write to ``partitions`` (by default, those it contains), clearing any with no staged rows.

        Return ``False`` without committing if any target partition has a higher rank or has changed since ``based_on``.
        """
        if partitions is None:
            partitions = (
                [_DEFAULT_PARTITION] if self._partition is None else staged.partitions
            )

        def swap_partitions(current: Version) -> PartitionEntries | None:
            expected = (based_on or current).entries
            if any(
                current.rank_of(key) > rank
                or current.entries.get(key) != expected.get(key)
                for key in partitions
            ):
                return None
            unchanged = {
                key: entry
                for key, entry in current.entries.items()
                if key not in partitions
            }
            return unchanged | {
                key: {"draft": staged.name, "rank": rank}
                for key in partitions
                if key in staged.partitions
            }

        return self.commit(swap_partitions, staged.schema.jsonValue(), rank)

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, rank: int = 0
    ) -> bool:
        return self.publish(self.stage(df), partitions, rank)

    def commit(
        self,
        update_fn: Callable[[Version], PartitionEntries | None],
        schema: dict | None,
        rank: int = 0,
    ) -> bool:
        """Apply ``update_fn`` to the latest version and commit, retrying on conflict. Abort if it returns ``None``."""
        while (entries := update_fn(current := self.version())) is not None:
            next_version = Version(
                current.number + 1, max(current.rank, rank), schema, entries
            )
            try:
                self._commits.create_text(
                    f"{next_version.number}.json", json.dumps(asdict(next_version))
                )
            except FileExistsError:
                continue
            return True
        return False

    def version(self, before: int | None = None) -> Version:
        """Return the latest version or, if ``before`` is given, the latest version with a lower rank."""
        version = self._latest
        number, step = version.number, 1
        while step:
            exists = self._commits.holds(f"{number + step}.json")
            number, step = (number + step, step * 2) if exists else (number, step // 2)
        if number > version.number:
            version = self._latest = self._load(number)
        while before is not None and version.rank >= before:
            version = self._load(version.number - 1)
        return version

    def partitions(self, version: Version | None = None) -> dict[str, str]:
        """Map each non-empty partition to its path."""
        return {
            key: self._locate(key, entry)
            for key, entry in (version or self.version()).entries.items()
        }

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: Version | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the committed rows. A table that was never written reads as empty if ``schema`` is given."""
        version = version or self.version()
        if schema is None:
            if version.schema is None:
                raise FileNotFoundError(f"nothing has been published to {self.path}")
            schema = StructType.fromJson(version.schema)
        partition_paths = self.partitions(version)
        paths = [
            path
            for key, path in partition_paths.items()
            if partitions is None or key in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def move_to(self, target: "VersionedTable", partitions: Collection[str]) -> None:
        """Move partitions and their files to a table on the same file system. A retry completes an interrupted move.

        ``target`` first registers the partitions at their current location, so they are always fully readable from
        at least one of the two tables.
        """
        source_version = self.version()
        linked_entries = {
            key: source_version.entries[key] | {"origin": self.path}
            for key in partitions
        }
        target.commit(
            lambda current: current.entries | linked_entries, source_version.schema
        )
        pending_entries = {
            key: {"draft": entry["draft"], "rank": entry["rank"]}
            for key, entry in target.version().entries.items()
            if entry.get("origin") == self.path
        }
        self.commit(
            lambda current: {
                key: entry
                for key, entry in current.entries.items()
                if entry != pending_entries.get(key)
            },
            source_version.schema,
        )
        for key, entry in pending_entries.items():
            if Folder(self.spark, self.path).holds(
                relative_path := _partition_path(key, entry)
            ):
                Folder(self.spark, f"{self.path}/{relative_path}").move_to(
                    f"{target.path}/{relative_path}"
                )
        target.commit(
            lambda current: current.entries | pending_entries, source_version.schema
        )

    def superseded_folders(self) -> list[str]:
        """List directories superseded by later commits, for retention cleanup. This reads every commit."""
        latest = self.version()
        root = Folder(self.spark, self.path)
        previous_paths = {
            _partition_path(*item)
            for version in map(self._load, range(latest.number))
            for item in version.entries.items()
        }
        superseded_paths = previous_paths - {
            _partition_path(*item) for item in latest.entries.items()
        }
        return sorted(
            f"{self.path}/{relative_path}"
            for relative_path in superseded_paths
            if root.holds(relative_path)
        )

    def _locate(self, partition: str, entry: dict) -> str:
        relative_path = _partition_path(partition, entry)
        is_move_pending = "origin" in entry and not Folder(self.spark, self.path).holds(
            relative_path
        )
        return f"{entry['origin'] if is_move_pending else self.path}/{relative_path}"

    def _load(self, number: int) -> Version:
        return (
            Version(**json.loads(self._commits.read_text(f"{number}.json")))
            if number
            else Version()
        )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a whole table and read it back. Publishing to the same path again is safe.

    The result contains the rows written by this call, even if another call has since replaced them.
    """
    table = VersionedTable(df.sparkSession, path)
    staged = table.stage(df)
    table.publish(staged)
    return table.read(
        None,
        Version(entries=dict.fromkeys(staged.partitions, {"draft": staged.name})),
        df.schema,
    )
