"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

Archives are ``(path, content)`` rows, as returned by ``read_archive_files``. The first pass indexes their records,
Spark finds duplicate payloads in that index, and the second pass rewrites each archive. Individual payloads are never
shuffled, and a task holds one Arrow batch of archives at a time.
"""

import gzip
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthcast.llm.arc import read_arc
from monthcast.llm.frames import broadcast_if_small, skew_safe_join, unpack_struct
from monthcast.llm.warc import WarcRecord, read_warc
from monthcast.storage import Folder, materialize, scratch_tables

# Maps output column names to WARC header fields.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_SUMMARY_SCHEMA = ", ".join(
    [*(f"{name} string" for name in _FIELDS), "http_head string", "payload_bytes long"]
)

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 400


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's files as ``(path, content)`` rows. Spark loads each in full, so it must be under 2 GB."""
    return spark.read.format("binaryFile").load(input_dir).select("path", "content")


def _map_archives(
    archives: DataFrame,
    generate_rows: Callable[..., Iterable[tuple]],
    ddl: str,
    *extra_columns: str,
) -> DataFrame:
    """Apply ``generate_rows(path, content, *extra_columns)`` to each archive, streaming size-bounded batches."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive in zip(*batch.columns):
                for row in generate_rows(*(value.as_py() for value in archive)):
                    rows.append(row)
                    buffered_bytes += _ROW_BYTES + sum(
                        [len(value) for value in row if isinstance(value, bytes)]
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), arrow_schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return archives.select(
        "path", coalesce("content", lit(b"")), *extra_columns
    ).mapInArrow(process_batches, schema)


def _summarize_record(record: WarcRecord) -> tuple:
    return (
        *map(record.fields.get, _FIELDS.values()),
        record.http_head.decode("latin-1"),
        len(record.payload),
    )


def index_arc(archives: DataFrame) -> DataFrame:
    """Return one row per ARC record, with its converted WARC metadata, and one row per unreadable byte range."""

    def generate_rows(path: str, content: bytes) -> Iterator[tuple]:
        for record in read_arc(content):
            warc_record = (
                WarcRecord.from_arc(record, path)
                if record.header
                else WarcRecord({}, b"", b"")
            )
            yield path, record.offset, record.fault, *_summarize_record(warc_record)

    return _map_archives(
        archives,
        generate_rows,
        f"path string, offset long, fault string, {_SUMMARY_SCHEMA}",
    )


def _to_gzip_members(archives: DataFrame, compression_level: int) -> DataFrame:
    """Serialize each record as a gzip member, ensure it ends in a zero byte, and strip that byte."""
    empty_member = gzip.compress(b"", mtime=0)

    def generate_rows(
        path: str, content: bytes, revisits: list[dict] | None
    ) -> Iterator[tuple]:
        originals = {
            revisit["record_id"]: revisit["original"] for revisit in revisits or []
        }
        for arc_record in read_arc(content):
            if arc_record.header:
                record = WarcRecord.from_arc(arc_record, path)
                if original := originals.get(record.fields["WARC-Record-ID"]):
                    record = record.as_revisit(**original)
                member = record.gzipped(compression_level)
                # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
                yield ((member + empty_member if member[-1] else member)[:-1],)

    return _map_archives(archives, generate_rows, "member binary", "revisits")


def _write_members(members: DataFrame, output_dir: str) -> None:
    """Write gzip members with Spark's text writer, using the line separator to restore the stripped zero byte.

    The text writer supports every file system that Spark does and commits a task's file only once it is complete.
    """
    members.select(col("member").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    folder = Folder(members.sparkSession, output_dir)
    for name in folder.names():
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def convert_arc_to_warc(
    archives: DataFrame,
    output_dir: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = 1,
    compression_level: int = 1,
) -> DataFrame:
    """Convert ARC archives to ``.warc.gz`` files in a new ``output_dir``, with one gzip member per record.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps its
    payload and the rest become revisit records. They are ranked by ``order_by``, an expression over the columns of
    ``index_arc``, with ties broken by record id. Payloads are compared as stored, without decoding transfer encodings.

    Returns ``(path, offset, fault)`` for every corrupt location. Truncated records are written and flagged, but
    excluded from deduplication. Null or empty content yields no records, and a null path is treated as an empty
    string. A duplicate archive is written twice with the same ids. Other columns are ignored, and empty input
    produces no records.
    """
    archives = archives.select(coalesce("path", lit("")).alias("path"), "content")
    with scratch_tables(archives.sparkSession, "arc-index") as store:
        index = store(index_arc(archives))
        responses = index.where(
            f"http_head != '' AND fault IS NULL AND payload_bytes >= {min_revisit_bytes:d}"
        )
        first_record = min_by(
            struct("record_id", "url", "date"), struct(order_by, "record_id")
        )
        payloads = responses.groupBy("payload_digest").agg(
            first_record.alias("original"), count("*").alias("n")
        )
        duplicates = skew_safe_join(
            responses,
            store(payloads.where("n > 1")),
            ["payload_digest"],
            spread_by="record_id",
        )
        revisits = store(
            duplicates.where("record_id != original.record_id")
            .groupBy("path")
            .agg(collect_set(struct("record_id", "original")).alias("revisits"))
        )
        with_revisits = archives.join(broadcast_if_small(revisits), "path", "left")
        _write_members(_to_gzip_members(with_revisits, compression_level), output_dir)
        return materialize(
            index.where("fault IS NOT NULL").select("path", "offset", "fault"),
            "arc-faults",
        )


def read_warc_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return one row per WARC record, with its main header fields, ``http_head``, ``payload`` and ``intact`` flag.

    If ``with_payload`` is false, ``payload`` is null. Revisits have no payload of their own; see ``resolve_revisits``.
    """

    def generate_rows(path: str, content: bytes) -> Iterator[tuple]:
        for record in read_warc(content):
            yield path, *_summarize_record(record), record.is_intact(), (
                record.payload if with_payload else None
            )

    return _map_archives(
        archives,
        generate_rows,
        f"path string, {_SUMMARY_SCHEMA}, intact boolean, payload binary",
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, or null for other records.

    ``records`` is scanned several times, so it should be materialized.
    """
    referenced_ids = (
        records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = records.join(referenced_ids, "record_id", "semi").dropDuplicates(
        ["record_id"]
    )
    lookup = originals.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    packed = records.select("refers_to", struct("*").alias("record"))
    resolved = skew_safe_join(
        packed,
        materialize(lookup, "originals"),
        ["refers_to"],
        "record.record_id",
        "left",
    )
    return unpack_struct(resolved, "record", {"original": col("original")})
