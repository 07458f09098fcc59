"""Test that ARC content round-trips through WARC byte for byte. All captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from monthcast.llm import frames
from monthcast.llm.arc import read_arc
from monthcast.llm.warc import WarcRecord, read_warc
from monthcast.llm.web_archives import (
    read_archive_files,
    convert_arc_to_warc,
    read_warc_records,
    resolve_revisits,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, rows_of

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
# A payload that looks like the start of another ARC or WARC record.
ADVERSARIAL_PAYLOAD = b"\nhttp://b.example/ 192.0.2.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\x00\xff\x1f\x8b"


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19970203040506",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_header(version: int = 1) -> bytes:
    description = f"{version} 0 test\nURL IP-address ...\n".encode()
    return make_arc_record(
        "filedesc://crawl.arc", description, version, kind="text/plain"
    )


def run_conversion(
    spark, archives_df, output_dir: Path, **options
) -> tuple[list[dict], list[dict]]:
    errors_df = convert_arc_to_warc(archives_df, str(output_dir), **options)
    records_df = resolve_revisits(
        read_warc_records(read_archive_files(spark, str(output_dir))),
        ["url", "payload"],
    )
    return rows_of(records_df), rows_of(errors_df)


@pytest.mark.parametrize("version", [1, 2])
def test_parses_record_headers_for_each_arc_version(version):
    content = make_arc_record(
        "http://a.example/a b",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        version,
        "199702030405",
        "text/html; a=b",
    )
    _, capture = read_arc(make_arc_header(version) + content)
    assert capture.header["content_type"] == "text/html; a=b" and (
        "status" in capture.header
    ) == (version == 2)
    assert (capture.offset, capture.block, capture.fault) == (
        len(make_arc_header(version)),
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        None,
    )

    [warc_record] = read_warc(WarcRecord.from_arc(capture, "crawl.arc").gzipped(1))
    assert (warc_record.http_head, warc_record.payload) == (
        HTTP_HEADER,
        ADVERSARIAL_PAYLOAD,
    ) and warc_record.is_intact()
    assert not WarcRecord(
        warc_record.fields, HTTP_HEADER, ADVERSARIAL_PAYLOAD[::-1]
    ).is_intact()
    expected = {
        "WARC-Type": "response",
        "WARC-Date": "1997-02-03T04:05:00Z",
        "WARC-Target-URI": "http://a.example/a%20b",
        "WARC-IP-Address": "192.0.2.7",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()}",
    }
    assert warc_record.fields.items() >= expected.items()


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_converts_both_arc_versions_and_deduplicates_payloads(
    spark, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    duplicate_records = [
        make_arc_record(f"http://copy.example/{i}", HTTP_HEADER + ADVERSARIAL_PAYLOAD)
        for i in range(200)
    ]
    v2_records = [
        make_arc_record(
            "http://first.example/",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            2,
            "19960101000000",
        ),
        *(
            make_arc_record(f"http://empty.example/{i}", HTTP_HEADER, 2)
            for i in range(2)
        ),
        make_arc_record("dns:a.example", b"192.0.2.7", 2, kind="text/dns"),
        make_arc_record("ftp://a.example/file", ADVERSARIAL_PAYLOAD, 2, kind="no-type"),
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(
        b"".join([make_arc_header(), *duplicate_records])
    )
    (tmp_path / "arc" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_arc_header(2), *v2_records]))
    )
    records, errors = run_conversion(
        spark, read_archive_files(spark, f"{tmp_path}/arc"), tmp_path / "warc"
    )

    assert (
        not errors
        and all(row["intact"] for row in records)
        and len({row["record_id"] for row in records}) == 207
    )
    revisits = [row for row in records if row["record_type"] == "revisit"]
    assert [row["original"] for row in revisits] == [
        {"url": "http://first.example/", "payload": ADVERSARIAL_PAYLOAD}
    ] * 200
    assert {(row["http_head"], row["payload"]) for row in revisits} == {
        (HTTP_HEADER.decode(), b"")
    }
    full_records = [row for row in records if row["url"] and not row["original"]]
    assert {
        (row["url"], row["record_type"], row["payload"]) for row in full_records
    } == {
        ("http://first.example/", "response", ADVERSARIAL_PAYLOAD),
        ("http://empty.example/0", "response", b""),
        ("http://empty.example/1", "response", b""),
        ("dns:a.example", "response", b"192.0.2.7"),
        ("ftp://a.example/file", "resource", ADVERSARIAL_PAYLOAD),
    }


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    payloads = [b"a", b"b" * (17 << 20), b"c"]
    content = b"".join(
        make_arc_record("http://a.example/", HTTP_HEADER + payload)
        for payload in payloads
    )
    archives_df = make_df(
        spark, [("a.arc.gz", gzip.compress(content, 1))], "path string, content binary"
    )
    convert_arc_to_warc(archives_df, f"{tmp_path}/warc")
    remaining, members = (
        b"".join(file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")),
        [],
    )
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(
            [record.payload for record in read_warc(decompressor.decompress(remaining))]
        )
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert [member for member in members if member] == [
        [payload] for payload in payloads
    ]


def test_reports_corruption_without_dropping_valid_records(spark, tmp_path):
    first_record, second_record = (
        make_arc_record(f"http://a.example/{n}", HTTP_HEADER + b"page %d" % n)
        for n in (1, 2)
    )
    archives = [
        (
            "garbled",
            first_record
            + b"no header\nhttp://a.example/ 192.0.2.7 19971340000000 text/html 3\n"
            + second_record,
        ),
        ("cut", first_record[:-3]),
        ("broken", gzip.compress(first_record)[:20]),
        ("empty", b""),
        (None, None),
    ]
    archives_df = with_clashing_columns(
        make_df(spark, archives, "path string, content binary"), "revisits"
    )
    records, errors = run_conversion(spark, archives_df, tmp_path / "warc")
    assert sorted(row["payload"] for row in records) == [b"page", b"page 1", b"page 2"]
    assert {tuple(row.values()) for row in errors} == {
        ("garbled", len(first_record), "unreadable_header"),
        ("cut", 0, "truncated"),
        ("broken", 0, "broken_compression"),
    }


@pytest.mark.parametrize("n_copies", [0, 2])
def test_writes_archive_once_per_input_row(spark, tmp_path, n_copies):
    archive = None, make_arc_record("http://a.example/", HTTP_HEADER + b"x")
    archives_df = make_df(spark, [archive] * n_copies, "path string, content binary")
    records, _ = run_conversion(spark, archives_df, tmp_path / "warc")
    assert [row["record_type"] for row in records] == ["response"] * n_copies
    assert len({row["record_id"] for row in records}) == min(n_copies, 1)


def test_read_warc_rejects_non_warc_input():
    with pytest.raises(ValueError, match="expected a WARC record"):
        list(read_warc(make_arc_header()))
