"""Convert ARC records to WARC 1.1, serialize them as gzip members, and parse WARC files."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from monthcast.llm.arc import ArcRecord, open_decompressed, read_block

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_END_OF_HEAD = re.compile(rb"\n\r?\n|\Z")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    header_end = _END_OF_HEAD.search(block).end()
    return block[:header_end], block[header_end:]


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record whose content block is ``http_head`` (empty for non-HTTP records) followed by ``payload``."""

    fields: Mapping[str, str]
    http_head: bytes
    payload: bytes

    @classmethod
    def from_arc(cls, record: ArcRecord, archive_path: str) -> "WarcRecord":
        """Convert an ARC record to a WARC record.

        The file description maps to ``warcinfo``, HTTP and DNS responses to ``response``, and the rest to ``resource``.
        The id is derived from the record and its location, so it is stable across task retries.
        """
        url = record.header["url"]
        is_http = record.block.startswith(b"HTTP/")
        http_head, payload = (
            _split_http(record.block) if is_http else (b"", record.block)
        )
        payload_digest = digest(payload)
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{archive_path} {record.offset} {url} {payload_digest}"
        )
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{record_uuid.urn}>",
            "WARC-Date": record.captured_at.isoformat().replace("+00:00", "Z"),
            "Content-Type": "text/plain",
        }
        if not url.startswith("filedesc:"):
            declared_type = " ".join(record.header["content_type"].split())
            content_type = (
                declared_type if "/" in declared_type else "application/octet-stream"
            )
            fields["WARC-Type"] = (
                "response" if is_http or url.startswith("dns:") else "resource"
            )
            fields["Content-Type"] = HTTP_RESPONSE if is_http else content_type
            fields["WARC-Target-URI"] = _UNSAFE_IN_URI.sub(
                lambda match: quote(match[0]), url
            )
            fields["WARC-Payload-Digest"] = payload_digest
            if record.header["ip"] not in ("-", "0", "0.0.0.0"):
                fields["WARC-IP-Address"] = record.header["ip"]
        if record.fault:
            fields["WARC-Truncated"] = "unspecified"
        return cls(fields, http_head, payload)

    def as_revisit(self, record_id: str, url: str, date: str) -> "WarcRecord":
        """Return a revisit record with no payload that refers to the original with the given id, URL and date."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord({**self.fields, **revisit_fields}, self.http_head, b"")

    def is_intact(self) -> bool:
        """Return whether the block matches its declared length and, if present, its declared SHA-1 digest."""
        block = self.http_head + self.payload
        declared_digest = self.fields.get("WARC-Block-Digest", "")
        length_matches = len(block) == int(self.fields["Content-Length"])
        return length_matches and (
            not declared_digest.startswith("sha1:") or declared_digest == digest(block)
        )

    def gzipped(self, level: int) -> bytes:
        block = self.http_head + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
        return zlib.compress(
            b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), level, wbits=31
        )


def read_warc(content: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped WARC file. Raise ``ValueError`` if the file is not WARC."""
    stream = open_decompressed(content)
    for line in stream:
        if not line.strip():
            continue
        fields = {}
        while header_line := stream.readline().rstrip(b"\r\n"):
            name, _, value = header_line.decode(errors="replace").partition(":")
            fields[name] = value.strip(" \t")
        if not (
            line.startswith(b"WARC/") and fields.get("Content-Length", "").isdecimal()
        ):
            raise ValueError(
                f"expected a WARC record with a length, found {line[:40]!r}"
            )
        block = read_block(stream, int(fields["Content-Length"]))
        is_http = fields.get("Content-Type", "").startswith("application/http")
        yield WarcRecord(fields, *(_split_http(block) if is_http else (b"", block)))
