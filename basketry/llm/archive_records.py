"""Parse and serialize web archive records: read ARC versions 1 and 2, and read and write WARC 1.1."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# The fields of a header line in each ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "media_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "media_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}
# Matches the first four fields. Old crawlers left spaces in URLs and media types, so the match anchors on the date.
ARC_HEADER_PATTERN = re.compile(rb"(.*) ([^ ]*) (\d{8}[\d.]*) (.*)")
# WARC fields that are looked up by name. Names are case-insensitive, so they are normalized on read.
WARC_FIELD_NAMES = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-Refers-To",
    "WARC-Payload-Digest",
    "WARC-Block-Digest",
    "Content-Length",
)
CANONICAL_FIELD_NAMES = {name.lower(): name for name in WARC_FIELD_NAMES}
MISSING_IP_VALUES = ("-", "0", "0.0.0.0")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
MEDIA_TYPE_SAFE_CHARS = URI_SAFE_CHARS + ' "'
DIGEST_PREFIX = "sha256:"

MAX_LINE_BYTES = 1 << 20
READ_BYTES = 1 << 22
CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,32}")
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a header is malformed, or a declared length or digest does not match the data."""


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block, split into HTTP headers (possibly empty) and payload."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    def encode(self) -> bytes:
        block = self.http_head + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": prefixed_digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)

    def as_revisit(self, original: Mapping[str, str]) -> "WarcRecord":
        """Return this capture as a revisit record, which omits the payload and refers to the original record."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
        return WarcRecord(self.fields | revisit_fields, self.http_head, b"")


def prefixed_digest(data: bytes) -> str:
    return DIGEST_PREFIX + hashlib.sha256(data).hexdigest()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    separator = HEADER_END_PATTERN.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def _read_nonblank_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line without its line ending, or empty bytes at EOF."""
    while (line := stream.readline(MAX_LINE_BYTES)) in (b"\n", b"\r\n"):
        pass
    return line.rstrip(b"\r\n")


def _read_block(stream: BinaryIO, declared_length: str, prefix: bytes = b"") -> bytes:
    """Read a block of the declared length in chunks, so a corrupt length cannot allocate more than the data needs."""
    if not CONTENT_LENGTH_PATTERN.fullmatch(declared_length) or int(
        declared_length
    ) < len(prefix):
        raise CorruptArchiveError(f"bad length {declared_length[:40]!r}")
    chunks = [prefix]
    remaining = int(declared_length) - len(prefix)
    while remaining:
        if not (chunk := stream.read(min(remaining, READ_BYTES))):
            raise CorruptArchiveError(
                f"a record lacks {remaining} of its {declared_length} bytes"
            )
        chunks.append(chunk)
        remaining -= len(chunk)
    return b"".join(chunks)


def _parse_arc_header(line: bytes, version: int) -> dict[str, str]:
    """Parse an ARC header line. Fields after the media type contain no spaces, so they are split from the right."""
    field_names = ARC_FIELDS[version]
    prefix, *trailing_fields = line.rsplit(
        b" ", len(field_names) - ARC_HEADER_PATTERN.groups
    )
    if not (match := ARC_HEADER_PATTERN.fullmatch(prefix)):
        raise CorruptArchiveError(f"not a version {version} header: {line[:80]!r}")
    return {
        name: quote(
            value, MEDIA_TYPE_SAFE_CHARS if name == "media_type" else URI_SAFE_CHARS
        )
        for name, value in zip(
            field_names, (*match.groups(), *trailing_fields), strict=True
        )
    }


def _to_warc_date(timestamp: str) -> str:
    """Convert an ARC date (YYYYMMDDhhmmss, GMT) to ISO 8601. Some crawlers omitted trailing fields or added fractions."""
    padded = timestamp.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:14]}").isoformat() + "Z"
    except ValueError as error:
        raise CorruptArchiveError(f"bad date {timestamp[:40]!r}") from error


def arc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content of each ARC record. A version block sets the format of later headers."""
    version = None
    while line := _read_nonblank_line(stream):
        if line.startswith(b"filedesc:"):
            version_line = stream.readline(MAX_LINE_BYTES)
            version = next(
                (
                    candidate
                    for candidate in ARC_FIELDS
                    if version_line.startswith(b"%d " % candidate)
                ),
                None,
            )
        else:
            version_line = b""
        if version is None:
            raise CorruptArchiveError("no version block of ARC 1 or 2")
        header = _parse_arc_header(line, version)
        content = _read_block(stream, header["length"], version_line)
        if not version_line and stream.readline(2).strip():
            raise CorruptArchiveError(
                f"the record of {header['url'][:80]} goes on after its declared length"
            )
        yield header, content


def convert_arc_records(stream: BinaryIO, archive_name: str) -> Iterator[WarcRecord]:
    """Convert each ARC record to a WARC record.

    A version block becomes `warcinfo`, an HTTP or DNS response becomes `response`, and anything else `resource`.
    The record id is a deterministic UUID derived from the archive name and the record's position and content.
    """
    warcinfo_id = None
    for record_no, (header, content) in enumerate(arc_records(stream)):
        url, (http_head, payload) = header["url"], _split_http(content)
        digest = prefixed_digest(payload)
        record_id = f"<{uuid5(NAMESPACE_URL, ' '.join([archive_name, str(record_no), url, header['date'], digest])).urn}>"
        media_type = (
            header["media_type"]
            if "/" in header["media_type"]
            else "application/octet-stream"
        )
        fields = {
            "WARC-Type": (
                "response" if http_head or url.startswith("dns:") else "resource"
            ),
            "WARC-Record-ID": record_id,
            "WARC-Date": _to_warc_date(header["date"]),
            "Content-Type": (
                "application/http;msgtype=response" if http_head else media_type
            ),
        }
        if url.startswith("filedesc:"):
            fields["WARC-Type"], warcinfo_id = "warcinfo", record_id
        else:
            fields |= {
                "WARC-Target-URI": url,
                "WARC-Warcinfo-ID": warcinfo_id,
                "WARC-Payload-Digest": digest,
            }
            if header["ip"] not in MISSING_IP_VALUES:
                fields["WARC-IP-Address"] = header["ip"]
        yield WarcRecord(fields, http_head, payload)


def _read_warc_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line. An indented line continues the previous field."""
    fields, name = {}, None
    while line := stream.readline(MAX_LINE_BYTES).rstrip().decode(errors="replace"):
        if name and line[0] in " \t":
            value = f"{fields[name]} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
            name = CANONICAL_FIELD_NAMES.get(name.lower(), name)
        fields[name] = value.strip()
    return fields


def warc_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield each record of a WARC file, validating declared lengths and hexadecimal SHA-256 block digests."""
    while line := _read_nonblank_line(stream):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"not a WARC record: {line[:80]!r}")
        fields = _read_warc_fields(stream)
        block = _read_block(stream, fields.pop("Content-Length", ""))
        declared_digest = fields.pop("WARC-Block-Digest", "")
        if re.fullmatch(
            DIGEST_PREFIX + "[0-9a-f]{64}", declared_digest
        ) and declared_digest != prefixed_digest(block):
            raise CorruptArchiveError(
                f"record {fields.get('WARC-Record-ID')} does not match its digest"
            )
        yield WarcRecord(fields, *_split_http(block))
