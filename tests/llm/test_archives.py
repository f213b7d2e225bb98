"""Tests that ARC-to-WARC conversion preserves payloads. All captures are synthetic."""

import gzip
import hashlib
import io
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketry.llm.archive_records import (
    CorruptArchiveError,
    convert_arc_records,
    warc_records,
)
from basketry.llm.archives import convert_archives, read_arc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
SHARED, SMALL = b"s" * 100, b"t" * 99
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://inner.test/ 1.2.3.4 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256)) * 9000
)


def make_arc_record(
    version: int, url: str, date: str, content: bytes, media_type: str = "text/html"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" * (version == 2)
    return (
        f"{url} 192.0.2.1 {date} {media_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file(version: int, *captures: tuple) -> list[bytes]:
    file_header = (
        "filedesc://old.arc",
        "19960923142103",
        b"%d 0 Test\nURL and other fields\n" % version,
        "text/plain",
    )
    return [make_arc_record(version, *capture) for capture in (file_header, *captures)]


def converted(records: list[bytes]) -> list:
    return list(convert_arc_records(io.BytesIO(b"".join(records)), "old.arc"))


@pytest.mark.parametrize("version", [1, 2])
def test_derives_warc_fields_from_arc_v1_and_v2_headers(version):
    records = make_arc_file(
        version,
        ("http://a.test/two words", "19961104142103", HTTP_HEADER + b"page"),
        ("dns:a.test", "199611041421", b"a.test. 60 IN A 192.0.2.1", "text/dns"),
        ("ftp://a.test/file", "19961104", b"", "no-type"),
    )
    info, page, dns, ftp = (record.fields for record in converted(records))
    assert [
        (fields["WARC-Type"], fields["WARC-Date"], fields["Content-Type"])
        for fields in (info, page, dns, ftp)
    ] == [
        ("warcinfo", "1996-09-23T14:21:03Z", "text/plain"),
        ("response", "1996-11-04T14:21:03Z", "application/http;msgtype=response"),
        ("response", "1996-11-04T14:21:00Z", "text/dns"),
        ("resource", "1996-11-04T00:00:00Z", "application/octet-stream"),
    ]
    assert (page["WARC-Target-URI"], page["WARC-IP-Address"]) == (
        "http://a.test/two%20words",
        "192.0.2.1",
    )
    assert (
        page["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(b"page").hexdigest()
    )
    assert page["WARC-Warcinfo-ID"] == info["WARC-Record-ID"] != page["WARC-Record-ID"]
    assert converted(records) == converted(records)


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize(
    "media_type", ["text/plain; charset=latin1", 'text/plain; name="a b"', "text/plain"]
)
def test_parses_headers_with_spaces_in_url_and_media_type(version, media_type):
    _, record = converted(
        make_arc_file(
            version, ("ftp://a.test/log of 19950101 x", "19961104", b"file", media_type)
        )
    )
    assert [
        record.fields[name]
        for name in ("WARC-Target-URI", "WARC-IP-Address", "WARC-Date", "Content-Type")
    ] == [
        "ftp://a.test/log%20of%2019950101%20x",
        "192.0.2.1",
        "1996-11-04T00:00:00Z",
        media_type,
    ]


def test_warc_headers_support_line_folding_and_case_insensitive_names():
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-TARGET-URI:\r\n\tftp://a.test/\r\nNote: one\r\n  two\r\n"
    (record,) = warc_records(
        io.BytesIO(header + b"content-length: 4\r\n\r\nfile\r\n\r\n")
    )
    assert record == (
        {
            "WARC-Type": "resource",
            "WARC-Target-URI": "ftp://a.test/",
            "Note": "one two",
        },
        b"",
        b"file",
    )


@given(
    version=st.sampled_from([1, 2]),
    payloads=st.lists(st.binary(max_size=30), max_size=4),
)
def test_round_trip_preserves_arbitrary_payloads(version, payloads):
    records = converted(
        make_arc_file(
            version,
            *(("http://a.test/", "20000101", HTTP_HEADER + body) for body in payloads),
        )
    )
    assert [record.payload for record in records[1:]] == payloads
    assert (
        list(warc_records(io.BytesIO(b"".join(record.encode() for record in records))))
        == records
    )


@pytest.mark.parametrize(
    ("intact", "corrupted"),
    [
        (b" 4\n", b" 2\n"),
        (b" 4\n", b" 99999999999\n"),
        (b" 4\n", b" -4\n"),
        (b"0101 ", b"1301 "),
        (b"1 0 ", b"3 0 "),
    ],
)
def test_detects_corrupted_arc_file(intact, corrupted):
    records = make_arc_file(1, ("http://a.test/", "20000101", b"page"))
    with pytest.raises(CorruptArchiveError):
        converted([record.replace(intact, corrupted) for record in records])


def test_detects_corrupted_warc_block():
    record = converted(make_arc_file(1, ("http://a.test/", "20000101", b"page")))[1]
    with pytest.raises(CorruptArchiveError):
        list(warc_records(io.BytesIO(record.encode().replace(b"page", b"cage"))))


def test_converts_directory_with_revisit_records_across_files(spark, tmp_path):
    def make_capture(name: str, year: int, payload: bytes) -> tuple:
        return f"http://a.test/{name}", f"{year}0101", HTTP_HEADER + payload

    arc_dir = tmp_path / "old files"
    warc_dir = tmp_path / "new files"
    (arc_dir / "later").mkdir(parents=True)
    plain_arc = make_arc_file(
        1,
        *[make_capture("late", 2003, SHARED)] * 2,
        make_capture("small", 2000, SMALL),
        make_capture("empty", 2000, b""),
    )
    gzip_arc = make_arc_file(
        2,
        make_capture("early", 2001, SHARED),
        make_capture("small", 2001, SMALL),
        make_capture("large", 2001, HEADER_LIKE_PAYLOAD),
    )
    truncated_arc = make_arc_file(
        1,
        make_capture("saved", 2002, SHARED),
        make_capture("lost", 2002, HEADER_LIKE_PAYLOAD),
    )
    (arc_dir / "a.arc").write_bytes(b"".join(plain_arc))
    (arc_dir / "b.arc.gz").write_bytes(b"".join(map(gzip.compress, gzip_arc)))
    (arc_dir / "later" / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, truncated_arc))[:-100]
    )

    report = sorted(convert_archives(spark, str(arc_dir), str(warc_dir)).collect())
    file_stats = [(row.n_records, row.n_revisits, bool(row.damage)) for row in report]
    assert file_stats == [(5, 2, False), (4, 0, False), (2, 1, True)]
    arc_by_id = {row.record_id: row for row in read_arc(spark, str(arc_dir)).collect()}
    warc_by_id = {
        row.record_id: row for row in read_warc(spark, str(warc_dir)).collect()
    }
    assert len(arc_by_id) == 11 and arc_by_id.keys() == warc_by_id.keys()
    for record_id, record in warc_by_id.items():
        assert (
            warc_by_id[record.refers_to or record_id].payload
            == arc_by_id[record_id].payload
        )
        assert (record.url, record.payload_digest) == (
            arc_by_id[record_id].url,
            arc_by_id[record_id].payload_digest,
        )
    revisits = [
        record for record in warc_by_id.values() if record.record_type == "revisit"
    ]
    assert {
        (warc_by_id[record.refers_to].url, record.payload_bytes) for record in revisits
    } == {("http://a.test/early", 0)}

    first_member = zlib.decompressobj(wbits=31).decompress(
        (warc_dir / "a.arc.warc.gz").read_bytes()
    )
    assert first_member.count(b"WARC/1.1") == 1
    with pytest.raises(FileExistsError):
        convert_archives(spark, str(arc_dir), str(warc_dir))


def test_empty_directory_returns_empty_report(spark, tmp_path_factory):
    arc_dir, warc_dir = (str(tmp_path_factory.mktemp(name)) for name in ("arc", "warc"))
    assert (
        convert_archives(spark, arc_dir, warc_dir).isEmpty()
        and read_warc(spark, warc_dir).isEmpty()
    )
