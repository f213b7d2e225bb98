"""Tests for archive error handling: invalid headers and cleanup after failed writes."""

import io

import pytest

from basketry.llm.archive_files import open_archive, write_archive
from basketry.llm.archive_records import CorruptArchiveError, arc_records, warc_records


@pytest.mark.parametrize(
    "length",
    [b"9" * 5000, b"9" * 30, b"-1", b"1e3"],
    ids=["endless", "huge", "signed", "float"],
)
def test_invalid_content_length_raises_corrupt_archive_error(length):
    # Synthetic headers with deliberately invalid lengths.
    arc = b"filedesc://a.arc 0.0.0.0 20050101000000 text/plain %b\n1 0 test\n" % length
    warc = b"WARC/1.1\r\nContent-Length: %b\r\n\r\n" % length
    for parse_records, data in ((arc_records, arc), (warc_records, warc)):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(data)))


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    def generate_chunks_then_fail():
        yield b"half"
        raise ConnectionError

    path = f"file:{tmp_path}/pages.warc.gz"
    write_archive(path, [b"whole"])
    with pytest.raises(ConnectionError):
        write_archive(path, generate_chunks_then_fail())
    assert [file.name for file in tmp_path.iterdir()] == ["pages.warc.gz"]
    with open_archive(path) as stream:
        assert stream.read() == b"whole"
