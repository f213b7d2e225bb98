"""Streaming archive files from and to shared storage, inside tasks."""

import gzip
import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 1
BUFFER_BYTES = 1 << 20

# Hadoop's names for file systems that Arrow calls otherwise.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path that has a scheme, written as Hadoop writes it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """The bytes of a file, unpacked if it is made of gzip members."""
    file_system, location = _resolve_path(path)
    with io.BufferedReader(
        file_system.open_input_file(location), BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == GZIP_MAGIC
            else stream
        )


def write_archive(path: str, records: Iterable[bytes]) -> None:
    """Write each record as a gzip member. The file gets its name only when whole, so a task can be run again."""
    file_system, location = _resolve_path(path)
    folder = location.rpartition("/")[0]
    unfinished = f"{folder}/_{uuid4().hex}"
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(
            unfinished, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for record in records:
                stream.write(gzip.compress(record, GZIP_LEVEL, mtime=0))
    except Exception:
        with suppress(OSError):
            file_system.delete_file(unfinished)
        raise
    file_system.move(unfinished, location)
