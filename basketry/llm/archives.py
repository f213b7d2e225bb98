"""Convert directories of legacy ARC files to deduplicated WARC files, and read both formats as DataFrames.

Tasks stream one record at a time. A conversion reads the ARC files twice, first to compute digests and then to
write the output, so only record metadata is shuffled, never payloads.
"""

import gzip
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from basketry.llm.archive_files import open_archive, write_archive
from basketry.llm.archive_records import (
    CorruptArchiveError,
    WarcRecord,
    convert_arc_records,
    prefixed_digest,
    warc_records,
)
from basketry.llm.rows import (
    map_rows,
    assign_row_numbers,
    salted_join,
    materialize_result,
)
from basketry.operators.frames import union_with_missing_columns
from basketry.sources import files

MIN_REVISIT_BYTES = 100

RECORD_SCHEMA = """archive string, record_no bigint, record_type string, record_id string, url string, date string,
    refers_to string, http_head string, payload_bytes bigint, payload_digest string"""
REPORT_SCHEMA = "archive string, warc_file string, n_records bigint, n_revisits bigint, damage string"


class _ArcFile:
    """Iterates over an ARC file as WARC records, stopping at any corruption and recording the error in `damage`.

    `name` is the file's path relative to the root.
    """

    def __init__(self, root: str, path: str):
        self.path = path
        self.name = (
            path.removeprefix(f"{root}/") if path != root else path.rpartition("/")[2]
        )
        self.damage: str | None = None

    def __iter__(self) -> Iterator[WarcRecord]:
        with open_archive(self.path) as stream:
            try:
                yield from convert_arc_records(stream, self.name)
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                self.damage = str(error)


def _read_warc_file(path: str) -> Iterator[WarcRecord]:
    with open_archive(path) as stream:
        yield from warc_records(stream)


def _list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list non-hidden, non-empty files, partitioned by size, without reading their content."""
    return spark.read.load(directory, "binaryFile", recursiveFileLookup=True).select(
        col("path").alias("archive")
    )


def _read_archives(
    archives: DataFrame,
    read_records: Callable[[str], Iterable[WarcRecord]],
    with_payload: bool,
) -> DataFrame:
    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for record_no, (fields, http_head, payload) in enumerate(
                read_records(row["archive"])
            ):
                is_revisit = fields.get("WARC-Type") == "revisit"
                yield {
                    "archive": row["archive"],
                    "record_no": record_no,
                    "record_type": fields.get("WARC-Type"),
                    "record_id": fields.get("WARC-Record-ID"),
                    "url": fields.get("WARC-Target-URI"),
                    "date": fields.get("WARC-Date"),
                    "refers_to": fields.get("WARC-Refers-To"),
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": (
                        fields.get("WARC-Payload-Digest")
                        if is_revisit
                        else prefixed_digest(payload)
                    ),
                    "payload": payload if with_payload else None,
                }

    return map_rows(
        archives,
        read_partition,
        f"{RECORD_SCHEMA}, payload binary" if with_payload else RECORD_SCHEMA,
    )


def read_warc(
    spark: SparkSession, directory: str, with_payload: bool = True
) -> DataFrame:
    """Read a directory of WARC files into one row per record. A corrupt file fails the job.

    `payload_digest` is computed from the payload as read. Revisits have no payload, so their declared digest is used.
    """
    return _read_archives(
        _list_archives(spark, directory), _read_warc_file, with_payload
    )


def read_arc(
    spark: SparkSession, directory: str, with_payload: bool = True
) -> DataFrame:
    """Read a directory of ARC files, each up to any corruption, in the format of `read_warc` but without revisits."""
    return _read_archives(
        _list_archives(spark, directory),
        partial(_ArcFile, files.qualify_path(spark, directory)),
        with_payload,
    )


def _find_revisits(
    records: DataFrame, precedence: Column, min_revisit_bytes: int
) -> DataFrame:
    """Return the `archive` and `record_no` of each response with a duplicate payload, and its `original` record."""
    responses = records.filter(
        (col("record_type") == "response") & (col("payload_bytes") >= min_revisit_bytes)
    )
    capture = struct(
        precedence.isNull().alias("unranked"),
        precedence.alias("rank"),
        "record_id",
        "url",
        "date",
    )
    captures, _ = assign_row_numbers(
        responses.select(
            "archive", "record_no", "payload_digest", capture.alias("capture")
        )
    )
    originals = captures.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), count("*").alias("n")
    )
    locations = captures.select(
        "archive", "record_no", "payload_digest", "capture.record_id", "row_no"
    )
    duplicates = salted_join(
        locations, originals.filter(col("n") > 1), "payload_digest"
    )
    return duplicates.filter(col("record_id") != col("original.record_id")).select(
        "archive", "record_no", "original"
    )


def _convert_file(arc_file: _ArcFile, revisits: Iterator[dict], warc_dir: str) -> dict:
    """Write one WARC file by merging the ARC file's records with `revisits`, which must be sorted by `record_no`."""
    counts = Counter(n_records=0, n_revisits=0)

    def encode_records() -> Iterator[bytes]:
        next_revisit = next(revisits, None)
        for record_no, record in enumerate(arc_file):
            counts["n_records"] += 1
            if next_revisit and next_revisit["record_no"] == record_no:
                counts["n_revisits"] += 1
                yield record.as_revisit(next_revisit["original"]).encode()
                next_revisit = next(revisits, None)
            else:
                yield record.encode()

    warc_file = f"{warc_dir}/{arc_file.name}.warc.gz"
    write_archive(warc_file, encode_records())
    return {
        "archive": arc_file.path,
        "warc_file": warc_file,
        "damage": arc_file.damage,
        **counts,
    }


def convert_archives(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each plain or gzipped ARC file under `arc_dir` to a WARC file in `warc_dir`, which must be new or empty.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated across all files: the first
    keeps its payload and the rest become revisits. `precedence` is the sort expression over the columns of
    `read_arc` that determines the first, and defaults to the date. Nulls sort last, and ties are broken by record id.

    Empty payloads are written as is, and duplicate records each get their own id. A corrupt file is converted up to
    the first error, which is recorded in the report's `damage` column. An empty directory produces an empty report.
    """
    if files.list_names(spark, warc_dir):
        raise FileExistsError(f"{warc_dir} is not empty")
    input_dir = files.qualify_path(spark, arc_dir)
    output_dir = files.qualify_path(spark, warc_dir)
    archives = _list_archives(spark, input_dir)
    files.make_folder(spark, output_dir)

    def convert_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path, archive_rows in groupby(rows, itemgetter("archive")):
            yield _convert_file(
                _ArcFile(input_dir, path),
                (row for row in archive_rows if row["original"]),
                output_dir,
            )

    def build_report() -> DataFrame:
        records = read_arc(spark, arc_dir, with_payload=False)
        revisits = _find_revisits(
            records,
            col("date") if precedence is None else precedence,
            min_revisit_bytes,
        )
        # Set the partition count explicitly, since the cost depends on the files rather than the size of these rows.
        partitioned = union_with_missing_columns(archives, revisits).repartition(
            max(1, 2 * len(archives.inputFiles())), "archive"
        )
        return map_rows(
            partitioned.sortWithinPartitions("archive", "record_no"),
            convert_partition,
            REPORT_SCHEMA,
        )

    return materialize_result(spark, build_report)
