"""Extract CSV files from the export archive, which stores one row per file in `source_files` and one row per
record in `source_records`."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from basketry.operators.frames import create_local_dataframe
from basketry.sources import files
from basketry.sources.dataset import Dataset

RECORDS_PER_PART = 250_000

# Matches names that are safe as a single path segment: not hidden, with no separators or wildcards.
SAFE_NAME_PATTERN = re.compile(r"[^\W_][\w .+()-]*")


@dataclass(frozen=True)
class ExtractedFile:
    folder: str
    file_name: str
    path: str


def read_archived_records(dataset: Dataset) -> DataFrame:
    """Read the archived records, excluding blank lines."""
    return dataset.read("source_records").filter(col("body") != "")


def extract_archive(
    dataset: Dataset, target_dir: str, file_names: Sequence[str] = ()
) -> list[ExtractedFile]:
    """Extract the named files (all by default) to `<target_dir>/<folder>/<file_name>`.

    A single Spark job writes all files. Each becomes a directory of bounded-size part files with headers, so
    large files are written and later read in parallel. Existing files are not overwritten.
    """
    spark = dataset.spark
    selected_files = dataset.read("source_files")
    if file_names:
        selected_files = selected_files.filter(col("file_name").isin(*file_names))
    records = read_archived_records(dataset)
    manifest = selected_files.join(
        records.groupBy("file_id").count(), "file_id", "left"
    ).collect()
    file_layout = create_local_dataframe(
        spark,
        [
            (
                file.file_id,
                file.header_line,
                (file["count"] or 0) // RECORDS_PER_PART + 1,
            )
            for file in manifest
        ],
        "file_id bigint, header_line string, parts bigint",
    )
    extracted = []
    with files.temporary_folder(spark, target_dir, "_unpacking") as staging_dir:
        _write_parts(file_layout, records, staging_dir)
        for file in sorted(manifest, key=lambda file: (file.folder, file.file_name)):
            if not SAFE_NAME_PATTERN.fullmatch(file.folder):
                raise ValueError(f"{file.folder!r} cannot be used as a folder name")
            safe_name = (
                file.file_name
                if SAFE_NAME_PATTERN.fullmatch(file.file_name)
                else f"file-{file.file_id}"
            )
            extracted.append(
                ExtractedFile(
                    file.folder,
                    file.file_name,
                    f"{target_dir}/{file.folder}/{safe_name}",
                )
            )
            if not files.exists(spark, extracted[-1].path):
                files.move(
                    spark, f"{staging_dir}/file_id={file.file_id}", extracted[-1].path
                )
    return extracted


def _write_parts(file_layout: DataFrame, records: DataFrame, output_dir: str) -> None:
    """Hash-partition each file's records into part files. The header has a null record_id, so it sorts first in each."""
    headers = file_layout.select(
        "file_id",
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        col("header_line").alias("body"),
    )
    data_rows = records.join(file_layout, "file_id").select(
        "file_id",
        pmod(xxhash64("record_id"), "parts").alias("part"),
        "body",
        "record_id",
    )
    lines = (
        data_rows.unionByName(headers, allowMissingColumns=True)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", asc_nulls_first("record_id"))
        .drop("record_id")
    )
    lines.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        "file_id", "part"
    ).text(output_dir)
