"""Streaming ingestion of order-line CSV files. Invalid records are quarantined instead of failing the file."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, nullif, size, when

from basketry.models.staging import LINE_TABLES
from basketry.operators.frames import create_local_dataframe
from basketry.operators.joins import broadcast_if_small
from basketry.sources.archive import extract_archive
from basketry.sources.csv_files import read_header
from basketry.sources.csv_lines import literal_path, read_records
from basketry.sources.csv_records import integer_fault, get_record_error
from basketry.sources.dataset import Dataset
from basketry.sources.schemas import LINE_SCHEMA, RAW_TABLES
from basketry.sources.scratch import materialize
from basketry.sources.warehouse import Warehouse
from basketry.streaming.jobs import StreamJob

# Maps each order-line file name to its dataset split.
LINE_FILES = {
    raw.file_name: split
    for split, name in LINE_TABLES.items()
    for raw in RAW_TABLES
    if raw.name == name
}
FILES_PER_BATCH = 1000


def _describe_file(spark: SparkSession, uri: str) -> tuple:
    """Return a file's URI, export folder, split and header."""
    path = unquote(uri)
    segments = path.split("/")
    name_index = max(
        index for index, segment in enumerate(segments) if segment in LINE_FILES
    )
    return (
        uri,
        segments[name_index - 1],
        LINE_FILES[segments[name_index]],
        read_header(spark, path),
    )


def _parse_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Parse each record using its file's header into source metadata, raw `body`, line columns and `fault`."""
    file_metadata_df = create_local_dataframe(
        spark,
        [_describe_file(spark, uri) for uri in uris],
        "file string, folder string, source_eval_set string, header array<string>",
    ).withColumns(
        {
            f"{name}_at": array_position("header", name).cast("int") - 1
            for name in LINE_SCHEMA.names
        }
    )
    raw_values = {
        name: nullif(get("fields", col(f"{name}_at")), lit(""))
        for name in LINE_SCHEMA.names
    }
    field_errors = ((integer_fault(col(name)), lit(name)) for name in LINE_SCHEMA.names)
    return (
        read_records(spark, [unquote(uri) for uri in uris])
        .filter(~col("is_header"))
        .join(broadcast_if_small(file_metadata_df, len(uris)), "file")
        .withColumns(raw_values)
        .select(
            "file",
            "body",
            "folder",
            "source_eval_set",
            *(col(name).try_cast("bigint").alias(name) for name in LINE_SCHEMA.names),
            get_record_error(size("fields") != size("header"), field_errors).alias(
                "fault"
            ),
        )
    )


def build_ingest_job(
    inbox_dir: str, warehouse: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Build a job that ingests new order-line files from the folders under `inbox_dir`.

    Valid records are appended to `landed_lines`, and invalid ones to `quarantined_lines` with their file and
    error. The stream only discovers new file paths; records are parsed the same way as in a batch load.
    """
    spark = warehouse.spark
    landed_table = warehouse.table("landed_lines")
    quarantine_table = warehouse.table("quarantined_lines")
    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .load(f"{literal_path(inbox_dir)}/*/{{{','.join(LINE_FILES)}}}")
        .select(col("_metadata.file_path").alias("file"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (uris := [row.file for row in batch_df.collect()]):
            return
        is_invalid = col("fault").isNotNull()
        parsed_df = materialize(
            _parse_files(batch_df.sparkSession, uris).withColumn(
                "body", when(is_invalid, col("body"))
            )
        )
        quarantine_table.append(
            parsed_df.filter(is_invalid).select("folder", "file", "fault.*", "body"),
            batch_id,
        )
        landed_table.append(
            parsed_df.filter(~is_invalid).select(
                "folder", *LINE_SCHEMA.names, "source_eval_set"
            ),
            batch_id,
        )

    def read_result() -> DataFrame:
        if landed_table.exists():
            return landed_table.read()
        return create_local_dataframe(
            spark, [], f"folder string, {LINE_SCHEMA.toDDL()}, source_eval_set string"
        )

    return StreamJob(new_files_df, landed_table, write_batch, read_result)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the archived order-line files not yet processed, and return all valid records ingested so far."""
    warehouse = Warehouse(spark, warehouse_dir)
    inbox_dir = warehouse.inbox("line_files")
    extract_archive(Dataset(spark, data_dir), inbox_dir, list(LINE_FILES))
    job = build_ingest_job(inbox_dir, warehouse)
    job.catch_up()
    return job.read()
