"""Inspect archived CSV exports before ingestion: preview records, infer types and find malformed records."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lower,
    size,
    struct,
    transform,
    when,
)

from basketry.operators.frames import (
    create_local_dataframe,
    count_table_rows,
    union_with_source,
    with_column_computed_once,
)
from basketry.operators.steps import run_concurrently
from basketry.sources import csv_files
from basketry.sources.archive import (
    ExtractedFile,
    read_archived_records,
    extract_archive,
)
from basketry.sources.csv_records import (
    FIELD_VALIDATORS,
    get_record_error,
    split_fields,
)
from basketry.sources.dataset import Dataset
from basketry.sources.schemas import RAW_TABLES
from basketry.sources.scratch import create_scratch_folder
from basketry.sources.warehouse import Warehouse

FILE_SCHEMAS = {table.file_name: table.schema for table in RAW_TABLES}

# Schema inference would read the hour "08" as the number 8, and no later cast could restore the leading zero.
TYPE_OVERRIDES = {"order_hour_of_day": "string"}

# Fast path: most records contain only short integers, which are valid for every type and skip field validation.
INTEGER_RECORD_PATTERN = r"\A[0-9]{1,18}+(?:,[0-9]{1,18}+)*+\z"

log = logging.getLogger(__name__)


def scan_archived_files(
    dataset: Dataset, file_name: str
) -> tuple[DataFrame, list[str]]:
    """Return the typed records of all archived files named `file_name`, and the folders whose file was rejected.

    A single bad record causes the whole file to be rejected.
    """
    spark = dataset.spark
    schema = FILE_SCHEMAS[file_name]
    parsed, rejected = {}, []
    for file in extract_archive(
        dataset, create_scratch_folder(spark, "exports"), [file_name]
    ):
        try:
            parsed[file.folder] = csv_files.open_csv(spark, file.path).typed(schema)
        except csv_files.MalformedFileError:
            rejected.append(file.folder)
    bad_record_counts = count_table_rows(
        {folder: df.filter("fault is not null") for folder, df in parsed.items()}
    )
    rejected = sorted(
        [*rejected, *(folder for folder, count in bad_record_counts.items() if count)]
    )
    for folder in rejected:
        log.warning("refused %s/%s", folder, file_name)

    accepted = {
        folder: df.select("record.*")
        for folder, df in parsed.items()
        if folder not in rejected
    }
    records = union_with_source(
        accepted or {"": create_local_dataframe(spark, [], schema)}, "folder"
    )
    return records.select("folder", *schema.names), rejected


def csv_scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived orders as ingestion would parse them, with their source folder.

    The hour stays a string, including any padding. Files with a bad record are logged and skipped.
    """
    return scan_archived_files(Dataset(spark, data_dir), "orders.csv")[0]


def csv_scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived products as ingestion would parse them, with their source folder.

    Product names are preserved exactly, including line breaks. Files with a bad record are logged and
    skipped.
    """
    return scan_archived_files(Dataset(spark, data_dir), "products.csv")[0]


def _profile_file(spark: SparkSession, file: ExtractedFile) -> list[tuple]:
    """Read a file with schema inference and profile its columns by position, since names may be duplicated."""
    df = csv_files.read_inferred(spark, file.path, TYPE_OVERRIDES, skip_misfits=True)
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    n_rows, *non_null_counts = positional_df.agg(
        F.count("*"), *map(F.count, positional_df.columns)
    ).first()
    return [
        (
            file.folder,
            file.file_name,
            column_no,
            name,
            type_name,
            n_non_null,
            n_rows - n_non_null,
        )
        for column_no, ((name, type_name), n_non_null) in enumerate(
            zip(df.dtypes, non_null_counts, strict=True), start=1
        )
    ]


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each archived file, to detect schema drift.

    A type must fit all of the column's values in that file. Records with the wrong number of fields are ignored.
    """
    extracted_files = extract_archive(
        Dataset(spark, data_dir), create_scratch_folder(spark, "exports")
    )
    profiles = run_concurrently(
        spark, (partial(_profile_file, spark, file) for file in extracted_files)
    )
    return create_local_dataframe(
        spark,
        [column for profile in profiles for column in profile],
        "folder string, file_name string, column_no bigint, column_name string, inferred_type string, "
        "filled_values bigint, empty_values bigint",
    )


def _validate_field(field: Column, position: Column) -> Column:
    """Return a field's error reason (null if valid) and column name, using its file's `types` and `names`."""
    value = when(field != "", field)
    declared_type = get("types", position)
    reasons = (
        when(declared_type == type_name, validator(value))
        for type_name, validator in FIELD_VALIDATORS.items()
    )
    return struct(
        coalesce(*reasons).alias("reason"), get("names", position).alias("name")
    )


def csv_bad_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the archived records that block ingestion, so that the data provider knows what to fix.

    `reason` is field_count, empty_integer, bad_integer or bad_number, and `column_name` is the leftmost invalid
    field. Records are validated in one scan, without extracting the archive, and written to `quarantined_records`.
    """
    dataset = Dataset(spark, data_dir)
    declared_types = create_local_dataframe(
        spark,
        [
            (
                table.file_name,
                {
                    column.name: column.dataType.simpleString()
                    for column in table.schema
                },
            )
            for table in RAW_TABLES
        ],
        "file_name string, declared map<string, string>",
    )
    file_layouts = (
        dataset.read("source_files")
        .join(declared_types, "file_name")
        .withColumn("names", split_fields(lower("header_line")))
        .withColumn("types", transform("names", lambda name: col("declared")[name]))
    )
    records = (
        read_archived_records(dataset)
        .withColumn("fields", split_fields(col("body")))
        .join(file_layouts, "file_id")
    )
    field_errors = F.filter(
        transform("fields", _validate_field), lambda field: field["reason"].isNotNull()
    )
    first_error = when(~col("body").rlike(INTEGER_RECORD_PATTERN), get(field_errors, 0))
    record_error = get_record_error(
        size("fields") != size("names"), [(col("first.reason"), col("first.name"))]
    )
    bad_records = (
        with_column_computed_once(records, "first", first_error)
        .withColumn("fault", record_error)
        .filter(col("fault").isNotNull())
        .select(
            "record_id",
            "folder",
            "file_name",
            "fault.reason",
            "fault.column_name",
            "body",
        )
    )
    return Warehouse(spark, warehouse_dir).store("quarantined_records", bad_records)
