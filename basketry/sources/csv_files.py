"""Read CSV files with headers using a declared or inferred schema, and write them losslessly.

A CSV "file" is either a single file or a directory of part files that each start with the same header.
Fields are matched to columns by header name, case-insensitively. Only an empty field is read as null.
"""

import csv
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    get,
    lit,
    lower,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from basketry.sources import files
from basketry.sources.csv_lines import lines_are_records, literal_path, read_records
from basketry.sources.csv_records import (
    FIELD_VALIDATORS,
    inferred_type,
    get_record_error,
)
from basketry.sources.schemas import TEXT

# Holds the raw text of a record whose field count differs from the header's, and null otherwise.
CORRUPT_RECORD_COLUMN = "_misfit"

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Path suffix of a fully written output that has not yet replaced the previous version.
PENDING_SUFFIX = ".next"


class MalformedFileError(ValueError):
    """Raised when a CSV file cannot be read with its declared schema."""


@dataclass(frozen=True)
class CsvFile:
    """A parsed CSV file. `rows` has one string column per `header` position, then the corrupt record column."""

    path: str
    header: list[str]
    rows: DataFrame

    def field(self, position: int) -> Column:
        return col(self.rows.columns[position])

    def aligned(self) -> DataFrame:
        """Return the rows whose field count matches the header."""
        return self.rows.filter(col(CORRUPT_RECORD_COLUMN).isNull())

    def inferred_types(self, positions: Sequence[int]) -> list[str]:
        """Infer the narrowest type that fits all values at each position, in one pass over the non-corrupt rows."""
        type_exprs = [inferred_type(self.field(position)) for position in positions]
        return list(self.aligned().agg(*type_exprs).first()) if type_exprs else []

    def undeclared(self, schema: StructType, infer: bool) -> dict[str, str]:
        """Map each header column missing from the schema to its inferred type, or to string if `infer` is false."""
        positions = {
            name: position
            for position, name in enumerate(self.header)
            if name not in schema.names
        }
        return dict(
            zip(
                positions,
                (
                    self.inferred_types(list(positions.values()))
                    if infer
                    else ["string"] * len(positions)
                ),
            )
        )

    def typed(
        self, schema: StructType, extra_types: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Cast each row to a `record` struct of the declared columns, then `extra_types`, with any error in `fault`."""
        if not all(self.header) or len(set(self.header)) < len(self.header):
            raise MalformedFileError(
                f"{self.path}: the header has an empty or repeated name"
            )
        fields = {
            name: self.field(position) for position, name in enumerate(self.header)
        }
        types = {column.name: column.dataType.simpleString() for column in schema}
        if missing := [name for name in types if name not in fields]:
            raise MalformedFileError(
                f"{self.path}: the header lacks {', '.join(missing)}"
            )
        numeric_fields = {
            name: text
            for name, text in fields.items()
            if types.get(name) in FIELD_VALIDATORS
        }
        field_errors = (
            (FIELD_VALIDATORS[types[name]](text), lit(name))
            for name, text in numeric_fields.items()
        )
        values = (
            fields[name].try_cast(dtype).alias(name)
            for name, dtype in {**types, **(extra_types or {})}.items()
        )
        return self.rows.select(
            struct(*values).alias("record"),
            get_record_error(
                col(CORRUPT_RECORD_COLUMN).isNotNull(), field_errors
            ).alias("fault"),
        )


def resolve_csv_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of a file's latest complete version, even after an interrupted write, or None if none exists."""
    return next(
        (
            candidate
            for candidate in (path.rstrip("/") + PENDING_SUFFIX, path)
            if files.exists(spark, candidate)
        ),
        None,
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercased column names of a CSV file, or an empty list if the file is empty."""
    for first_part, _ in files.iter_data_files(spark, path):
        return next(csv.reader([files.read_first_line(spark, first_part).lower()]))
    return []


def _parse_lines(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Parse with Spark's built-in CSV reader. Column pruning is disabled because it would hide wrong field counts."""
    return (
        spark.read.schema(
            StructType(
                [StructField(name, TEXT) for name in (*header, CORRUPT_RECORD_COLUMN)]
            )
        )
        .options(
            **CSV_OPTIONS,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            columnPruning=False,
            enforceSchema=False,
        )
        .csv(literal_path(path), recursiveFileLookup=True)
    )


def _parse_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Parse with the multiline-aware reader. A part header that differs from the first is kept as a corrupt record."""
    fields = col("fields")
    is_header = col("is_header")
    return (
        read_records(spark, [path])
        .filter(~is_header | (transform(fields, lower) != lit(header)))
        .select(
            *(nullif(get(fields, index), lit("")) for index in range(len(header))),
            when(is_header | (size(fields) != len(header)), col("body")),
        )
    )


def open_csv(spark: SparkSession, path: str) -> CsvFile:
    """Read a CSV file as string columns. File size affects only parallelism, never how records are parsed."""
    path = resolve_csv_path(spark, path) or path
    header = read_header(spark, path)
    has_valid_names = (
        header and len({"", CORRUPT_RECORD_COLUMN, *header}) == len(header) + 2
    )
    parse = (
        _parse_lines
        if has_valid_names and lines_are_records(spark, path)
        else _parse_records
    )
    columns = (f"field_{position}" for position in range(len(header)))
    return CsvFile(
        path, header, parse(spark, path, header).toDF(*columns, CORRUPT_RECORD_COLUMN)
    )


def read_typed(
    spark: SparkSession, path: str, schema: StructType, keep_undeclared: bool = False
) -> DataFrame:
    """Read a CSV file with a declared schema, optionally keeping undeclared columns as strings.

    Validation is lazy: an invalid record fails whichever job evaluates the DataFrame.
    """
    csv_file = open_csv(spark, path)
    first_col = schema.names[0]
    records = csv_file.typed(
        schema, csv_file.undeclared(schema, infer=False) if keep_undeclared else None
    )
    message = format_string(
        "bad record in %s, at %s %s",
        lit(path),
        lit(first_col),
        col("record")[first_col],
    )
    return records.filter(assert_true(col("fault").isNull(), message).isNull()).select(
        "record.*"
    )


def read_inferred(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, str] | None = None,
    skip_misfits: bool = False,
) -> DataFrame:
    """Read a CSV file with types inferred from the whole file, except for the columns named in `overrides`.

    Columns match the header, including empty and duplicate names, and an empty field is null for any type. A record
    with the wrong field count is dropped if `skip_misfits` is set, or else fails whichever job evaluates the DataFrame.
    """
    csv_file = open_csv(spark, path)
    types = zip(
        csv_file.header,
        csv_file.inferred_types(range(len(csv_file.header))),
        strict=True,
    )
    message = format_string("bad record in %s, at %s", lit(path), csv_file.field(0))
    assert_not_corrupt = assert_true(
        col(CORRUPT_RECORD_COLUMN).isNull(), message
    ).isNull()
    return (
        csv_file.aligned() if skip_misfits else csv_file.rows.filter(assert_not_corrupt)
    ).select(
        *(
            csv_file.field(i).cast((overrides or {}).get(name, dtype)).alias(name)
            for i, (name, dtype) in enumerate(types)
        )
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV part files with headers. Nulls are written as empty fields.

    Readers see the previous output until the new one is complete, and the new one from then on, even if the
    write is interrupted. The previous output is kept in a sibling `_replaced` directory.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    parent, name = posixpath.split(path)

    def promote_pending() -> None:
        if files.exists(spark, path + PENDING_SUFFIX):
            if files.exists(spark, path):
                files.move(
                    spark, path, posixpath.join(parent, "_replaced", uuid4().hex, name)
                )
            files.move(spark, path + PENDING_SUFFIX, path)

    staging_dir = posixpath.join(parent, f"_writing-{uuid4().hex}")
    rows.write.options(**CSV_OPTIONS, emptyValue="").csv(staging_dir)
    promote_pending()
    files.move(spark, staging_dir, path + PENDING_SUFFIX)
    promote_pending()
