"""Column expressions for CSV records: field parsing, validation and type inference."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from basketry.functions.numbers import parse_decimal, parse_integer

# Matches a quoted field (inner quotes doubled), an unquoted field up to the next comma, or an empty field.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'

# Candidate types for inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def has_open_quote(text: Column) -> Column:
    """Return whether the text has a quoted field that is not properly closed, e.g. because the line ends inside it."""
    return text.contains('"') & ~text.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Returns an empty array if a quote is not properly closed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    return (
        when(~record.contains('"'), split(record, ","))
        .when(has_open_quote(record), array())
        .otherwise(transform(raw_fields, unquote))
    )


def integer_fault(text: Column) -> Column:
    return when(text.isNull(), "empty_integer").when(
        parse_integer(text).isNull(), "bad_integer"
    )


def number_fault(text: Column) -> Column:
    return when(text.isNotNull() & parse_decimal(text).isNull(), "bad_number")


# Validator for each declared type, returning an error reason or null. String fields are always valid.
FIELD_VALIDATORS = {"bigint": integer_fault, "double": number_fault}


def get_record_error(
    is_corrupt: Column, field_errors: Iterable[tuple[Column, Column]]
) -> Column:
    """Return a record's first validation error as a (reason, column_name) struct, or null if the record is valid.

    A field count that differs from the header's (`is_corrupt`) takes precedence. Otherwise, the first
    (reason, column name) pair in `field_errors` with a non-null reason is used.
    """
    candidates = [
        (when(is_corrupt, "field_count"), lit(None).cast("string")),
        *field_errors,
    ]
    errors = (
        when(
            reason.isNotNull(),
            struct(reason.alias("reason"), name.alias("column_name")),
        )
        for reason, name in candidates
    )
    return coalesce(*errors)


def inferred_type(text: Column) -> Column:
    """Return an aggregate expression for the narrowest type that fits all non-null values, defaulting to string."""
    type_index = when(parse_integer(text).isNotNull(), 0).when(
        parse_decimal(text).isNotNull(), 1
    )
    return coalesce(
        get(lit(list(INFERRED_TYPES)), F.max(type_index.when(text.isNotNull(), 2))),
        lit("string"),
    )
