"""Number parsing and arithmetic that behave the same with and without Spark's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    raise_error,
    try_divide,
    when,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Beyond this many decimal places, a mean depends on the floating-point summation order.
RELIABLE_DECIMAL_PLACES = 11


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint. Return null for other text or on 64-bit overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for other text, such as 'NaN', '1d' or '30+'."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_padded_integer(text: Column, field_name: str) -> Column:
    """Parse a zero- or space-padded integer as a bigint. Any other non-null text fails the job."""
    parse_error = raise_error(concat(lit(f"{field_name} is not an integer: "), text))
    return when(text.isNotNull(), coalesce(text.try_cast("bigint"), parse_error))


def rounded_quotient(total: Column, count: Column, places: int) -> Column:
    """Divide two integers exactly, rounding half away from zero."""
    scale = 10**places
    scaled_quotient = call_function(
        "div", F.abs(total) * (2 * scale) + count, count * 2
    )
    return when(total < 0, -scaled_quotient).otherwise(scaled_quotient) / scale


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Divide a sum of doubles by its count, rounding half away from zero. Return null if the count is 0."""
    return F.round(F.round(try_divide(total, count), RELIABLE_DECIMAL_PLACES), places)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))
