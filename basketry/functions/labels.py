"""Business labels for weekdays, hours and customers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

HOURS = range(24)
WEEKDAYS = range(7)
WEEKEND = (0, 6)

# Names of weekdays 0 to 6.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Inclusive hour range of each time-of-day bucket, and the default label for all other hours.
DAY_PARTS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}
OTHER_DAY_PART = "night"

# Inclusive order count range of each customer segment, and the default label for all other counts.
SEGMENTS = {"one_time": (1, 1), "occasional": (2, 5), "regular": (6, 15)}
OTHER_SEGMENT = "frequent"


def range_label(
    value: Column, ranges: Mapping[str, tuple[int, int]], default: str
) -> Column:
    """Return the label of the first inclusive range containing the value, or `default` if none matches."""
    matches = (
        when(value.between(low, high), label) for label, (low, high) in ranges.items()
    )
    return coalesce(*matches, lit(default))


def is_valid_hour(hour: Column) -> Column:
    return hour.between(HOURS[0], HOURS[-1])


def day_name(weekday: Column) -> Column:
    """Map 0 through 6 to Sunday through Saturday, and any other value to null."""
    return when(weekday.isin(*WEEKDAYS), get(lit(list(DAY_NAMES)), weekday.cast("int")))


def is_weekend(weekday: Column) -> Column:
    """Return true for Saturday and Sunday, and false for any other value, including null."""
    return coalesce(weekday.isin(*WEEKEND), lit(False))


def time_of_day_bucket(hour: Column) -> Column:
    return range_label(hour, DAY_PARTS, OTHER_DAY_PART)


def customer_segment(total_orders: Column) -> Column:
    return range_label(total_orders, SEGMENTS, OTHER_SEGMENT)
