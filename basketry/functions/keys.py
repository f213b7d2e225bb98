"""Hashed surrogate keys for tables whose grain spans several columns."""

from hashlib import md5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, get, lit, split, when

from basketry.functions.labels import HOURS, WEEKDAYS, is_valid_hour

# Replaces null key parts, so that (1, null) and (null, 1) get different keys.
NULL_PLACEHOLDER = "<null>"

DATE_KEYS = [
    md5(f"{day}-{hour}".encode(), usedforsecurity=False).hexdigest()
    for day in WEEKDAYS
    for hour in HOURS
]


def surrogate_key(*parts: Column) -> Column:
    """Return the lowercase MD5 hex digest of the parts, cast to strings and joined with '-'."""
    return F.md5(
        concat_ws(
            "-",
            *(coalesce(part.cast("string"), lit(NULL_PLACEHOLDER)) for part in parts),
        )
    )


def date_key(weekday: Column, hour: Column) -> Column:
    """Return the time-of-week dimension key, or null for a null weekday or an invalid hour.

    Keys for weekdays 0 to 6 are precomputed, so the lookup is cheap enough to run on every order line.
    """
    precomputed = get(
        split(lit(",".join(DATE_KEYS)), ","), (weekday * len(HOURS) + hour).cast("int")
    )
    key = when(weekday.between(WEEKDAYS[0], WEEKDAYS[-1]), precomputed).otherwise(
        surrogate_key(weekday, hour)
    )
    return when(weekday.isNotNull() & is_valid_hour(hour), key)
