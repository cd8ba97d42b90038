"""Expressions for ``TIMESTAMP_NTZ`` values, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    extract,
    lit,
    make_dt_interval,
    raise_error,
    schema_of_variant,
    timestamp_add,
    to_json,
    when,
)

# Supported range in epoch milliseconds: the start of year 1 to the end of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

# yyyy-MM-dd HH:mm:ss, excluding year 0000.
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    in_range = millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return when(in_range, timestamp_add("MILLISECOND", millis, epoch))


def from_datetime_string(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string, returning null if it is invalid."""
    return when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp(value: Column) -> Column:
    """Parse a JSON integer as epoch milliseconds or a JSON string as an ISO-style timestamp.

    ``value`` is a variant. Any other non-null value fails the job, including numeric strings.
    """
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    timestamp = coalesce(
        when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz")),
        when(variant_type == "BIGINT", from_epoch_millis(value.try_cast("bigint"))),
        raise_error(concat(lit("Not a timestamp: "), to_json(value))),
    )
    return when(text.isNotNull(), timestamp)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; ``datediff`` counts calendar days."""
    return extract(lit("DAY"), end - start)


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract ``days`` 24-hour periods from a timestamp."""
    return timestamp - make_dt_interval(lit(days))
