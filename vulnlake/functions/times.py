"""Timestamp parsing and calendar attributes. All dates are in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_CANONICAL_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN})\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    rf"(?<zone>{_TIMEZONE_PATTERN})?\z"
)

# Applied in order to reach canonical form: fill in separators, minutes, seconds and time zone.
_TIMESTAMP_NORMALIZATION_RULES = (
    (_ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.${fraction}0${zone}"),
    (r":(?=[:.])", ":00"),
    (r"\.\d+\z", "$0Z"),
)


def try_parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 calendar date and time to microsecond precision; null if invalid.

    The time zone defaults to UTC. Separators, seconds and minutes are optional, and a comma is
    accepted as the decimal separator. A plain cast would also accept just a year or a time of
    day, and would apply the session time zone.
    """
    normalized = text
    for pattern, replacement in _TIMESTAMP_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    canonical = F.when(text.rlike(_CANONICAL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalized
    )
    return canonical.try_cast("timestamp")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp and truncate it to milliseconds; invalid text fails the job."""
    parse_error = F.raise_error(F.concat(F.lit("not an ISO-8601 time: "), text))
    return F.coalesce(
        truncate_to_milliseconds(try_parse_timestamp(text)),
        F.when(text.isNotNull(), parse_error),
    )


def truncate_to_milliseconds(timestamp: Column) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_key(date: Column) -> Column:
    """Return a date as a YYYYMM integer."""
    return F.year(date) * 100 + F.month(date)


def date_key(date: Column) -> Column:
    """Return a date as a YYYYMMDD integer, the fact table's join key to the date dimension."""
    return month_key(date) * 100 + F.dayofmonth(date)


def calendar_parts(date: Column) -> list[Column]:
    """Return the ``year``, ``month``, ``day`` and ``quarter`` columns for a date."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.quarter(date).alias("quarter"),
    ]


def calendar_names(date: Column) -> list[Column]:
    """Return the ``day_name`` and ``month_name`` columns as full English names."""
    return [
        F.date_format(date, "EEEE").alias("day_name"),
        F.date_format(date, "MMMM").alias("month_name"),
    ]


def weekend_flag(date: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(date) >= 5).cast("int")
