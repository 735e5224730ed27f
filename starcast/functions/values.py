"""Parsers that convert raw string fields to typed values.

Each parser accepts one format and returns null otherwise, so an invalid value never fails a job.
The format is validated before casting because Spark's casts are more lenient than the feed formats:
they accept `NaN` and `1d` as numbers, `yes` as a boolean and `2020` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *"
_TIMESTAMP = r" *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?Z?)? *"
_COMPACT_DATE = r"(?!0000)(\d{4})(\d\d)(\d\d)"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]?\d"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero."""
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(matches(text, _DECIMAL), rounded)


def number(text: Column) -> Column:
    """Parse a decimal string as a double. Accepts exactly the same inputs as `whole_number`."""
    return F.when(whole_number(text).isNotNull(), text.try_cast("double"))


def flag(text: Column) -> Column:
    """Parse `true` or `false` (case-insensitive) as a boolean."""
    return F.when(matches(text, "(?i)true|false"), text.try_cast("boolean"))


def timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` or its ISO form as local time; date-only values map to midnight.

    The feeds append `Z` to times that are actually local, so no time zone conversion is applied.
    """
    return F.when(matches(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def compact_day(text: Column) -> Column:
    """Parse `yyyyMMdd` as a date."""
    iso_date = F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
    return F.when(matches(text, _COMPACT_DATE), iso_date.try_cast("date"))


def minute_of_day(text: Column) -> Column:
    """Parse `H:m` as minutes since midnight."""
    hour, minute = _split_hour_minute(text)
    return F.when(
        matches(text, _TIME_OF_DAY), hour.try_cast("int") * 60 + minute.try_cast("int")
    )


def clock_time(text: Column) -> Column:
    """Normalize `H:m` to an `HH:mm:ss` string, which sorts and compares chronologically."""
    hour, minute = (F.lpad(part, 2, "0") for part in _split_hour_minute(text))
    return F.when(
        matches(text, _TIME_OF_DAY), F.concat_ws(":", hour, minute, F.lit("00"))
    )


def _split_hour_minute(text: Column) -> tuple[Column, Column]:
    return F.substring_index(text, ":", 1), F.substring_index(text, ":", -1)
