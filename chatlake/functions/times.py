"""Date and time functions on UTC epoch seconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_utc_time(text: Column) -> Column:
    """Whether the text is a real time spelled exactly like ``2024-02-29T18:05:09Z``."""
    return (
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z")
        & text.try_cast("date").isNotNull()
    )


def is_iso_timestamp_with_zone(text: Column) -> Column:
    """Return whether ``text`` has ISO timestamp format with ``Z`` or an offset; fractional seconds are optional."""
    return text.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:[.][0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
    )


def epoch_seconds(text: Column) -> Column:
    """Convert a string that passed ``is_utc_time`` or ``is_iso_timestamp_with_zone`` to epoch seconds."""
    return F.unix_seconds(text.try_cast("timestamp_ltz"))


def parse_strict_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``2024-02-29``; return null if it is malformed or invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def period_index(seconds: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the time, counted from the epoch; negative before 1970."""
    return F.floor(
        (F.col(seconds) if isinstance(seconds, str) else seconds) / period_seconds
    )


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(seconds, DAY).cast("int"))


def utc_month(seconds: Column | str) -> Column:
    """Truncate epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_date(seconds), "month")


def hour_of_day(seconds: Column | str) -> Column:
    """Extract the hour of day (0 to 23) from epoch seconds."""
    return F.pmod(period_index(seconds, HOUR), F.lit(24)).cast("int")


def format_utc_timestamp(seconds: Column) -> Column:
    """Epoch seconds spelled like ``2024-02-29T18:05:09Z``."""
    timestamp_ntz = F.timestamp_add(
        "second", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def utc_midnight_seconds(day: date) -> int:
    """Return the epoch seconds of midnight UTC at the start of ``day``."""
    return (day - date(1970, 1, 1)).days * DAY
