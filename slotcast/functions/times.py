"""Parse wall-clock timestamps and compute intervals, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd', and 'yyyy MM dd HH:mm:ss' with an optional UTC offset. Year 0000 is invalid.
DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4} [0-9]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[+-][0-9]{2}:[0-9]{2})?\z"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def parse_day(text: Column) -> Column:
    """Parse a zero-padded 'yyyy-MM-dd' string as a date. Any other input returns null."""
    return F.when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse a zero-padded 'yyyy MM dd HH:mm:ss' string as a ``timestamp_ntz``.

    A trailing UTC offset is dropped without adjusting the time. Malformed strings and invalid
    timestamps return null, or fail the job if ``strict`` is set.
    """
    iso_text = F.concat(
        F.replace(text.substr(1, 10), F.lit(" "), F.lit("-")), text.substr(11, 9)
    )
    timestamp = F.when(text.rlike(TIME_PATTERN), iso_text.try_cast("timestamp_ntz"))
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.format_string("unreadable time '%s'", text))
    return F.coalesce(timestamp, F.when(text.isNotNull(), parse_error))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("interval second").cast("bigint")


def seconds_to_hours(seconds: Column) -> Column:
    """Convert ``seconds`` to fractional hours."""
    return seconds / SECONDS_PER_HOUR


def seconds_to_days(seconds: Column) -> Column:
    """Convert ``seconds`` to 24-hour days, rounding down (e.g. -3600 becomes -1)."""
    return F.floor(seconds / SECONDS_PER_DAY)
