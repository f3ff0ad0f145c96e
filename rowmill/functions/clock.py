"""UTC calendar fields and run log timestamp formatting, independent of the session time zone.

The run log format is ``dd/MM/yyyy HH:mm:ss.ss``. The digits after the dot repeat the seconds; they
are not fractional seconds. Spark's formatting functions use the session time zone, so the fields
are derived from epoch seconds instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    reverse,
    split,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rowmill.functions.numbers import floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

TIMESTAMP_FORMAT = "%d/%m/%Y %H:%M:%S.%S"
TIMESTAMP_PATTERN = (
    r"\A(\d\d)/(\d\d)/(?!0000)(\d{4}) ((?:[01]\d|2[0-3]):[0-5]\d):([0-5]\d)\.\5\z"
)


def utc_now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(UTC)


def format_timestamp(timestamp: datetime) -> str:
    """Format a timezone-aware datetime in the run log format."""
    return timestamp.astimezone(UTC).strftime(TIMESTAMP_FORMAT)


def clock_text(timestamp: Column) -> Column:
    """Format a timestamp column in the run log format."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    hour, minute, second = (
        lpad(floor(field).cast("string"), 2, "0")
        for field in (
            second_of_day / SECONDS_PER_HOUR,
            second_of_day / 60 % 60,
            second_of_day % 60,
        )
    )
    date = array_join(reverse(split(utc_date(timestamp).cast("string"), "-")), "/")
    colon = lit(":")
    return concat(date, lit(" "), hour, colon, minute, colon, second, lit("."), second)


def parse_timestamp(text: Column) -> Column:
    """Parse a run log timestamp. Return null unless the format is exact and the date is valid."""
    iso_text = regexp_replace(text, TIMESTAMP_PATTERN, "$3-$2-$1T$4:$5Z")
    return when(text.rlike(TIMESTAMP_PATTERN), iso_text.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
