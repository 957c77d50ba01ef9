"""Extract dates, hours and epoch seconds from log timestamps (``dd/Mon/yyyy:HH:mm:ss +hhmm``).

Reports use the date and hour as logged by the server, even if invalid. Ordering and duration
analyses use epoch seconds. Neither depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used by the Common Log Format.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE = rf"\d\d/(?:{'|'.join(MONTHS)})/\d\d\d\d"
_VALID_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_VALID_OFFSET = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"

# Matches the timestamp format only; numeric ranges are not validated.
TIMESTAMP = rf"{_DATE}:\d\d:\d\d:\d\d [+-]\d\d\d\d"


def _parse_two_digits(timestamp: Column, position: int) -> Column:
    return F.substring(timestamp, position, 2).cast("int")


def extract_date_string(timestamp: Column) -> Column:
    """Extract a ``yyyy-MM-dd`` string from a well-formed timestamp, without validating the date."""
    month_lookup = F.map_from_arrays(
        F.lit(list(MONTHS)), F.lit([f"{month:02d}" for month in range(1, 13)])
    )
    month = month_lookup[F.substring(timestamp, 4, 3)]
    return F.concat(
        F.substring(timestamp, 8, 4),
        F.lit("-"),
        month,
        F.lit("-"),
        F.substring(timestamp, 1, 2),
    )


def extract_hour(timestamp: Column) -> Column:
    """Extract the hour from a well-formed timestamp, even if it exceeds 23."""
    return _parse_two_digits(timestamp, 13)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a Gregorian date in years 1 to 9999, or return null if invalid."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def has_valid_local_time(timestamp: Column) -> Column:
    """Check whether the string starts with a valid date and time, ignoring any suffix."""
    return (
        timestamp.rlike(rf"\A{_DATE}:{_VALID_TIME}")
        & parse_date(extract_date_string(timestamp)).isNotNull()
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp string to epoch seconds using its UTC offset, or return null if invalid."""
    epoch_days = F.unix_date(parse_date(extract_date_string(timestamp))).cast("long")
    seconds = (
        extract_hour(timestamp) * HOUR
        + _parse_two_digits(timestamp, 16) * MINUTE
        + _parse_two_digits(timestamp, 19)
    )
    offset = (
        _parse_two_digits(timestamp, 23) * HOUR
        + _parse_two_digits(timestamp, 25) * MINUTE
    )
    sign = F.when(timestamp.contains("-"), -1).otherwise(1)
    is_valid = timestamp.rlike(rf"\A{_DATE}:{_VALID_TIME} {_VALID_OFFSET}\z")
    return F.when(is_valid, epoch_days * DAY + seconds - sign * offset)


def time_bucket_start(epoch_seconds: Column, bucket_seconds: int) -> Column:
    """Round ``epoch_seconds`` down to the start of its epoch-aligned bucket of width ``bucket_seconds``."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(bucket_seconds))
