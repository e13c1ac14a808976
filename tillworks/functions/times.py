"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

SECONDS_PER_DAY = 86_400

# Source feed formats: 'yyyy-MM-dd' and 'yyyy-MM-dd HH:mm:ss[.fraction] Z'.
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)? Z\z"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp string in the feed format; null for any other format or an invalid date."""
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_LTZ), NULL)"


def parse_date(text: str) -> str:
    """Parse a date string in the feed format; null for any other format or an invalid date."""
    return f"IF({text} RLIKE r'{_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"


def date_literal(day: date) -> str:
    """Format a Python date as a SQL date literal."""
    return f"DATE'{day.isoformat()}'"


def to_local_date(timestamp: str, time_zone: str) -> str:
    """Convert a timestamp to a date in the given time zone."""
    local_seconds = f"unix_seconds(from_utc_timestamp({timestamp}, '{time_zone}'))"
    return f"date_from_unix_date(int(floor({local_seconds} / {SECONDS_PER_DAY})))"


def start_of_day(day: str, time_zone: str) -> str:
    """Convert a date to its start-of-day timestamp in the given time zone."""
    return f"to_utc_timestamp(timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L), '{time_zone}')"


def utc_micros(timestamp_ntz: str) -> str:
    """Convert a UTC time stored as TIMESTAMP_NTZ, such as ``landed_at``, to epoch microseconds."""
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {timestamp_ntz})"


def months_apart(start_date: str, end_date: str) -> str:
    """Count the month boundaries between two dates; for example, 31 January to 1 February is 1."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"
