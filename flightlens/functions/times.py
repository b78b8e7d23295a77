"""Date and time SQL expressions, computed on epoch offsets to be independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from flightlens.functions.numbers import double
from flightlens.functions.text import quoted

HUB_TIMEZONE = "Europe/Berlin"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# JSON options that round-trip timestamps losslessly.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Group 1 is the date and optional time of day. Group 2 is the UTC offset, which requires a time.
_TIMESTAMP_PATTERN = (
    r"\A[ \t\r\n]*+(?!0000)"
    r"(\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?|(?![Z+-])))"
    r"(?:Z|([+-](?:(?:0\d|1[0-7])(?::[0-5]\d)?|18(?::00)?)))?"
    r"[ \t\r\n]*+\z"
)


def parse_utc(text: str) -> str:
    """Parse a timestamp string, returning null if it is malformed or not a valid date and time.

    The accepted format is a date, optionally followed by a space or ``T`` and a time with or
    without seconds, optionally followed by ``Z`` or an offset. The zone defaults to UTC. Missing
    fields are padded with zeros because Spark's cast requires all of them.
    """
    wall_time, offset = (
        f"regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', {group})" for group in (1, 2)
    )
    padded_wall_time = (
        f"overlay('0000-00-00 00:00:00.000000' PLACING {wall_time} FROM 1)"
    )
    zone = f"IF(endswith({text}, 'Z'), 'Z', overlay('+00:00' PLACING {offset} FROM 1))"
    return f"try_cast({padded_wall_time} || {zone} AS TIMESTAMP)"


def timestamp_literal(dt: datetime) -> str:
    """Format a Python datetime as a SQL literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    micros = (aware_dt - EPOCH) // timedelta(microseconds=1)
    return f"timestamp_micros({micros}L)"


def date_literal(day: date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def add_micros(ts: str, micros: int) -> str:
    """Add a number of microseconds to a timestamp."""
    return f"timestamp_micros(unix_micros({ts}) + {micros}L)"


def floor_timestamp(ts: str, micros: int) -> str:
    """Round a timestamp down to the start of its UTC interval of ``micros`` microseconds."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {micros}L))"


def micros_between(start: str, end: str) -> str:
    """Return ``end - start`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def minutes_between(start: str, end: str) -> str:
    """Return ``end - start`` in fractional minutes."""
    return f"({micros_between(start, end)} / {double(MICROS_PER_MINUTE)})"


def minutes_to_micros(minutes: str) -> str:
    """Convert minutes to integer microseconds, so that sums do not depend on row order."""
    return f"bigint(rint({minutes} * {double(MICROS_PER_MINUTE)}))"


def utc_date(ts: str) -> str:
    """Extract the UTC calendar date."""
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400D)))"


def is_on_utc_date(ts: str, day: date) -> str:
    """Check whether a timestamp falls on a UTC date, using a range to allow predicate pushdown."""
    start = datetime(day.year, day.month, day.day)
    return f"({ts} >= {timestamp_literal(start)} AND {ts} < {add_micros(timestamp_literal(start), MICROS_PER_DAY)})"


def utc_hour(ts: str) -> str:
    """Extract the UTC hour, from 0 to 23."""
    return f"int(pmod(unix_micros({ts}), {MICROS_PER_DAY}L) DIV {MICROS_PER_HOUR}L)"


def utc_minute(ts: str) -> str:
    """Extract the minute of the UTC hour."""
    return f"int(pmod(unix_micros({ts}), {MICROS_PER_HOUR}L) DIV {MICROS_PER_MINUTE}L)"


def format_utc(ts: str) -> str:
    """Format a timestamp in UTC with second precision, e.g. ``2026-03-28 05:35:00+00:00``."""
    wall_time = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * unix_seconds({ts})"
    return f"string({wall_time}) || '+00:00'"


def local_date(ts: str, zone: str = HUB_TIMEZONE) -> str:
    """Extract the calendar date in the given time zone."""
    return utc_date(f"from_utc_timestamp({ts}, {quoted(zone)})")


def local_hour(ts: str, zone: str = HUB_TIMEZONE) -> str:
    """Extract the hour in the given time zone, from 0 to 23."""
    return utc_hour(f"from_utc_timestamp({ts}, {quoted(zone)})")
