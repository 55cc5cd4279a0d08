"""Timestamp parsing and formatting. Timestamps are UTC TIMESTAMP_NTZ values; invalid input parses to null."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    find_in_set,
    get,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    split,
    substring,
    substring_index,
    trunc,
    unix_micros,
    when,
)

from ledgerspark.functions.binding import let
from ledgerspark.functions.text import ascii_lower

_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"
_SHORT_MONTHS = ",".join(month[:3].title() for month in _MONTHS.split(","))

# Timestamp in a Received header. The mail service only emits this format, always with a negative UTC offset.
RECEIVED_TIMESTAMP_PATTERN = (
    r"\b(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r" \d{4} \d{2}:\d{2}:\d{2} -\d{4} \(\w{3}\)"
)
_LONG_DATE_PATTERN = r"\A[A-Za-z]+ \d\d, (?!0000)\d{4}\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def time_literal(moment: datetime) -> Column:
    """Convert a datetime to a UTC TIMESTAMP_NTZ literal. Naive datetimes are assumed to be UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (timestamp - _epoch()).cast("bigint")


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + make_dt_interval(hours=hour(timestamp))


def period_start(timestamp: Column, period: str) -> Column:
    """Return the first day of the "month" or "quarter" as a date."""
    return trunc(timestamp.cast("date"), period)


def format_time(timestamp: Column) -> Column:
    """Text like "2024-06-07 13:05:00", cut to the second."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_long_date(text: Column) -> Column:
    """Parse a date like "June 07, 2024" to a midnight timestamp. The month name is case-insensitive."""
    month = find_in_set(ascii_lower(substring_index(text, " ", 1)), lit(_MONTHS))
    iso_date = concat_ws("-", substring(text, -4, 4), month, substring(text, -8, 2))
    return when(text.rlike(_LONG_DATE_PATTERN), iso_date.try_cast("timestamp_ntz"))


def parse_record_time(text: Column) -> Column:
    """A time written like "June 07, 2024", "2024-06-07" or "2024-06-07 13:05:00"."""
    return when(
        text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz")
    ).otherwise(parse_long_date(text))


def parse_instant(text: Column) -> Column:
    """An RFC 3339 time such as "2024-06-07T13:05:00.120Z"."""
    return when(
        text.rlike(_INSTANT_PATTERN), instant_to_utc(text.try_cast("timestamp_ltz"))
    )


def parse_received_header(header: Column) -> Column:
    """Parse the first timestamp in a Received header and convert it to UTC using its numeric offset."""

    def to_utc(parts: Column) -> Column:
        day, month, year, time_of_day, offset = (
            get(parts, index) for index in range(1, 6)
        )
        date = concat_ws("-", year, find_in_set(month, lit(_SHORT_MONTHS)), day)
        hours, minutes = (
            substring(offset, start, 2).try_cast("int") for start in (2, 4)
        )
        local_time = concat_ws(" ", date, time_of_day).try_cast("timestamp_ntz")
        return when(
            (hours < 24) & (year != "0000"),
            local_time + make_dt_interval(hours=hours, mins=minutes),
        )

    return let(
        split(regexp_extract(header, "(?U)" + RECEIVED_TIMESTAMP_PATTERN, 0), " "),
        to_utc,
    )


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))
