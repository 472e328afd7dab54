"""Timestamp parsing and calendar keys. All functions use UTC, regardless of the session time zone."""

import re
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    substr,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Timestamp formats written by devices and export tools. No string matches more than one.
TIME_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ddMM-yyyy HH:mm:ss",
    "yyyyMM-dd HH:mm:ss",
    "ddMM-yyyy",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "dd-MM-yyyy",
)

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_CLOCK = r"[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def _layout_to_regex(layout: str) -> str:
    """Build a regex that matches the exact field widths of `layout` and rejects year 0000."""
    pattern = re.sub("[yMdHms]", "[0-9]", layout.replace("yyyy", "(?!0000)yyyy"))
    return r"\A" + pattern.replace("[.SSSSSS]", r"(\.[0-9]{1,6})?") + r"\z"


def _to_iso_order(text: Column, layout: str) -> Column:
    """Reformat the date part of `text` from `layout` to `yyyy-MM-dd`."""
    date_layout = layout.split(" ")[0]
    if date_layout == "yyyy-MM-dd":
        return text
    fields = [
        substring(text, layout.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    ]
    return concat(concat_ws("-", *fields), substr(text, lit(len(date_layout) + 1)))


def as_utc_timestamp(naive_timestamp: Column) -> Column:
    """Interpret a date or a timezone-naive timestamp as UTC."""
    since_epoch = naive_timestamp.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def _parse_iso(text: Column) -> Column:
    has_zone = text.rlike(rf"{_ISO_DATE}{_ISO_CLOCK}{_ISO_ZONE}\z")
    is_naive = text.rlike(rf"{_ISO_DATE}({_ISO_CLOCK})?\z")
    return when(has_zone, text.try_cast("timestamp")).when(
        is_naive, as_utc_timestamp(text)
    )


def parse_timestamp(text: Column, iso: bool = False) -> Column:
    """Parse a timestamp in one of `TIME_LAYOUTS`; return null for other formats and invalid dates or times.

    With `iso`, also accept the remaining ISO 8601 forms: date only, a `T` separator and a time zone offset.
    Normalizing the string and casting once is twice as fast as Spark's pattern parsers, which are also slow to fail.
    """
    normalized = [
        when(text.rlike(_layout_to_regex(layout)), _to_iso_order(text, layout))
        for layout in TIME_LAYOUTS
    ]
    parsed = as_utc_timestamp(coalesce(*normalized))
    return coalesce(parsed, _parse_iso(text)) if iso else parsed


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the period of length `seconds` that contains `timestamp`, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str = "timestamp") -> Column:
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def start_of_day(day: date) -> Column:
    """Return the timestamp for 00:00 UTC on `day`."""
    return timestamp_seconds(lit(int(datetime.combine(day, time(), UTC).timestamp())))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def follows_within(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether `end` is at most `seconds` after `start`, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) <= seconds * MICROS_PER_SECOND
