"""Timestamp parsing and calendar arithmetic, all in UTC.

Parsing is split into a strict shape check (one regular expression) and an
explicit calendar build with ``try_make_timestamp``, so that the accepted
forms are exactly the documented ones rather than whatever a formatter
pattern happens to tolerate: one- or two-digit parts, a one- to four-digit
year taken literally, hours 1 to 12 with AM/PM in any case, real calendar
days only.

Hours and days are computed from epoch seconds, so they do not depend on
the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second AM|PM, single spaces, nothing around it.
TWELVE_HOUR_SHAPE = r"^\d{1,2}/\d{1,2}/\d{1,4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]\z"

# year-month-day hour:minute:second on a 24-hour clock.
TWENTY_FOUR_HOUR_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"

SECONDS_PER_DAY = 86400


def _int(parts: Column, i: int) -> Column:
    return F.get(parts, i).cast("int")


def twelve_hour_parts(text: Column) -> Column:
    """The seven parts of a ``M/d/y h:m:s a`` text, or null when its shape is wrong.

    Parsing is split in two so that a plan can keep the parts once and read
    them many times: in a generator, unlike a projection, a repeated
    sub-expression is evaluated each time it appears.
    """
    return F.when(text.rlike(TWELVE_HOUR_SHAPE), F.split(text, "[/ :]"))


def timestamp_from_12h_parts(parts: Column) -> Column:
    """Instant of the parts of a 12-hour time read as UTC; null if invalid.

    12 AM is midnight and 12 PM is noon; hours must be 1 to 12, minutes and
    seconds below 60, the year at least 1 and the day a real calendar day.
    """
    hour12 = _int(parts, 3)
    pm = F.upper(F.get(parts, 6)) == "PM"
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    minute, second = _int(parts, 4), _int(parts, 5)
    ok = hour12.between(1, 12) & (minute < 60) & (second < 60) & (_int(parts, 2) >= 1)
    built = F.try_make_timestamp(
        _int(parts, 2), _int(parts, 0), _int(parts, 1), hour24, minute, second, F.lit("UTC")
    )
    return F.when(ok, built)


def parse_12h(text: Column) -> Column:
    """Instant of a ``M/d/y h:m:s a`` wall time read as UTC; null if invalid.

    To read the wall time in another zone, pass the result to
    :func:`wall_time_in_zone`.
    """
    return timestamp_from_12h_parts(twelve_hour_parts(text))


def twenty_four_hour_parts(text: Column) -> Column:
    """The six parts of a ``y-M-d H:m:s`` text, or null when its shape is wrong."""
    return F.when(text.rlike(TWENTY_FOUR_HOUR_SHAPE), F.split(text, "[- :]"))


def timestamp_from_24h_parts(parts: Column) -> Column:
    """Instant of the parts of a 24-hour UTC time; null if invalid."""
    minute, second = _int(parts, 4), _int(parts, 5)
    ok = (_int(parts, 3) < 24) & (minute < 60) & (second < 60)
    built = F.try_make_timestamp(
        _int(parts, 0), _int(parts, 1), _int(parts, 2), _int(parts, 3), minute, second, F.lit("UTC")
    )
    return F.when(ok, built)


def parse_24h(text: Column) -> Column:
    """Instant of a ``y-M-d H:m:s`` UTC time; null if the text is not one."""
    return timestamp_from_24h_parts(twenty_four_hour_parts(text))


def either_form_as_24h(text: Column) -> Column:
    """A time in 12- or 24-hour form as a 24-hour text, without spaces and then one pair of double quotes around it.

    A text in neither form is only stripped, and fails to parse as it did.
    """
    bare = F.regexp_replace(F.trim(text), r'(?s)^"(.*)"\z', "$1")
    return F.coalesce(F.date_format(parse_12h(bare), "yyyy-MM-dd HH:mm:ss"), bare)


def utc(moment: datetime) -> Column:
    """A time as a literal; without a time zone it is read as UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)).cast("timestamp")


def utc_wall_time(ts: Column) -> Column:
    """UTC wall-clock reading of an instant as a zone-less timestamp.

    Every query runs with the session time zone pinned to UTC (see
    :func:`blotter.session.use_utc`), so the cast reads the UTC wall time.
    """
    return ts.cast("timestamp_ntz")


def wall_time_in_zone(instant_read_as_utc: Column, zone: str) -> Column:
    """The instant a wall time (stored as if UTC) denotes in ``zone``.

    A wall time that occurs twice (clocks set back) takes the earlier
    instant; one that does not exist (clocks set forward) gives null.
    """
    if zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return instant_read_as_utc
    return F.when(
        ~in_dst_gap(instant_read_as_utc, zone), F.to_utc_timestamp(instant_read_as_utc, zone)
    )


def in_dst_gap(instant_read_as_utc: Column, zone: str) -> Column:
    """True when the wall time (stored as if UTC) does not exist in ``zone``.

    A wall time skipped by a spring-forward jump does not survive the round
    trip wall time -> instant in ``zone`` -> wall time in ``zone``.
    """
    there = F.to_utc_timestamp(instant_read_as_utc, zone)
    back = F.from_utc_timestamp(there, zone)
    return back != instant_read_as_utc


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23, as an int."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def day_start(day: Column) -> Column:
    """UTC midnight starting ``day``, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def iso_utc_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` rendering of an instant in UTC."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))
