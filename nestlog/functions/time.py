"""Wall-clock time helpers.

Log times are local wall clock with minute resolution and no zone, so every
value stays ``TIMESTAMP_NTZ``. Functions that go through the session time zone
(``date_trunc``, ``date_format``, ``unix_timestamp``) are avoided on purpose:
under a zone with daylight saving they shift times inside the gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Night runs from 18:00 to 06:00: an interval whose midpoint hour is >= 18 or
# < 6 is a night sleep.
NIGHT_START_HOUR = 18
NIGHT_END_HOUR = 6

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000

# year-month-day hour:minute, with leading zeros optional on every field but
# the year.
WALLCLOCK_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}\z"


def parse_wallclock(c: Column) -> Column:
    """Parse ``yyyy-M-d H:m`` text into TIMESTAMP_NTZ.

    Returns null for null input and for text that is not a real calendar date
    and time in that layout (seconds, other orders, words, 30 February). One
    regular-expression match guards the layout; the cast, which goes through no
    time zone, then rejects impossible dates.
    """
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def is_bad_wallclock(c: Column) -> Column:
    """True when the text is present but does not parse as a wall-clock time."""
    return c.isNotNull() & parse_wallclock(c).isNull()


def wall_micros(ts: Column) -> Column:
    """A wall-clock time as microseconds since 1970-01-01 00:00, computed from
    its date and time fields only.

    ``timestamp_diff`` on TIMESTAMP_NTZ goes through the session time zone and
    shifts times that fall in a daylight-saving gap; this does not.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(HOUR_US)
        + F.minute(ts).cast("long") * F.lit(MINUTE_US)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def us_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative when end comes first."""
    return wall_micros(end) - wall_micros(start)


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a wall-clock time, as an int."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("int")).cast("int")


def hour_bucket(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 wall clock, as a long.

    Used to cut one subject's rows into bounded, time-ordered slices.
    """
    return F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday maps to 0.
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def to_hours(us: Column) -> Column:
    """Microseconds as unrounded hours."""
    return us / F.lit(float(HOUR_US))


def round_hours(us: Column, digits: int) -> Column:
    """Microseconds as hours rounded to ``digits`` decimals, halves away from
    zero.

    The division by a power-of-ten fraction of an hour comes first and the
    rounding works on that quotient, so a value that is exact in microseconds
    (75 minutes -> 12.5 tenths of an hour) rounds the same on every engine.
    """
    scale = 10**digits
    return F.round(us / F.lit(float(HOUR_US) / scale), 0) / F.lit(float(scale))
