"""Column expressions shared by the operators: wall-clock parsing, hour
conversions, rounding rules and unit-suffixed measurements.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from nestlog.functions.time import (
    HOUR_US,
    MINUTE_US,
    NIGHT_END_HOUR,
    NIGHT_START_HOUR,
    hour_bucket,
    is_bad_wallclock,
    parse_wallclock,
    round_hours,
    seconds_of_day,
    to_hours,
    us_between,
    wall_micros,
    week_start,
)

__all__ = [
    "HOUR_US",
    "MINUTE_US",
    "NIGHT_END_HOUR",
    "NIGHT_START_HOUR",
    "hour_bucket",
    "is_bad_wallclock",
    "parse_wallclock",
    "round_hours",
    "seconds_of_day",
    "to_hours",
    "us_between",
    "wall_micros",
    "week_start",
]
