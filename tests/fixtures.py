"""Small invented activity logs for the tests, built as raw delivered lines.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from nestlog.sources.exports import RAW_SCHEMA

ARRIVAL = dt.datetime(2024, 3, 8, 12, 0)

# One child's export: (line, type, start, end, start condition, start
# location, end condition). Each line pins one rule; see the test module.
GOLDEN = [
    (1, "Sleep", "2024-03-01 20:00", "2024-03-02 04:00", None, None, None),
    (2, "Feed", "2024-03-02 07:00", None, None, None, None),
    (3, "Sleep", "2024-03-02 09:00", "2024-03-02 10:15", None, None, None),
    (4, "Growth", "2024-03-02 11:00", None, "5.2kg", "58cm", "39.5cm"),
    (5, "Sleep", "2024-03-02 19:00", "2024-03-03 01:00", None, None, None),
    (6, "Sleep", "2024-03-03 02:00", "2024-03-03 05:00", None, None, None),
    (7, "Sleep", "2024-03-03 05:30", "2024-03-03 06:30", None, None, None),
    (8, "Feed", "2024-03-03 08:00", "2024-03-03 08:20", "Formula", "Bottle", "120ml"),
    (9, "Sleep", "2024-03-03 21:00", None, None, None, None),
    (10, "Sleep", "2024-03-03 17:00", "2024-03-03 19:00", None, None, None),
    (11, "Sleep", "2024-03-03 22:00", "2024-03-04 00:00", None, None, None),
    (12, "Sleep", "2024-03-04 12:00", "2024-03-04 12:45", None, None, None),
    (13, "Growth", "2024-03-04 14:00", None, "5.4kg", None, None),
    (14, "Sleep", "2024-03-04 20:00", "2024-03-06 02:00", None, None, None),
    (15, "Sleep", "2024-03-06 10:00", None, None, None, None),
    (16, "Other", "2024-03-06 11:00", "2024-03-06 11:05", None, None, None),
    (17, "Sleep", "2024-03-06 21:00", "2024-03-07 05:00", None, None, None),
    (18, "Feed", "2024-03-07 06:00", None, None, None, None),
    (19, "Feed", "2024-03-07 07:00", "2024-03-07 07:15", None, None, None),
    (20, "Feed", None, None, None, None, None),
]


def raw_rows(lines, file_id: int = 1, subject_id: int = 1, arrival: dt.datetime = ARRIVAL):
    """Raw activity_log rows for lines of one export."""
    return [
        (file_id, n, subject_id, t, s, e, sc, sl, ec, None, arrival)
        for n, t, s, e, sc, sl, ec in lines
    ]


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
