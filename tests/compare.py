"""Row-set comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("activity_log", "export_files", "subjects")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got_raw = [tuple(r) for r in spark_df.collect()]
    got = normalized(got_raw)
    exp = normalized(expected)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[:3]}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_raw] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
