"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FOOTBALL_TABLES = ["goalscorers", "match_results", "minute_segments", "tournament_competitions"]


def duck(data_dir: str, tables=FOOTBALL_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _canon(value, digits):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return (2, f"{float(value):.{digits}g}")
    if isinstance(value, int):
        return (2, f"{float(value):.{digits}g}" if abs(value) > 2**53 else str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, value.isoformat())
    if isinstance(value, dt.date):
        return (3, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (4, tuple(_canon(v, digits) for v in value))
    return (5, str(value))


def canonical_rows(rows, digits=9):
    return sorted(tuple(_canon(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir, sql, tables=FOOTBALL_TABLES):
    con = duck(data_dir, tables)
    try:
        return con.execute(sql).fetchall(), [d[0] for d in con.description]
    finally:
        con.close()


def assert_matches_sql(df, data_dir, sql, digits=9, tables=FOOTBALL_TABLES):
    expected, names = duck_rows(data_dir, sql, tables)
    assert df.columns == names, (df.columns, names)
    got = canonical_rows(spark_rows(df), digits)
    want = canonical_rows(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
