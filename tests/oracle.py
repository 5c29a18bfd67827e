"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
from collections import Counter

import duckdb

from meadow.tables import SOURCE_TABLES, table_path


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    return value


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    ours = [tuple(r) for r in spark_df.collect()]
    theirs = duckdb_rows(sql, data_dir)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in ours] == [tuple(_norm(v) for v in r) for r in theirs]
    else:
        a, b = normalized(ours), normalized(theirs)
        extra, missing = (sorted(d.elements(), key=repr) for d in (a - b, b - a))
        # Equal floats may lie on either side of a rounding border.
        if len(extra) != len(missing) or not all(map(_close, extra, missing)):
            raise AssertionError(f"only in Spark: {extra[:5]}; only in DuckDB: {missing[:5]}")


def physical_plan(df, mode: str = "formatted") -> str:
    """The physical plan that ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
