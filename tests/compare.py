"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tidewater.schemas import SOURCE_SCHEMAS


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with one view per source table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime(), digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _split(row):
    key = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _close(a, b, rel=1e-9, abs_=1e-9):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=abs_))


def _norm_rows(rows):
    return [tuple(_norm(v, 12) for v in row) for row in rows]


def compare_rows(actual_rows, expected_rows):
    """(missing, extra) rows after matching float columns with a tolerance."""
    groups = {}
    for row in expected_rows:
        k, f = _split(row)
        groups.setdefault(k, [[], []])[0].append(f)
    for row in actual_rows:
        k, f = _split(row)
        groups.setdefault(k, [[], []])[1].append(f)
    missing, extra = [], []
    for k, (exp, act) in groups.items():
        exp = sorted(exp, key=lambda t: tuple((x is None, x or 0.0) for x in t))
        act = sorted(act, key=lambda t: tuple((x is None, x or 0.0) for x in t))
        for i in range(max(len(exp), len(act))):
            if i >= len(exp):
                extra.append((k, act[i]))
            elif i >= len(act):
                missing.append((k, exp[i]))
            elif len(exp[i]) != len(act[i]) or not all(_close(a, b) for a, b in zip(exp[i], act[i])):
                missing.append((k, exp[i]))
                extra.append((k, act[i]))
    return missing, extra


def assert_same_rows(df, con, sql: str, digits: int = 6, check_columns: bool = True):
    """Assert the Spark frame and the SQL return the same bag of rows (floats to ~1e-9)."""
    rel = con.sql(sql)
    cols = rel.columns
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    expected = _norm_rows(rel.fetchall())
    actual = _norm_rows([tuple(r) for r in df.collect()])
    missing, extra = compare_rows(actual, expected)
    assert not missing and not extra, (
        f"{len(missing)} rows missing, e.g. {missing[:3]}; {len(extra)} extra, e.g. {extra[:3]}")
    return len(actual)
