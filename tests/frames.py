"""Helpers for comparing a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["offer_snapshots", "poll_responses", "listing_dump", "legacy_export", "offer_history"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with a view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm_value(v)
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            row.append(v)
        rows.append(tuple(row))

    def sort_key(r):
        out = []
        for x in r:
            if x is None:
                out.append((0, 0.0, ""))
            elif isinstance(x, (int, float)) and not isinstance(x, bool):
                out.append((1, round(float(x), 6), ""))
            else:
                out.append((2, 0.0, str(x)))
        return tuple(out)
    return sorted(rows, key=sort_key)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Same multiset of rows over ``expected``'s columns (floats compared
    with a tolerance, NULL equal to NULL and to NaN)."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a, e = normalize(actual, cols), normalize(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            assert close(x, y, rel, abs_tol), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
