"""Row-set comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(out, columns)


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got, want, key_len: int | None = None, rel=1e-9, abs_=1e-6):
    """Equal multisets of rows: sorted on the key columns, values compared with a tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    k = key_len or len(got[0]) if got else 0
    g = sorted(got, key=lambda r: _sort_key(r[:k]) + _sort_key(r))
    w = sorted(want, key=lambda r: _sort_key(r[:k]) + _sort_key(r))
    for a, b in zip(g, w):
        assert _close(a, b, rel, abs_), f"row differs:\n got  {a}\n want {b}"
