"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10] and (sa[10:] in ("", " 00:00:00") and sb[10:] in ("", " 00:00:00"))
        return sa[:19] == sb[:19]
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, duck_con, sql, key=None, rel=1e-9, abs_=1e-9, columns=None):
    """Spark rows equal DuckDB rows (as multisets, or by ``key`` order), within float tolerance."""
    sp = spark_df.toPandas()
    dk = duck_con.execute(sql).df()
    cols = columns or list(sp.columns)
    assert list(sp.columns)[: len(cols)] == cols
    missing = [c for c in cols if c not in dk.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a = rows_of(sp.to_dict("records"), cols)
    b = rows_of(dk.to_dict("records"), cols)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the oracle"

    def sort_key(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r)

    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: sort_key([r[i] for i in idx]))
        b.sort(key=lambda r: sort_key([r[i] for i in idx]))
    else:
        a.sort(key=sort_key)
        b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        assert all(close(x, y, rel, abs_) for x, y in zip(ra, rb)), f"{ra} != {rb}"
