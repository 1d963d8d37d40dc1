"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os

import duckdb

TABLES = ["startup_raw", "external_company", "scoring_request", "text_vector", "risk_model"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def _close(a, b, tol):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == len(b) and all(isinstance(x, tuple) and len(x) == 2 and isinstance(x[0], str)
                                    for x in a + b):
            return all(_close(x[1], y[1], tol) for x, y in zip(a, b))
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def coarse(v):
        if isinstance(v, float):
            return round(v, 4)
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v
    return json.dumps(coarse(row), default=str)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, sql, sf_dir, key=None, tol=1e-6, columns=True, json_cols=()):
    """Spark result equals the DuckDB query: same columns, same rows (by key), numbers within tol."""
    con = duck(sf_dir)
    if columns:
        names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
        assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    got, want = spark_rows(df), duck_rows(con, sql)
    if json_cols:
        idx = [df.columns.index(c) for c in json_cols]
        fix = lambda r: tuple(_norm(json.loads(v)) if i in idx and v is not None else v for i, v in enumerate(r))
        got, want = [fix(r) for r in got], [fix(r) for r in want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key is not None:
        idx = [df.columns.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in got}
        wk = {tuple(r[i] for i in idx): r for r in want}
        assert len(gk) == len(got), "key not unique in result"
        assert gk.keys() == wk.keys(), f"keys differ: {list(gk.keys() - wk.keys())[:3]} / {list(wk.keys() - gk.keys())[:3]}"
        pairs = [(gk[k], wk[k]) for k in gk]
    else:
        pairs = list(zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)))
    bad = [(g, w) for g, w in pairs if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
