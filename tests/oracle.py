"""Compare a job's DataFrame with reference SQL run on DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return pd.DataFrame(rel.fetchall(), columns=cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_same(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(rec: dict, cols: list[str]):
    out = []
    for c in cols:
        v = _norm(rec[c])
        if isinstance(v, float):
            v = round(v, 5)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None,
                        rel: float = 1e-6) -> None:
    """Same columns and rows; ``keys=None`` compares the rows as a multiset."""
    assert sorted(actual.columns) == sorted(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if keys is None:
        cols = list(actual.columns)
        a = sorted(actual.to_dict("records"), key=lambda r: _sort_key(r, cols))
        e = sorted(expected.to_dict("records"), key=lambda r: _sort_key(r, cols))
        for got, rec in zip(a, e):
            for c in cols:
                assert _same(_norm(got[c]), _norm(rec[c]), rel), (
                    f"row {rec} column {c}: {got[c]!r} vs {rec[c]!r}")
        return
    a_rows = {}
    for rec in actual.to_dict("records"):
        key = tuple(_norm(rec[k]) for k in keys)
        assert key not in a_rows, f"repeated key {key}"
        a_rows[key] = rec
    for rec in expected.to_dict("records"):
        key = tuple(_norm(rec[k]) for k in keys)
        assert key in a_rows, f"missing key {key}"
        got = a_rows[key]
        for c in actual.columns:
            assert _same(_norm(got[c]), _norm(rec[c]), rel), (
                f"key {key} column {c}: {got[c]!r} vs {rec[c]!r}")


def to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def check(df, data_dir: str, sql: str, keys: list[str] | None, rel: float = 1e-6) -> None:
    assert_frames_match(to_pandas(df), run_sql(data_dir, sql), keys, rel)
