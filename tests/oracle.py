"""Comparison of a Spark job with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("runs", "clusters", "cluster_bodies", "snapshots", "diag_log",
          "landed_lines", "check_targets")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _is_numeric(s: pd.Series) -> bool:
    return pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s)


def _as_float(s: pd.Series) -> np.ndarray:
    return pd.to_numeric(s, errors="coerce").astype("float64").to_numpy()


def _column_mismatch(a: pd.Series, b: pd.Series, rtol: float, atol: float) -> np.ndarray:
    if _is_numeric(a) or _is_numeric(b):
        x, y = _as_float(a), _as_float(b)
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rtol, atol=atol) | both_nan
        return ~close
    if a.dtype == object and len(a) and isinstance(a.dropna().iloc[0] if a.notna().any() else None,
                                                    (list, np.ndarray)):
        out = np.zeros(len(a), dtype=bool)
        for i, (u, v) in enumerate(zip(a, b)):
            if u is None or v is None:
                out[i] = not (u is None and v is None)
            else:
                u, v = np.asarray(u, dtype=float), np.asarray(v, dtype=float)
                out[i] = u.shape != v.shape or not np.allclose(u, v, rtol=rtol, atol=atol,
                                                                equal_nan=True)
        return out
    if pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
        x = pd.to_datetime(a).dt.tz_localize(None) if getattr(a.dt, "tz", None) else pd.to_datetime(a)
        y = pd.to_datetime(b).dt.tz_localize(None) if getattr(b.dt, "tz", None) else pd.to_datetime(b)
        return ~((x == y) | (x.isna() & y.isna())).to_numpy()
    na = a.isna().to_numpy() & b.isna().to_numpy()
    eq = (a.astype(object).to_numpy() == b.astype(object).to_numpy())
    return ~(eq | na)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys, rtol=1e-9, atol=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    if keys:
        got = got.sort_values(list(keys), na_position="first", kind="mergesort").reset_index(drop=True)
        want = want.sort_values(list(keys), na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for c in got.columns:
        mism = _column_mismatch(got[c], want[c], rtol, atol)
        for i in np.flatnonzero(mism)[:3]:
            bad.append((int(i), c, got.at[i, c], want.at[i, c]))
    assert not bad, f"mismatches (row, column, got, want): {bad[:8]}"
