"""Compare a Spark result with a DuckDB result, row for row."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con.sql(sql).df()


def _normal(col: pd.Series) -> pd.Series:
    if isinstance(col.dtype, pd.DatetimeTZDtype):
        return col.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(col):
        return col.astype("datetime64[us]")
    if col.dtype == object and col.dropna().map(lambda v: hasattr(v, "year")).all() and col.notna().any():
        return pd.to_datetime(col).astype("datetime64[us]")
    return col


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-6):
    assert list(actual.columns) == list(expected.columns) or set(actual.columns) == set(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = actual.apply(_normal).sort_values(list(keys)).reset_index(drop=True)
    b = expected.apply(_normal).sort_values(list(keys)).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in x]
            ys = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in y]
            xs = [bool(v) if isinstance(v, (bool, np.bool_)) else v for v in xs]
            ys = [bool(v) if isinstance(v, (bool, np.bool_)) else v for v in ys]
            bad = [i for i, (u, v) in enumerate(zip(xs, ys)) if u != v]
            assert not bad, f"column {c} differs at rows {bad[:5]}: {[xs[i] for i in bad[:3]]} vs {[ys[i] for i in bad[:3]]}"
