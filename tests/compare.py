"""Comparison of two result tables with a float tolerance (NULL equals NULL)."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].where(out[c].notna(), None)
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-12) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = normalise(actual[cols])
    e = normalise(expected[cols])
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    # Sort on exact columns first, then on floats (rounded) to order the rest.
    exact = [c for c in cols if not pd.api.types.is_float_dtype(e[c])]
    floats = [c for c in cols if c not in exact]
    for c in floats:
        a[f"_k_{c}"] = pd.to_numeric(a[c], errors="coerce").round(6)
        e[f"_k_{c}"] = pd.to_numeric(e[c], errors="coerce").round(6)
    keys = exact + [f"_k_{c}" for c in floats]
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        if pd.api.types.is_float_dtype(e[c]) or pd.api.types.is_float_dtype(a[c]):
            x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
            y = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
            nan_x, nan_y = np.isnan(x), np.isnan(y)
            assert (nan_x == nan_y).all(), f"NULLs differ in {c}: {np.where(nan_x != nan_y)[0][:5]}"
            ok = np.isclose(x[~nan_x], y[~nan_y], rtol=rtol, atol=atol)
            assert ok.all(), f"{c} differs at {np.where(~ok)[0][:5]}: {x[~nan_x][~ok][:3]} vs {y[~nan_y][~ok][:3]}"
        else:
            xs = a[c].astype(object).where(a[c].notna(), None).tolist()
            ys = e[c].astype(object).where(e[c].notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None))]
            assert not bad, f"{c} differs at rows {bad[:5]}: {[xs[i] for i in bad[:3]]} vs {[ys[i] for i in bad[:3]]}"


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("galaxy_catalog", "emission_lines", "curve_files", "band_config", "grid_axes", "igm_transmission"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.sql(sql).df()
