"""Comparing result frames as multisets of rows."""

import math

import numpy as np
import pandas as pd


def _key(df, floats, others):
    k = df[others].astype(str) if others else pd.DataFrame(index=df.index)
    for c in floats:
        k[c] = df[c].map(lambda v: "nan" if v is None or (isinstance(v, float) and math.isnan(v)) else f"{float(v):.6g}")
    return k


def _sorted(df, floats, others):
    k = _key(df, floats, others)
    order = np.lexsort([k[c].values for c in reversed(list(k.columns))])
    return df.iloc[order].reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert sorted(got.columns) == sorted(exp.columns)
    got = got[list(exp.columns)].copy()
    exp = exp.copy()
    for df in (got, exp):
        for c in df.columns:
            if str(df[c].dtype).startswith("datetime64"):
                df[c] = df[c].astype("datetime64[us]").astype(str)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    floats = [c for c in exp.columns if exp[c].dtype.kind == "f" or got[c].dtype.kind == "f"]
    others = [c for c in exp.columns if c not in floats]
    g, e = _sorted(got, floats, others), _sorted(exp, floats, others)
    for c in others:
        a, b = g[c].astype(str).values, e[c].astype(str).values
        assert (a == b).all(), f"column {c} differs: {a[a != b][:3]} vs {b[a != b][:3]}"
    for c in floats:
        a = pd.to_numeric(g[c], errors="coerce").astype(float).values
        b = pd.to_numeric(e[c], errors="coerce").astype(float).values
        ok = np.isclose(a, b, rtol=rtol, atol=1e-12, equal_nan=True) | (a == b)
        assert ok.all(), f"column {c} differs: {a[~ok][:3]} vs {b[~ok][:3]}"
