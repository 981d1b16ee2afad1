"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(lambda v: isinstance(v, (bool, np.bool_))).any():
            out[c] = s.astype(object).map(lambda v: None if v is None or v is pd.NA or v != v else str(bool(v)))
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            out[c] = s.astype(object).map(lambda v: None if v is None or v is pd.NA or v != v else str(v))
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if s.dtype == "float64":
            keys[c] = s.round(6).fillna(-1e300)
        else:
            keys[c] = s.map(lambda v: "\x00" if v is None else str(v))
    return keys


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6,
                     check_order: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    if not check_order:
        ka, ke = _sort_key(a), _sort_key(e)
        a = a.loc[ka.sort_values(list(ka.columns)).index].reset_index(drop=True)
        e = e.loc[ke.sort_values(list(ke.columns)).index].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype == "float64" and y.dtype == "float64":
            both_nan = x.isna() & y.isna()
            close = np.isclose(x.fillna(0), y.fillna(0), rtol=rtol, atol=atol) & (x.isna() == y.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        if bad.any():
            i = int(np.argmax(bad.to_numpy()))
            raise AssertionError(f"column {c}: {int(bad.sum())} rows differ, first at {i}: {x.iloc[i]!r} vs {y.iloc[i]!r}")
