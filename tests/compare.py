"""Comparing a Spark result with an independently computed one."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo is not None else ts
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
                 if x is not None else (True, "", "") for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=_sort_key)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel=1e-9, abs_=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(same_value(a, b, rel, abs_) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
