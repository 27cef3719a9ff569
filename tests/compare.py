"""Helpers to compare a Spark result with a reference result as unordered sets of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, key_idx):
    return tuple((row[i] is None, str(row[i])) for i in key_idx)


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], columns: list[str], key: list[str] | None = None, rel=1e-9):
    """Rows must match one to one; floats within a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    a.sort(key=lambda r: _key(r, idx))
    b.sort(key=lambda r: _key(r, idx))
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r}\n spark: {ra}\n ref:   {rb}"
