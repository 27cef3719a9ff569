"""Exact quantiles against NumPy's, with repeats, missing values and a column without values."""

from __future__ import annotations

import numpy as np
import pytest

from starsieve.operators import profiling


def test_exact_quantiles(spark):
    rng = np.random.default_rng(1)
    rows = [(float(a), int(b), None) for a, b in zip(rng.standard_normal(3000), rng.integers(0, 9, 3000), strict=True)]
    rows += [(float("nan"), None, None), (None, 4, None)]
    df = spark.createDataFrame(rows, "a double, b int, c double")
    found = {(r["column_name"], r["p"]): (r["n"], r["value"]) for r in profiling.quantiles(df, [0, 0.3, 0.5, 1]).collect()}
    assert {c for c, _ in found} == {"a", "b"}
    for k, name in enumerate("ab"):
        values = [r[k] for r in rows if r[k] is not None and r[k] == r[k]]
        for p in (0, 0.3, 0.5, 1):
            n, value = found[name, p]
            assert n == len(values) and value == pytest.approx(np.quantile(values, p))
