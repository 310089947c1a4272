"""Exact quantiles against a brute-force NumPy computation.

The groups are built to hit every branch: a hot value shared by a third of a
group (resolved from the counts), NULLs and NaNs (dropped), negative
values, one- and two-row groups, and a column that is NULL throughout.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from marketlens.operators import quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        x = 0.0 if i % 3 == 0 else rng.uniform(-50, 500)  # hot zero in a third of rows
        rows.append(("hot", x, float(rng.randint(0, 9))))
    for i in range(400):
        x = None if i % 17 == 0 else (float("nan") if i % 19 == 0 else rng.gauss(0, 1e6))
        rows.append(("odd", x, None))
    rows.append(("one", 42.5, None))
    rows += [("two", -1.0, 3.0), ("two", 5.0, 3.0)]
    return rows


def _brute(rows, probs):
    out = {}
    for col_i, col in ((1, "x"), (2, "y")):
        by_group = {}
        for r in rows:
            v = r[col_i]
            if v is not None and not math.isnan(v):
                by_group.setdefault(r[0], []).append(v)
        for g, vals in by_group.items():
            out[(g, col)] = list(np.quantile(np.array(vals), probs, method="linear"))
    return out


def _check(got, expected):
    assert set(got) == set(expected)
    for key, vals in expected.items():
        for a, b in zip(got[key], vals):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9), (key, got[key], vals)


@pytest.fixture(scope="module")
def values(spark):
    rows = _rows()
    return rows, spark.createDataFrame(rows, "g string, x double, y double")


def test_exact_quantiles_match_brute_force(values):
    rows, df = values
    _check(quantiles.exact_quantiles(df, ["x", "y"], PROBS, ["g"]), _brute(rows, PROBS))


def test_exact_quantiles_without_groups(values):
    rows, df = values
    flat = [("all", *r[1:]) for r in rows]
    expected = {(col,): v for (_, col), v in _brute(flat, [0.5]).items()}
    _check(quantiles.exact_quantiles(df, ["x", "y"], [0.5]), expected)


def test_large_spans_are_narrowed_until_few_rows_are_ranked(values, monkeypatch):
    rows, df = values
    monkeypatch.setattr(quantiles, "RANKED_ROWS", 5)
    _check(quantiles.exact_quantiles(df, ["x", "y"], PROBS, ["g"]), _brute(rows, PROBS))


def test_coarse_sketch_stays_exact(values, monkeypatch):
    rows, df = values
    monkeypatch.setattr(quantiles, "RANKED_ROWS", 50)
    monkeypatch.setattr(quantiles, "ACCURACY", 20)
    _check(quantiles.exact_quantiles(df, ["x", "y"], PROBS, ["g"]), _brute(rows, PROBS))


def test_cuts_that_miss_their_ranks_stay_exact(values, monkeypatch):
    rows, df = values
    # A sketch that answers the group mean for every percentage.
    F = quantiles.F
    monkeypatch.setattr(quantiles, "RANKED_ROWS", 200)
    monkeypatch.setattr(F, "percentile_approx", lambda col, pct, acc: F.array_repeat(F.avg(col), len(pct)))
    _check(quantiles.exact_quantiles(df, ["x", "y"], PROBS, ["g"]), _brute(rows, PROBS))
