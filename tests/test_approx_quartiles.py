"""Approximate quartiles: exact count, min and max, and quartile ranks within the stated error.

The table has a long column with a hot value, a double column with NULLs and
negatives, and a text column that the profile must leave out.
"""

from __future__ import annotations

import math
import random

from marketlens.operators import quality

RANK_ERROR = 1e-4


def _rows():
    rng = random.Random(3)
    rows = []
    for i in range(20_000):
        hits = 0 if i % 3 == 0 else rng.randint(1, 500)  # zero in a third of rows
        spend = None if i % 11 == 0 else rng.gauss(10.0, 40.0)
        rows.append((hits, spend, f"label{i % 7}"))
    return rows


def test_quartile_ranks_within_error(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "hits bigint, spend double, label string")
    got = {r["column"]: r for r in quality.approx_profile_quartiles(df).collect()}
    assert sorted(got) == ["hits", "spend"]
    for i, name in enumerate(["hits", "spend"]):
        values = sorted(float(r[i]) for r in rows if r[i] is not None)
        n = len(values)
        r = got[name]
        assert (r["count"], r["min"], r["max"]) == (n, values[0], values[-1])
        slack = math.ceil(RANK_ERROR * n) + 1
        for q, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = r[field]
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= q * n + slack and at_most >= q * n - slack, (name, field, v, below, at_most)
