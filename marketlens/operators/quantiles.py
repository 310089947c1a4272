"""Exact quantiles (linear interpolation) without sorting or buffering whole groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a global sort funnels ranks through one ordering.
Instead each group starts as one span of values that holds all wanted ranks:

1. a span with more than ``RANKED_ROWS`` rows is cut near its wanted ranks, at
   values that ``percentile_approx`` gives;
2. one count of the rows on and between the cuts tells where each rank lies: on a
   cut, which is then its value, or in a narrower span, which is cut again;
3. small spans are ranked with a window.

A cut that misses its rank only leaves a wider span, so results are exact whatever
the sketch says. A hot value (for example a zero revenue shared by most users) becomes
a cut and is never ranked. Only counts and cuts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
#: Evenly spaced percentages whose values a span can be cut at.
GRID = 1000
#: Rows of a span that one task ranks at most.
RANKED_ROWS = 100_000


class Span(NamedTuple):
    """The ``size`` values of a group between ``low`` and ``high`` (exclusive; None is open).

    ``before`` values of the group come before them; ``ranks`` are those wanted, counted from 0.
    """

    key: tuple
    low: float | None
    high: float | None
    before: int
    size: int
    ranks: list[int]


def long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., column, v)`` for every non-NULL, non-NaN value of ``columns``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]
    )
    return (
        df.select(*group_cols, F.explode(pairs).alias("kv"))
        .select(*group_cols, "kv.column", "kv.v")
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    )


def _targets(n: int, q: float) -> tuple[int, int, float]:
    h = q * (n - 1)
    lo = math.floor(h)
    return lo, min(lo + 1, n - 1) if h > lo else lo, h - lo


def _inside(values: DataFrame, keys: list[str], spans: list[Span], cuts: list[list[float]] | None = None) -> DataFrame:
    """The values of each span with its number and ``cuts``; there are at most two spans per quantile."""
    rows = [(*s.key, i, s.low, s.high, cuts[i] if cuts else None) for i, s in enumerate(spans)]
    types = [f"`{c}` {values.schema[c].dataType.simpleString()}" for c in keys]
    table = values.sparkSession.createDataFrame(rows, ", ".join([*types, "span int, low double, high double, cuts array<double>"]))
    above, below = F.col("low").isNull() | (F.col("v") > F.col("low")), F.col("high").isNull() | (F.col("v") < F.col("high"))
    return values.join(F.broadcast(table), keys).where(above & below).select("span", "v", "cuts")


def _narrow(values: DataFrame, keys: list[str], spans: list[Span], known: dict[tuple, float]) -> list[Span]:
    """Cut spans near their ranks. Ranks found on a cut go to ``known``; the others' spans are returned."""
    sketch = F.percentile_approx("v", [i / GRID for i in range(GRID + 1)], ACCURACY).alias("grid")
    grids = {r.span: r.grid for r in _inside(values, keys, spans).groupBy("span").agg(sketch).collect()}
    cuts = []
    for i, s in enumerate(spans):
        near = [(r - s.before) * GRID // s.size for r in s.ranks]
        cuts.append(sorted({float(grids[i][min(max(at, 0), GRID)]) for n in near for at in (n - 1, n + 2)}))
    # Even slots lie between cuts, odd ones on a cut.
    slot = 2 * F.size(F.filter("cuts", lambda c: c < F.col("v"))) + F.exists("cuts", lambda c: c == F.col("v")).cast("int")
    counts = _inside(values, keys, spans, cuts).groupBy("span", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n")).collect()
    found, before = [], [s.before for s in spans]
    for i, slot_number, n in sorted(map(tuple, counts)):
        s, at = spans[i], slot_number // 2
        ranks = [r for r in s.ranks if before[i] <= r < before[i] + n]
        if slot_number % 2:
            known.update({(s.key, r): cuts[i][at] for r in ranks})
        elif ranks:
            found.append(Span(s.key, cuts[i][at - 1] if at else s.low, cuts[i][at] if at < len(cuts[i]) else s.high, before[i], n, ranks))
        before[i] += n
    return found


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
) -> dict[tuple, list[float | None]]:
    """Exact quantiles of ``columns`` per group.

    Returns ``{(group values..., column): [value per prob]}``; a group with no
    values has no entry.
    """
    keys = [*group_cols, "column"]
    values = long_values(df, columns, group_cols)
    sizes = {tuple(r)[:-1]: r["n"] for r in values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()}
    spans = [Span(key, None, None, 0, n, sorted({r for q in probs for r in _targets(n, q)[:2]})) for key, n in sizes.items()]
    known: dict[tuple, float] = {}
    while wide := [s for s in spans if s.size > RANKED_ROWS]:
        spans = [s for s in spans if s.size <= RANKED_ROWS] + _narrow(values, keys, wide, known)
    if spans:
        wanted = [(i, r - s.before + 1) for i, s in enumerate(spans) for r in s.ranks]
        place = F.row_number().over(Window.partitionBy("span").orderBy("v")).cast("bigint")
        ranked = _inside(values, keys, spans).select("span", "v", place.alias("place"))
        for r in ranked.join(F.broadcast(df.sparkSession.createDataFrame(wanted, "span int, place bigint")), ["span", "place"]).collect():
            known[spans[r.span].key, spans[r.span].before + r.place - 1] = r.v

    def value(key: tuple, n: int, q: float) -> float:
        low, high, share = _targets(n, q)
        a, b = known[key, low], known[key, high]
        return a + share * (b - a)

    return {key: [value(key, n, q) for q in probs] for key, n in sizes.items()}
