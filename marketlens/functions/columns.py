"""Small column helpers shared by the models: ratios, money sums, representative picks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal so totals do not depend on how rows are
# split across partitions, then exposed as a double.
MONEY_DECIMAL = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column ignoring NULLs; NULL when every value is NULL.

    A value that is no amount (NaN, infinite or too large) is not dropped: the sum is
    then that of plain doubles, so the fault shows.
    """
    exact = _col(c).try_cast(MONEY_DECIMAL)
    broken = F.count_if(_col(c).isNotNull() & exact.isNull())
    return F.when(broken > 0, F.sum(_col(c).cast("double"))).otherwise(F.sum(exact).cast("double"))


def earliest_non_null(value: Column | str, ts: Column | str) -> Column:
    """The value of the earliest row (by ``ts``) whose value is not NULL.

    Ties on ``ts`` go to the smallest value, so the pick is deterministic.
    Partial aggregation applies, so a hot group never lands whole on one task.
    """
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(_col(ts), v)))


def latest_non_null(value: Column | str, ts: Column | str) -> Column:
    """The value of the latest row (by ``ts``) whose value is not NULL."""
    v = _col(value)
    return F.max_by(v, F.when(v.isNotNull(), F.struct(_col(ts), v)))


def is_finite(c: Column | str) -> Column:
    """Not NULL, not NaN and not infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
