"""Linear models fitted from sufficient statistics computed on the cluster.

A design is a DataFrame with ``x`` (``array<double>``, intercept included
where wanted) and ``y`` (``double``). Every pass over rows runs on the
executors: each partition reduces its rows to ``X'X``, ``X'y`` and counts with
NumPy over Arrow batches, the partials are summed by Spark, and only p-by-p
matrices reach the driver, where the small linear systems are solved.

* ``ols_hc1``: ordinary least squares with heteroskedasticity-robust HC1
  covariance ``n/(n-p) B (sum e^2 x x') B`` with ``B = inverse(X'X)``
  (MacKinnon and White, 1985); two passes.
* ``ridge_loo``: ridge with an unpenalised intercept, scored by exact
  leave-one-out error ``e_i / (1 - h_ii)`` (Allen, 1974); two passes for any
  number of penalties.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z_95 = 1.959964

COEF_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
    ]
)


class DesignError(ValueError):
    """The design cannot identify its coefficients (rank-deficient or too few rows)."""


def design(df: DataFrame, features: Sequence[str], y: str, intercept: bool = True) -> DataFrame:
    """``(x, y)`` rows from named numeric columns; a leading 1.0 when ``intercept``."""
    cols = ([F.lit(1.0)] if intercept else []) + [F.col(c).cast("double") for c in features]
    return df.select(F.array(*cols).alias("x"), F.col(y).cast("double").alias("y"))


def _matrix_reader(p: int):
    """A self-contained reader of ``(X, y)`` from an Arrow batch.

    Built inside the caller so that the function shipped to Python workers
    refers only to NumPy, not to this package.
    """

    def read(batch):
        import numpy

        values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
        x = values.astype(numpy.float64, copy=False).reshape(-1, p)
        y = batch.column("y").to_numpy(zero_copy_only=False).astype(numpy.float64, copy=False)
        return x, y

    return read


_PARTIAL_SCHEMA = "v array<double>"


def _sum_partials(partials: DataFrame, size: int) -> np.ndarray:
    """Element-wise sum of equal-length arrays, done by Spark."""
    summed = (
        partials.select(F.posexplode("v").alias("i", "v"))
        .groupBy("i")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    out = np.zeros(size)
    for r in summed:
        out[r["i"]] = r["v"]
    return out


@dataclass
class Moments:
    xtx: np.ndarray
    xty: np.ndarray
    n: int
    yty: float


def moments(des: DataFrame, p: int) -> Moments:
    """``X'X``, ``X'y``, row count and ``y'y`` of a design, summed over partitions."""

    read = _matrix_reader(p)

    def partial(batches):
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        n = 0.0
        yty = 0.0
        for b in batches:
            if b.num_rows == 0:
                continue
            x, y = read(b)
            xtx += x.T @ x
            xty += x.T @ y
            n += len(y)
            yty += float(y @ y)
        yield pa.RecordBatch.from_pydict(
            {"v": [np.concatenate([xtx.ravel(), xty, [n, yty]]).tolist()]},
            schema=pa.schema([("v", pa.list_(pa.float64()))]),
        )

    total = _sum_partials(des.mapInArrow(partial, _PARTIAL_SCHEMA), p * p + p + 2)
    return Moments(
        xtx=total[: p * p].reshape(p, p),
        xty=total[p * p : p * p + p],
        n=int(round(total[p * p + p])),
        yty=float(total[-1]),
    )


def _check_identified(m: Moments, p: int) -> None:
    if m.n <= p:
        raise DesignError(f"{m.n} rows cannot identify {p} coefficients")
    if np.linalg.matrix_rank(m.xtx) < p:
        raise DesignError("the design is rank-deficient")


def ols_hc1(des: DataFrame, names: Sequence[str]) -> DataFrame:
    """OLS coefficients with HC1 standard errors, normal p-values and 95% intervals.

    ``names`` label the entries of ``x`` in order. Raises ``DesignError`` for a
    rank-deficient design or ``n <= p``.
    """
    return des.sparkSession.createDataFrame(ols_hc1_rows(des, names), COEF_SCHEMA)


def ols_hc1_rows(des: DataFrame, names: Sequence[str]) -> list[tuple]:
    p = len(names)
    m = moments(des, p)
    _check_identified(m, p)
    bread = np.linalg.inv(m.xtx)
    beta = bread @ m.xty

    read = _matrix_reader(p)

    def partial(batches):
        meat = np.zeros((p, p))
        for b in batches:
            if b.num_rows == 0:
                continue
            x, y = read(b)
            e = y - x @ beta
            xe = x * e[:, None]
            meat += xe.T @ xe
        yield pa.RecordBatch.from_pydict(
            {"v": [meat.ravel().tolist()]},
            schema=pa.schema([("v", pa.list_(pa.float64()))]),
        )

    meat = _sum_partials(des.mapInArrow(partial, _PARTIAL_SCHEMA), p * p).reshape(p, p)
    cov = (m.n / (m.n - p)) * bread @ meat @ bread
    return _coef_row_builder(names)(beta, cov)


def _coef_row_builder(names: Sequence[str]):
    """``(beta, cov) -> rows`` of ``COEF_SCHEMA``, self-contained like ``_matrix_reader``."""
    labels = list(names)
    z95 = Z_95

    def build(beta, cov):
        import math

        rows = []
        for i, name in enumerate(labels):
            se = math.sqrt(max(cov[i, i], 0.0))
            z = beta[i] / se if se > 0 else float("nan")
            p_value = math.erfc(abs(z) / math.sqrt(2.0)) if se > 0 else float("nan")
            rows.append(
                (
                    name,
                    float(beta[i]),
                    se,
                    float(z),
                    p_value,
                    float(beta[i] - z95 * se),
                    float(beta[i] + z95 * se),
                )
            )
        return rows

    return build


def hc1_fitter(names: Sequence[str]):
    """``(x, y) -> rows`` of ``ols_hc1`` for a design held in memory by one task.

    For many small designs fitted side by side, one per group, where each
    group's rows are bounded by construction. The same identification checks
    apply; an unidentified design gives ``None`` instead of raising, so one
    group cannot fail the others. Self-contained for shipping to workers.
    """
    p = len(names)
    build = _coef_row_builder(names)

    def fit(x, y):
        import numpy

        xtx = x.T @ x
        if len(y) <= p or numpy.linalg.matrix_rank(xtx) < p:
            return None
        bread = numpy.linalg.inv(xtx)
        beta = bread @ (x.T @ y)
        xe = x * (y - x @ beta)[:, None]
        cov = (len(y) / (len(y) - p)) * bread @ (xe.T @ xe) @ bread
        return build(beta, cov)

    return fit


@dataclass
class RidgeFit:
    alpha: float
    coef: np.ndarray
    loo_mse: float


def ridge_loo(des: DataFrame, p: int, alphas: Sequence[float]) -> list[RidgeFit]:
    """Ridge fits minimising ``RSS + alpha * sum(slope^2)`` with entry 0 of ``x``
    as the unpenalised intercept, each scored by exact leave-one-out MSE."""
    m = moments(des, p)
    if m.n < 2:
        raise DesignError("leave-one-out needs at least two rows")
    penalty = np.eye(p)
    penalty[0, 0] = 0.0
    inverses, coefs = [], []
    for a in alphas:
        inv = np.linalg.pinv(m.xtx + a * penalty)
        inverses.append(inv)
        coefs.append(inv @ m.xty)
    k = len(alphas)

    read = _matrix_reader(p)

    def partial(batches):
        sse = np.zeros(k)
        for b in batches:
            if b.num_rows == 0:
                continue
            x, y = read(b)
            for j in range(k):
                e = y - x @ coefs[j]
                h = np.einsum("ij,jk,ik->i", x, inverses[j], x)
                sse[j] += float(np.sum((e / (1.0 - h)) ** 2))
        yield pa.RecordBatch.from_pydict(
            {"v": [sse.tolist()]}, schema=pa.schema([("v", pa.list_(pa.float64()))])
        )

    sse = _sum_partials(des.mapInArrow(partial, _PARTIAL_SCHEMA), k)
    return [RidgeFit(float(a), coefs[j], float(sse[j] / m.n)) for j, a in enumerate(alphas)]


def sparse_gram(columns: DataFrame, n: int) -> np.ndarray:
    """X X' (n by n) of a design whose columns are given as ``cells`` of (row number, value).

    Each task adds up its columns' outer products and returns the sum row by row; Spark adds
    the tasks' rows, so the driver receives n rows.
    """

    def partial(batches):
        import numpy

        gram = numpy.zeros((n, n))
        for b in batches:
            for cells in b.column(0):
                rows = cells.values.field(0).to_numpy(zero_copy_only=False)
                values = cells.values.field(1).to_numpy(zero_copy_only=False)
                gram[numpy.ix_(rows, rows)] += numpy.outer(values, values)
        yield pa.RecordBatch.from_pydict({"i": numpy.arange(n), "v": list(gram)}, schema=pa.schema([("i", pa.int64()), ("v", pa.list_(pa.float64()))]))

    def add(rows):
        import pandas

        return pandas.DataFrame({"i": rows["i"].iloc[:1], "v": [rows["v"].sum()]})

    partials = columns.select("cells").mapInArrow(partial, "i bigint, v array<double>")
    out = np.zeros((n, n))
    for row in partials.groupBy("i").applyInPandas(add, "i bigint, v array<double>").collect():
        out[row.i] = row.v
    return out


def ridge_dual_loo(gram: np.ndarray, y: np.ndarray, alphas: Sequence[float]) -> list[RidgeFit]:
    """The fits of ``ridge_loo`` from X X' instead of X' X, for few rows and many columns.

    ``coef`` holds one weight per row; a column's slope is the sum of its values
    times these weights. Penalties must be positive.
    """
    n = len(y)
    if n < 2:
        raise DesignError("leave-one-out needs at least two rows")
    centring = np.eye(n) - 1 / n
    centred, yc = centring @ gram @ centring, y - y.mean()
    fits = []
    for alpha in alphas:
        inverse = np.linalg.inv(centred + alpha * np.eye(n))
        weights = inverse @ yc
        leverage = 1 / n + 1 - alpha * np.diag(inverse)
        fits.append(RidgeFit(float(alpha), centring @ weights, float(np.mean((alpha * weights / (1 - leverage)) ** 2))))
    return fits
