"""OLS with HC1 errors and ridge leave-one-out against hand-worked and NumPy results."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators import regression


def test_did_fixture_hc1(spark):
    # Six days, launch on day four: control falls from 11 to 8, treated rises from 2 to 5.
    control = [10, 12, 11, 8, 9, 7]
    treated = [1, 2, 3, 5, 4, 6]
    rows = []
    for day in range(6):
        post = 1 if day >= 3 else 0
        rows.append((0, post, day + 1, float(control[day])))
        rows.append((1, post, day + 1, float(treated[day])))
    df = spark.createDataFrame(rows, "treated int, post int, date_num int, y double")
    df = df.withColumn("tp", df.treated * df.post)
    des = regression.design(df, ["treated", "post", "tp", "date_num"], "y")
    out = {r.variable: r for r in regression.ols_hc1(des, ["Intercept", "treated", "post", "treated:post", "date_num"]).collect()}
    expected = {
        "Intercept": (10.25, 0.882198, 3.31e-31),
        "treated": (-9.0, 0.663684, 6.85e-42),
        "post": (-4.125, 0.972654, 2.23e-05),
        "treated:post": (6.0, 1.144344, 1.58e-07),
        "date_num": (0.375, 0.322172, 0.244),
    }
    for name, (coef, se, p) in expected.items():
        assert out[name].coef == pytest.approx(coef, abs=1e-9)
        assert out[name].std_err == pytest.approx(se, rel=1e-5)
        assert out[name].p_value == pytest.approx(p, rel=1e-2)
        assert out[name].ci_low == pytest.approx(coef - 1.959964 * out[name].std_err)


def test_ols_matches_numpy_on_random_design(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 3))
    y = 1.0 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(size=500) * (1 + np.abs(x[:, 0]))
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], "a double, b double, c double, y double").repartition(5)
    out = regression.ols_hc1(regression.design(df, ["a", "b", "c"], "y"), ["const", "a", "b", "c"]).collect()
    X = np.column_stack([np.ones(500), x])
    beta = np.linalg.solve(X.T @ X, X.T @ y)
    e = y - X @ beta
    bread = np.linalg.inv(X.T @ X)
    cov = 500 / 496 * bread @ (X.T * e**2) @ X @ bread
    for i, r in enumerate(out):
        assert r.coef == pytest.approx(beta[i], rel=1e-9)
        assert r.std_err == pytest.approx(np.sqrt(cov[i, i]), rel=1e-9)


def test_rank_deficient_design_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 2.0), (3.0, 6.0, 4.0)], "a double, b double, y double")
    with pytest.raises(regression.DesignError):
        regression.ols_hc1_rows(regression.design(df, ["a", "b"], "y"), ["const", "a", "b"])


def test_too_few_rows_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0)], "a double, y double")
    with pytest.raises(regression.DesignError):
        regression.ols_hc1_rows(regression.design(df, ["a"], "y"), ["const", "a"])


def test_ridge_fixture_and_brute_force(spark):
    xs = [0.0, 1.0, 2.0, 3.0, 4.0]
    ys = [1.0, 3.0, 2.0, 5.0, 4.0]
    df = spark.createDataFrame(list(zip(xs, ys)), "x1 double, y double").repartition(3)
    fits = regression.ridge_loo(regression.design(df, ["x1"], "y"), 2, [0.1, 1.0, 10.0])
    expected = [(1.415842, 0.792079, 1.791879), (1.545455, 0.727273, 1.696715), (2.2, 0.4, 2.101833)]
    for fit, (b0, b1, mse) in zip(fits, expected):
        assert fit.coef[0] == pytest.approx(b0, abs=1e-6)
        assert fit.coef[1] == pytest.approx(b1, abs=1e-6)
        assert fit.loo_mse == pytest.approx(mse, abs=1e-6)
    # Brute force: refit without each row.
    X = np.column_stack([np.ones(5), xs])
    y = np.array(ys)
    for fit in fits:
        errs = []
        for i in range(5):
            keep = np.arange(5) != i
            D = np.diag([0.0, 1.0])
            b = np.linalg.solve(X[keep].T @ X[keep] + fit.alpha * D, X[keep].T @ y[keep])
            errs.append((y[i] - X[i] @ b) ** 2)
        assert fit.loo_mse == pytest.approx(np.mean(errs), rel=1e-10)
