"""Behaviour that must not change with the number of channels, accents or clustering rounds."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import money_sum
from marketlens.operators import attribution, quality, segments


def test_attribution_with_five_thousand_channels(spark):
    rng = np.random.default_rng(1)
    days, channels = 30, 5000
    clicks = rng.poisson(0.02, (days, channels))
    clicks[0] = 1  # every channel is present
    conversions = rng.poisson(20, days)
    first = dt.date(2026, 3, 2)
    rows = [(first + dt.timedelta(int(d)), f"c{c}", int(clicks[d, c]), 0) for d, c in zip(*np.nonzero(clicks))]
    rows += [(first + dt.timedelta(d), "c0", 0, int(conversions[d])) for d in range(days)]
    clean = spark.createDataFrame(rows, "event_date date, channel string, clicks long, conversions long")
    found = {r.channel: r.coef for r in attribution.regression_attribution(clean).collect()}
    scores = {r.alpha: (r.loo_mse, r.chosen) for r in attribution.ridge_cv(clean).collect()}
    x = np.column_stack([clicks, np.arange(days), *[np.arange(days) % 7 == k for k in range(1, 7)]]).astype(float)
    best = None
    for alpha in (0.1, 1.0, 10.0):
        errors = []
        for out in range(days):
            keep = np.arange(days) != out
            xm, ym = x[keep].mean(0), conversions[keep].mean()
            xc = x[keep] - xm
            slope = xc.T @ np.linalg.solve(xc @ xc.T + alpha * np.eye(days - 1), conversions[keep] - ym)
            errors.append((conversions[out] - ym - (x[out] - xm) @ slope) ** 2)
        assert scores[alpha][0] == pytest.approx(np.mean(errors), rel=1e-6)
        best = min(best or (np.inf, 0), (np.mean(errors), alpha))
    xc = x - x.mean(0)
    slope = xc.T @ np.linalg.solve(xc @ xc.T + best[1] * np.eye(days), conversions - conversions.mean())
    assert scores[best[1]][1] and len(found) == channels
    assert np.allclose([found[f"c{c}"] for c in range(channels)], slope[:channels], atol=1e-8)
    assert attribution.exposure_matrix(clean).count() == days * channels


def test_variants_by_any_accent(spark):
    labels = ["š", "S", "ő", " o", "Ø", "plain"]
    events = spark.createDataFrame([(x, None, None, "u") for x in labels], "source string, medium string, campaign string, user_pseudo_id string")
    found = {r.variant for r in quality.label_variant_audit(events).collect()}
    assert {"š", "S", "ő", " o"} <= found and "plain" not in found


def test_broken_amounts_show(spark):
    df = spark.createDataFrame([(1, 1.5), (1, None), (2, float("nan")), (2, 1.0), (3, float("inf")), (4, None)], "g int, v double")
    found = {r.g: r.s for r in df.groupBy("g").agg(money_sum("v").alias("s")).collect()}
    assert found[1] == 1.5 and np.isnan(found[2]) and found[3] == float("inf") and found[4] is None


def test_clustering_that_does_not_converge_is_an_error(spark):
    rng = np.random.default_rng(2)
    points = spark.createDataFrame([tuple(map(float, p)) for p in rng.normal(size=(400, 3))], "R_z double, F_z double, M_z double")
    with pytest.raises(RuntimeError):
        segments.kmeans_clusters(points, k=6, max_iter=1)
    assert segments.kmeans_clusters(points, k=6).select("cluster").distinct().count() == 6
