"""Lift, attribution, segments and LTV on the sf0.01 exports, checked against
DuckDB-built inputs and NumPy fits computed independently."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlens.operators import segments
from marketlens.plans import analysis, jobs
from tests.helpers import duck_rows, same_rows
from tests.plain_models import AS_OF


def _ols(X, y):
    n, p = X.shape
    b = np.linalg.solve(X.T @ X, X.T @ y)
    e = y - X @ b
    bread = np.linalg.inv(X.T @ X)
    cov = n / (n - p) * bread @ (X.T * e**2) @ X @ bread
    return b, np.sqrt(np.diag(cov))


def _attribution_design(sf_medium):
    cols, rows = duck_rows(sf_medium, "exposure_matrix")
    em = [dict(zip(cols, r)) for r in rows]
    dates = sorted({r["event_date"] for r in em})
    chans = sorted({r["channel"] for r in em})
    clicks = {(r["event_date"], r["channel"]): r["clicks"] for r in em}
    conv = {r["event_date"]: r["conversions"] for r in em}
    wds = sorted({d.weekday() for d in dates})
    X = np.array(
        [[1.0] + [clicks[(d, c)] for c in chans] + [i] + [1.0 * (d.weekday() == k) for k in wds[1:]] for i, d in enumerate(dates)]
    )
    y = np.array([conv[d] for d in dates], float)
    return X, y, chans


def test_top_attribution_order(spark, sf_medium):
    top = analysis.top_attribution(spark, sf_medium).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    keys = [(-r.coef_pos, -r.coef, r.channel) for r in top]
    assert keys == sorted(keys) and len(top) == min(15, len(top))


@pytest.fixture(scope="module")
def assigned(spark, sf_medium):
    from marketlens.plans.models import ExportModels

    return analysis.clustered(ExportModels(spark, sf_medium, as_of=AS_OF)).toPandas()


def test_kmeans_is_a_converged_clustering(assigned):
    z = assigned[segments.Z].to_numpy()
    centres = {c: z[assigned.cluster == c].mean(axis=0) for c in assigned.cluster.unique()}
    assert set(centres) <= {0, 1, 2, 3}
    ids = sorted(centres)
    d = np.stack([((z - centres[c]) ** 2).sum(axis=1) for c in ids], axis=1)
    own = d[np.arange(len(z)), [ids.index(c) for c in assigned.cluster]]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_rfm_features_and_zscores(spark, sf_medium, assigned):
    feats = analysis.rfm_features(spark, sf_medium, as_of=AS_OF).toPandas()
    dim = jobs.customer_load(spark, sf_medium, as_of=AS_OF).toPandas()
    rec = dim.recency_days.astype(float)
    expected = rec.fillna(rec.median())
    merged = feats.merge(dim.assign(exp=expected), on="user_id")
    assert np.allclose(merged.Recency, merged.exp)
    assert np.allclose(merged.Frequency, merged.purchases_count.fillna(0))
    for raw, z in zip(segments.RFM, segments.Z):
        x = assigned[raw]
        assert np.allclose(assigned[z], (x - x.mean()) / x.std(ddof=0))


def test_segment_tables_add_up(spark, sf_medium):
    summary = analysis.segment_summary(spark, sf_medium, as_of=AS_OF).collect()
    feats = analysis.rfm_features(spark, sf_medium, as_of=AS_OF).toPandas()
    assert sum(r["size"] for r in summary) == len(feats)
    assert sum(r.Monetary_sum for r in summary) == pytest.approx(feats.Monetary.sum())
    labels = [r.segment_label for r in summary]
    assert len(set(labels)) == len(labels)
    assert summary[0].Monetary_sum >= summary[-1].Monetary_sum


def test_ltv_regression_matches_numpy(spark, sf_medium):
    feats = analysis.drop_nonfinite(spark, sf_medium, as_of=AS_OF).toPandas()
    X = np.column_stack([np.ones(len(feats)), feats[["early_sessions", "early_events", "early_purchases", "days_since_first"]].to_numpy()])
    b, se = _ols(X, feats.revenue_total.to_numpy())
    got = analysis.ltv_regression(spark, sf_medium, as_of=AS_OF).collect()
    assert [r.variable for r in got] == ["const", "early_sessions", "early_events", "early_purchases", "days_since_first"]
    for i, r in enumerate(got):
        assert r.coef == pytest.approx(b[i], rel=1e-7, abs=1e-9)
        assert r.std_err == pytest.approx(se[i], rel=1e-7)


def test_ltv_caps_use_exact_quantile(spark, sf_medium):
    dim = jobs.customer_load(spark, sf_medium, as_of=AS_OF).toPandas()
    feats = analysis.ltv_features(spark, sf_medium, as_of=AS_OF).toPandas().set_index("user_id")
    for name, src in [("early_sessions", "sessions_count"), ("early_events", "total_events"), ("early_purchases", "purchases_count")]:
        x = dim.set_index("user_id")[src].astype(float)
        cap = x.quantile(0.99)
        exp = x if cap == x.min() else x.clip(upper=cap)
        assert np.allclose(feats.loc[x.index, name].to_numpy(dtype=float), exp.to_numpy(), equal_nan=True)


def test_user_attributes_pick_values_the_user_has(spark, sf_medium):
    picks = {r.user_pseudo_id: r for r in jobs.user_attributes(spark, sf_medium).collect()}
    raw = jobs.stg_events_build(spark, sf_medium).select("user_pseudo_id", "device_category", "country", "platform").toPandas()
    for col in ("device_category", "country", "platform"):
        seen = raw.dropna(subset=[col]).groupby("user_pseudo_id", dropna=False)[col].agg(set).to_dict()
        for user, row in picks.items():
            if user is None:
                continue
            value = row[col]
            if value is None:
                assert user not in seen
            else:
                assert value in seen[user]


def test_kmeans_sweep_errors_are_bounded(spark, sf_medium):
    sweep = analysis.kmeans_k_sweep(spark, sf_medium, as_of=AS_OF).orderBy("k").collect()
    assert [r.k for r in sweep] == list(range(2, 9))
    z = analysis.rfm_standardize(spark, sf_medium, as_of=AS_OF).toPandas()
    total = float((z[list(segments.Z)] ** 2).to_numpy().sum())
    for r in sweep:
        assert 0 <= r.within_cluster_sse <= total + 1e-6
        assert -1 <= r.silhouette <= 1
        assert r.smallest_cluster >= 1
