"""Hand-worked expectations on the nine-event fixture and the model fixtures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import attribution, campaigns, customers, quality, segments, staging
from tests.fixtures import nine_events, raw_frame

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
A = ("search", "cpc", "sale")
B = ("shop.example", "referral", "ref")
N = (None, None, None)


def models(raw):
    return {
        "stg_events": staging.stg_events(raw),
        "stg_sessions": staging.stg_sessions(raw),
        "stg_purchases": staging.stg_purchases(raw),
        "stg_traffic_touches": staging.stg_traffic_touches(raw),
    }


@pytest.fixture
def nine(spark):
    return models(raw_frame(spark, nine_events()))


def test_staging_counts(nine):
    sessions = {(r.user_pseudo_id, r.ga_session_id): r.session_duration_sec for r in nine["stg_sessions"].collect()}
    assert sessions == {("u1", 1): 1, ("u2", 1): 300, ("u3", 7): 120, ("u5", 3): 0}
    assert nine["stg_purchases"].count() == 4
    assert nine["stg_traffic_touches"].count() == 7
    assert nine["stg_events"].count() == 9


EXPECTED_FACT = [
    # day, labels, impressions, clicks, sessions, conversions, inclusive, revenue, ctr, cvr, aov
    (D1, A, 1, 1, 1, 1, 1, 25.0, 1.0, 1.0, 25.0),
    (D1, B, 1, 0, 1, 0, 0, 0.0, 0.0, None, None),
    (D1, N, 1, 0, 0, 0, 0, 0.0, 0.0, None, None),
    (D1, N, 0, 0, 1, 0, 0, 0.0, None, None, None),
    (D1, N, 0, 0, 0, 0, 1, 8.0, None, None, None),
    (D2, A, 1, 0, 0, 0, 0, 0.0, 0.0, None, None),
    (D2, B, 0, 0, 0, 1, 1, 0.0, None, None, None),
    (D2, N, 1, 0, 0, 0, 0, 0.0, 0.0, None, None),
    (D2, N, 0, 0, 1, 0, 0, 0.0, None, None, None),
]


def _fact_rows(fact):
    rows = [
        (r.event_date, (r.source, r.medium, r.campaign), r.impressions, r.clicks, r.sessions, r.conversions,
         r.conversions_incl_null, r.revenue, r.ctr, r.cvr, r.aov)
        for r in fact.collect()
    ]
    return sorted(rows, key=str)


def test_fact_default_joins(nine):
    assert _fact_rows(campaigns.build_fact(nine)) == sorted(EXPECTED_FACT, key=str)


def test_fact_null_safe(nine):
    rows = _fact_rows(campaigns.build_fact(nine, null_safe=True))
    assert len(rows) == 6
    d1_null = [r for r in rows if r[0] == D1 and r[1] == N][0]
    assert d1_null[2:8] == (1, 0, 1, 0, 1, 8.0)
    assert d1_null[9] == 0.0  # cvr = 0 conversions / 1 session
    totals = [sum(r[i] for r in rows) for i in range(2, 8)]
    assert totals == [sum(r[i] for r in EXPECTED_FACT) for i in range(2, 8)]


def test_customers(nine):
    dim = customers.build_customers(nine, as_of=dt.date(2024, 1, 3))
    got = {r.user_pseudo_id: (r.recency_days, r.total_events, r.purchases_count, r.total_revenue,
                              r.avg_order_value, r.purchase_per_session) for r in dim.collect()}
    assert got == {
        "u1": (2, 3, 1, 25.0, 25.0, 1.0),
        "u2": (2, 2, 0, 8.0, None, 0.0),
        "u3": (1, 2, 1, 0.0, 0.0, 1.0),
        "u5": (1, 1, 0, 0.0, None, None),
    }


def _checks(m, fact=None, as_of=dt.date(2024, 1, 3)):
    fact = fact if fact is not None else campaigns.build_fact(m)
    dim = customers.build_customers(m, as_of)
    totals = quality.fact_daily_totals(fact)
    stg = quality.staging_daily_totals(m["stg_events"], m["stg_sessions"], m["stg_purchases"])
    return {
        1: quality.check_reconciliation(totals, stg).count(),
        2: [(r.event_date, r.source) for r in quality.check_kpi_bounds(fact).collect()],
        3: quality.check_negative_metrics(fact).count(),
        4: quality.check_multiday_transactions(m["stg_purchases"]).count(),
        5: tuple(quality.check_channel_labels(fact).first()),
        6: [(r.event_date, r.source) for r in quality.check_conversions_vs_sessions(fact).collect()],
        7: quality.check_fact_completeness(m["stg_events"], fact).count(),
        8: tuple(quality.check_customer_nulls(dim).first()),
        9: tuple(quality.check_rfm_sanity(dim).first()),
        10: tuple(quality.check_touch_readiness(m["stg_traffic_touches"]).first()),
    }


def test_checks_on_fixture(nine):
    c = _checks(nine)
    assert c[1] == 0
    assert c[2] == [(D2, "shop.example")]
    assert c[3] == 0 and c[4] == 0 and c[7] == 0
    assert c[5] == (9, 5, 5, 5)
    assert c[6] == [(D2, "shop.example")]
    assert c[8] == (4, 0, 0, 0)
    assert c[9] == (0, 0, 0)
    assert c[10] == (7, 1)


def test_seeded_faults_fire(spark, nine):
    fact = campaigns.build_fact(nine)
    bumped = fact.withColumn("clicks", F.when((F.col("event_date") == D1) & (F.col("source") == "search"), F.col("clicks") + 1).otherwise(F.col("clicks")))
    assert _checks(nine, bumped)[1] == 1
    assert _checks(models(raw_frame(spark, nine_events(u2_price=-8.0))))[3] == 1
    assert _checks(models(raw_frame(spark, nine_events(t2="T1"))))[4] == 1
    assert _checks(nine, fact.where(F.col("event_date") != D2))[7] == 1
    assert _checks(models(raw_frame(spark, nine_events(u2_country=None))))[8] == (4, 0, 1, 0)
    assert _checks(nine, as_of=dt.date(2024, 1, 1))[9] == (2, 0, 0)


def test_attribution_shares(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", -2.0), ("d", None)], "channel string, coef double")
    got = {r.channel: (r.coef_pos, r.attribution_share) for r in attribution.attribution_shares(df).collect()}
    assert got == {"a": (3.0, 0.75), "b": (1.0, 0.25), "c": (0.0, 0.0), "d": (0.0, 0.0)}
    neg = spark.createDataFrame([("a", -1.0), ("b", -2.0)], "channel string, coef double")
    assert [r.attribution_share for r in attribution.attribution_shares(neg).collect()] == [0.0, 0.0]


def test_recency_imputation(spark):
    rows = [(f"u{i}", r, None, 0, 0.0) for i, r in enumerate([1, 2, 3, 10, None])]
    df = spark.createDataFrame(rows, "user_id string, recency_days bigint, last_seen_date date, purchases_count bigint, total_revenue double")
    got = {r.user_id: r.Recency for r in segments.rfm_features(df).collect()}
    assert got["u4"] == 2.5
    rows = [("a", None, dt.date(2024, 1, 1), 0, 0.0), ("b", None, dt.date(2024, 1, 5), 0, 0.0), ("c", None, None, 0, 0.0)]
    df = spark.createDataFrame(rows, "user_id string, recency_days bigint, last_seen_date date, purchases_count bigint, total_revenue double")
    got = {r.user_id: r.Recency for r in segments.rfm_features(df).collect()}
    assert got == {"a": 4.0, "b": 0.0, "c": 4.0}


def test_segments_recover_separated_blobs(spark):
    centres = [(2, 10, 1000), (10, 4, 300), (30, 1, 40), (80, 0, 0)]
    names = segments.SEGMENT_NAMES
    rows = []
    for g, (r, f, m) in enumerate(centres):
        for i in range(25):
            jitter = (i % 5 - 2) * 0.01
            rows.append((f"g{g}-{i}", r + jitter, f + jitter, m + jitter, names[g]))
    df = spark.createDataFrame(rows, "user_id string, Recency double, Frequency double, Monetary double, truth string")
    scaled = segments.rfm_standardize(df, keep=segments.RFM + ["truth"])
    clustered = segments.kmeans_clusters(scaled)
    labelled = segments.rfm_assignments(clustered, segments.segment_labels(clustered))
    # rfm_assignments keeps its own columns; join the truth back by user.
    joined = labelled.join(df.select("user_id", "truth"), "user_id")
    assert all(r.segment_label == r.truth for r in joined.collect())
