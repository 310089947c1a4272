"""Properties over random small event sets (made-up events): the fact keeps every
total of its three sides, the null-safe fact has one row per grain, and results do
not depend on row order or partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import campaigns, staging
from tests.fixtures import event, micros, raw_frame

LABEL_SETS = [None, {"source": "s", "medium": "m", "campaign": "c"}, {"source": "S", "medium": "m"},
              {"source": "s", "medium": "m", "campaign": ""}, {"campaign": "x"}]

events = st.lists(
    st.builds(
        lambda user, day, minute, name, session, labels, txn, items: event(
            user, micros(day, 10, minute, 0), name, session, LABEL_SETS[labels], txn if name == "purchase" else None,
            items if name == "purchase" else [],
        ),
        st.sampled_from(["a", "b", None]),
        st.integers(1, 3),
        st.integers(0, 59),
        st.sampled_from(["page_view", "click", "purchase", "Page_View"]),
        st.sampled_from([None, 1, 2]),
        st.integers(0, len(LABEL_SETS) - 1),
        st.sampled_from([None, "T1", "T2", "(not set)"]),
        st.lists(st.tuples(st.sampled_from([None, 2.5, -1.0, 10.0]), st.sampled_from([None, 1, 3])), max_size=2),
    ),
    min_size=1,
    max_size=25,
)


def _models(raw):
    return {"stg_events": staging.stg_events(raw), "stg_sessions": staging.stg_sessions(raw),
            "stg_purchases": staging.stg_purchases(raw)}


def _sum(rows, i):
    return sum(r[i] for r in rows if r[i] is not None)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(events)
def test_fact_keeps_side_totals(spark, rows):
    m = _models(raw_frame(spark, rows))
    ev = campaigns.daily_event_metrics(m["stg_events"]).collect()
    sess = campaigns.daily_session_metrics(m["stg_sessions"]).collect()
    tx = campaigns.daily_transaction_metrics(m["stg_purchases"]).collect()
    for null_safe in (False, True):
        fact = campaigns.build_fact(m, null_safe=null_safe).collect()
        assert sum(r.impressions for r in fact) == sum(r.impressions for r in ev)
        assert sum(r.clicks for r in fact) == sum(r.clicks for r in ev)
        assert sum(r.sessions for r in fact) == sum(r.sessions for r in sess)
        assert sum(r.conversions for r in fact) == sum(r.conversions for r in tx)
        assert sum(r.conversions_incl_null for r in fact) == sum(r.conversions_incl_null for r in tx)
        assert math.isclose(sum(r.revenue for r in fact), sum(r.revenue or 0.0 for r in tx), abs_tol=1e-9)
        if null_safe:
            keys = [(r.event_date, r.source, r.medium, r.campaign) for r in fact]
            assert len(keys) == len(set(keys))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(events)
def test_fact_ignores_order_and_partitioning(spark, rows):
    one = raw_frame(spark, rows).coalesce(1)
    many = raw_frame(spark, list(reversed(rows))).repartition(5)
    a = sorted(map(tuple, campaigns.build_fact(_models(one)).collect()), key=str)
    b = sorted(map(tuple, campaigns.build_fact(_models(many)).collect()), key=str)
    assert a == b
    sa = sorted(map(tuple, staging.stg_sessions(one).collect()), key=str)
    sb = sorted(map(tuple, staging.stg_sessions(many).collect()), key=str)
    assert sa == sb
