"""Orders, baskets, funnels, cohorts, early value and spend against plain Python on a small export."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import attribution, campaigns, lift
from marketlens.operators.orders import FUNNEL_STEPS
from marketlens.plans import analysis, commerce
from marketlens.plans.models import ExportModels
from tests.helpers import same_rows

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, sf_small):
    return os.path.join(os.path.dirname(sf_small), request.param)


@pytest.fixture(scope="module")
def events(spark, folder):
    return ExportModels(spark, folder).raw.collect()


def rows(df):
    return [tuple(r) for r in df.collect()]


def text_param(event, key):
    """The text slot of the first entry with this key."""
    return next((p.value.string_value if p.value else None for p in event.event_params or () if p and p.key == key), None)


def plain_orders(events):
    sent = defaultdict(list)
    for e in events:
        name = text_param(e, "transaction_id")
        if e.event_name == "purchase" and name and name.strip() and name != "(not set)":
            sent[name].append(e)
    return {name: (min(e.event_timestamp for e in es), es) for name, es in sent.items()}


def test_ledger_and_baskets(spark, folder, events):
    expected = plain_orders(events)
    found = commerce.order_ledger_build(spark, folder).collect()
    assert len(found) == len(expected) > 0
    baskets = []
    for r in found:
        ts, sent = expected[r.transaction_id]
        assert (r.order_ts, r.times_sent) == (EPOCH + dt.timedelta(microseconds=ts), len(sent))
        first = [e for e in sent if e.event_timestamp == ts]
        described = [
            (e.user_pseudo_id, text_param(e, "currency"), len(e.items or ()), round(sum((i.price or 0) * (i.quantity or 0) for i in e.items or () if i), 6)) for e in first
        ]
        assert (r.user_pseudo_id, r.currency, r.item_lines, round(r.revenue, 6)) in described
        baskets.append({i.item_id for i in first[0].items or () if i and i.item_id is not None})
        assert len(first) == 1 or all({i.item_id for i in e.items or () if i and i.item_id is not None} == baskets[-1] for e in first)
    single = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    total = sum(bool(b) for b in baskets)
    same_rows(rows(commerce.basket_affinity_report(spark, folder)), [(a, b, n, single[a], single[b], n * total / single[a] / single[b]) for (a, b), n in pairs.items()])


def test_funnel(spark, folder, events):
    users = defaultdict(lambda: defaultdict(list))
    for e in events:
        if e.user_pseudo_id is not None:
            users[e.device.category if e.device else None][e.user_pseudo_id].append((e.event_timestamp, e.event_name))
    expected = []
    for device, histories in users.items():
        reached = [0] * 4
        for history in histories.values():
            since = float("-inf")
            for step, name in enumerate(FUNNEL_STEPS):
                since = min((ts for ts, n in history if n == name and ts >= since), default=None)
                if since is None:
                    break
                reached[step] += 1
        expected += [(device, k + 1, FUNNEL_STEPS[k], n, n / reached[k - 1] if k and reached[k - 1] else None) for k, n in enumerate(reached)]
    same_rows(rows(commerce.purchase_funnel_report(spark, folder)), expected)


def test_cohorts_and_early_value(spark, folder, events):
    m = ExportModels(spark, folder).models
    sessions, lines = ([r for r in m[n].collect() if r.user_pseudo_id is not None] for n in ("stg_sessions", "stg_purchases"))
    monday = lambda ts: ts.date() - dt.timedelta(ts.weekday())
    starts = defaultdict(list)
    for s in sessions:
        starts[s.user_pseudo_id].append(s.session_start_ts)
    cohorts = defaultdict(list)
    for user, times in starts.items():
        cohorts[monday(min(times))].append(user)
    last = max(monday(t) for times in starts.values() for t in times)
    sold = defaultdict(float)
    for r in lines:
        sold[r.user_pseudo_id, monday(r.purchase_ts)] += r.line_revenue or 0
    expected = []
    for week, users in cohorts.items():
        for k in range((last - week).days // 7 + 1):
            day = week + dt.timedelta(7 * k)
            active = sum(any(monday(t) == day for t in starts[u]) for u in users)
            expected.append((week, k, len(users), active, active / len(users), sum(sold.get((u, day), 0.0) for u in users)))
    same_rows(rows(commerce.cohort_retention_report(spark, folder)), expected)

    seen = defaultdict(list)
    for e in events:
        seen[e.user_pseudo_id].append(EPOCH + dt.timedelta(microseconds=e.event_timestamp))
    latest, early, horizon = max(t for times in seen.values() for t in times), dt.timedelta(7), dt.timedelta(56)
    expected = []
    for user, times in starts.items():
        first = min(times)
        if first + horizon <= latest:
            own = [r for r in lines if r.user_pseudo_id == user]
            expected.append((
                user, sum(t < first + early for t in times), sum(first <= t < first + early for t in seen[user]),
                len({r.transaction_id for r in own if first <= r.purchase_ts < first + early} - {None}),
                float(sum(r.line_revenue or 0 for r in own if first + early <= r.purchase_ts < first + horizon)),
            ))
    same_rows(rows(commerce.early_ltv_features_build(spark, folder)), expected)


def test_spend_reports(spark, folder):
    clean = ExportModels(spark, folder).clean.checkpoint()
    label = lambda *parts: " / ".join(p if p is not None else "(none)" for p in parts)
    costs = defaultdict(lambda: [0.0, 0])
    for r in spark.read.parquet(os.path.join(folder, "ad_costs.parquet")).collect():
        for key in ((label(r.source, r.medium), label(r.campaign)), label(r.source, r.medium)):
            costs[key][0] += r.spend or 0
            costs[key][1] += r.clicks_billed or 0
    ratio = lambda a, b: a / b if b else None
    results = {(r.channel, r.campaign): (r.conversions, r.revenue) for r in campaigns.campaign_baseline(clean).collect()}
    expected = []
    for key in {k for k in costs if isinstance(k, tuple)} | set(results):
        (spent, clicks), (conversions, revenue) = costs.get(key, (0.0, 0)), results.get(key, (0, 0.0))
        expected.append((*key, spent, clicks, conversions, revenue, ratio(spent, clicks), ratio(revenue, spent)))
    same_rows(rows(commerce.campaign_roi_report(spark, folder)), expected)

    effects = {r.channel: (r.coef, r.attribution_share) for r in attribution.regression_attribution(clean).collect()}
    paid = {k: v for k, v in costs.items() if isinstance(k, str)}
    total, share = sum(v[0] for v in paid.values()), sum(effects.get(k, (0, 0))[1] for k in paid)
    expected = []
    for channel, (spent, clicks) in paid.items():
        coef, own = effects.get(channel, (0.0, 0.0))
        cpc = ratio(spent, clicks)
        expected.append((channel, spent, spent / total, cpc, coef, own, ratio(own, share), cpc / coef if cpc is not None and coef > 1e-6 else None))
    same_rows(rows(commerce.budget_allocation_report(spark, folder)), expected, rel=1e-6)


def test_scorecard_window(spark, folder):
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
    clean = ExportModels(spark, folder).clean.where("event_date between '2026-03-01' and '2026-03-31'").checkpoint()
    found = {r.channel: r for r in commerce.channel_scorecard_run(spark, folder, start=start, end=end).collect()}
    board = {r.channel: r for r in campaigns.channel_baseline(clean).collect()}
    effects = {r.channel: r for r in attribution.regression_attribution(clean).collect()}
    assert set(found) == set(board) and len(found) > 1
    total = sum(r.conversions for r in board.values())
    for channel, r in found.items():
        b, e = board[channel], effects[channel]
        assert (r.impressions, r.clicks, r.conversions) == (b.impressions, b.clicks, b.conversions)
        assert r.revenue == pytest.approx(b.revenue) and (r.CTR, r.CVR) == (b.CTR, b.CVR)
        assert r.conversion_share == pytest.approx(r.conversions / total)
        assert (r.coef, r.attribution_share) == (pytest.approx(e.coef, abs=1e-9), pytest.approx(e.attribution_share, abs=1e-9))


def test_customer_history_equals_a_build_per_snapshot(spark, folder):
    last, columns = dt.date(2026, 4, 27), ["user_pseudo_id", "first_seen_date", "last_seen_date", "recency_days", "sessions_count", "total_events", "purchases_count", "total_revenue"]
    found = commerce.customer_history_build(spark, folder, as_of=last).collect()
    assert len({r.as_of for r in found}) == 12
    raw = ExportModels(spark, folder).raw
    for back in (0, 3, 11):
        day = last - dt.timedelta(7 * back)
        known = raw.where(F.timestamp_micros("event_timestamp") < F.lit(day).cast("timestamp"))
        expected = ExportModels(spark, folder, events=known, as_of=day).customers().select(columns)
        same_rows([tuple(r)[1:] for r in found if r.as_of == day], rows(expected))


def test_multi_touch_attribution(spark, folder):
    touches = defaultdict(set)
    for t in ExportModels(spark, folder).models["stg_traffic_touches"].collect():
        if t.user_pseudo_id is not None and (t.source, t.medium, t.campaign) != (None,) * 3:
            touches[t.user_pseudo_id].add((t.event_ts, " / ".join("(none)" if x is None else x for x in (t.source, t.medium))))
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0, 0.0])
    ledger = commerce.order_ledger_build(spark, folder).collect()
    for order in ledger:
        path = sorted(t for t in touches[order.user_pseudo_id] if t[0] <= order.order_ts) or [(None, "(none) / (none)")]
        latest = min(channel for ts, channel in path if ts == path[-1][0])
        for at, channel in ((0, path[0][1]), (1, latest)):
            expected[channel][at] += 1
            expected[channel][at + 3] += order.revenue
        for _, channel in path:
            expected[channel][2] += 1 / len(path)
            expected[channel][5] += order.revenue / len(path)
    found = rows(commerce.multi_touch_attribution_report(spark, folder))
    same_rows(found, [(channel, *credit) for channel, credit in expected.items()])
    assert sum(r[1] for r in found) == len(ledger) == pytest.approx(sum(r[3] for r in found))


def test_forecast_of_later_revenue(spark, folder):
    early = commerce.early_ltv_features_build(spark, folder).toPandas()
    found = commerce.ltv_forecast_run(spark, folder).collect()
    x = early[["early_sessions", "early_events", "early_purchases"]].astype(float)
    for c in x:
        cap = x[c].quantile(0.99)
        x[c] = x[c].clip(upper=cap) if cap != x[c].min() else x[c]
    x = np.column_stack([np.ones(len(x)), x])
    assert [r.variable for r in found] == ["const", "early_sessions", "early_events", "early_purchases"]
    if np.linalg.matrix_rank(x) < 4 or len(x) <= 4:
        assert all(r.coef is None for r in found)
    else:
        assert [r.coef for r in found] == pytest.approx(np.linalg.lstsq(x, early.later_revenue, rcond=None)[0].tolist(), abs=1e-6)


def test_pretrends_per_launch(spark, folder):
    found = {r.launch_id: r for r in analysis.launch_pretrend_check(spark, folder).collect()}
    p = ExportModels(spark, folder)
    clean, launches = p.clean.checkpoint(), p.launch_calendar.collect()
    assert len(found) == len(launches)
    for launch in launches:
        length = dt.timedelta(6 if launch.period == "week" else 0)
        panel = lift.did_panel(clean, launch.treated_field, launch.treated_value, launch.launch_date, launch.outcome, launch.period).collect()
        panel = [r for r in panel if r.date + length < launch.launch_date]
        r = found[launch.launch_id]
        assert r.periods == len({c.date for c in panel})
        x = np.array([(1, c.treated, c.date_num, c.treated * c.date_num) for c in panel], float).reshape(-1, 4)
        if len(x) <= 4 or np.linalg.matrix_rank(x) < 4:
            assert (r.trend_gap, r.std_err, r.z, r.p_value) == (None,) * 4
        else:
            y = np.array([c[launch.outcome] for c in panel], float)
            assert r.trend_gap == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0][3], abs=1e-6)
