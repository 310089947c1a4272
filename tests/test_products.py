"""Product reports, recommendations and purchase scores against plain Python on small exports."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np

from marketlens.operators import products, scoring
from marketlens.plans import commerce
from tests.helpers import same_rows
from tests.plain_models import AS_OF
from tests.test_commerce import events, folder, plain_orders, rows

STEPS = ("view_item", "add_to_cart", "purchase")


def item_events(events):
    return [(i.item_id if i else None, e.user_pseudo_id, e.event_name, e.event_timestamp) for e in events if e.event_name in STEPS for i in e.items or ()]


def test_product_performance(spark, folder, events):
    seen = defaultdict(lambda: {name: defaultdict(list) for name in STEPS})
    for item, user, name, ts in item_events(events):
        seen[item][name][user].append(ts)
    found = {r.item_id: r for r in commerce.product_performance_report(spark, folder).collect()}
    assert set(found) == set(seen)
    for item, users in seen.items():
        people = {name: {u for u in by_user if u is not None} for name, by_user in users.items()}
        buying = {u for u in people["view_item"] & people["purchase"] if max(users["purchase"][u]) >= min(users["view_item"][u])}
        row, viewers = found[item], len(people["view_item"])
        assert (row.viewers, row.cart_users, row.viewers_buying) == (viewers, len(people["add_to_cart"]), len(buying))
        assert row.buy_rate == (len(buying) / viewers if viewers else None)
    ledger = commerce.order_ledger_build(spark, folder).collect()
    assert math.isclose(sum(r.revenue for r in found.values()), sum(r.revenue for r in ledger), rel_tol=1e-9)
    lines = defaultdict(list)
    for ts, sent in plain_orders(events).values():
        first = [e for e in sent if e.event_timestamp == ts]
        if all(e.items == first[0].items for e in first):
            for item in {i.item_id if i else None for i in first[0].items or ()}:
                lines[item].append(sum((i.quantity or 0) for i in first[0].items if i and i.item_id == item))
    if len([1 for ts, sent in plain_orders(events).values() if len({str(e.items) for e in sent if e.event_timestamp == ts}) > 1]) == 0:
        assert {i: (r.orders, r.units) for i, r in found.items() if r.orders} == {i: (len(q), sum(q)) for i, q in lines.items()}


def test_recommendations(spark, folder, events):
    interests = defaultdict(set)
    for item, user, *_ in item_events(events):
        if item is not None and user is not None:
            interests[user].add(item)
    single, pairs = defaultdict(int), defaultdict(int)
    for items in interests.values():
        for item in items:
            single[item] += 1
        for a, b in combinations(sorted(items), 2):
            pairs[a, b] += 1
            pairs[b, a] += 1
    expected = []
    for user, items in interests.items():
        scores = {b: round(sum(pairs[a, b] / math.sqrt(single[a] * single[b]) for a in items if (a, b) in pairs), 6) for b in single if b not in items}
        best = sorted((b for b, s in scores.items() if s > 0), key=lambda b: (-scores[b], b))[:5]
        expected += [(user, n, b, scores[b]) for n, b in enumerate(best, 1)]
    same_rows(rows(commerce.product_recommendation_run(spark, folder)), expected)


def test_recommendations_from_many_small_parts(spark, folder, monkeypatch):
    whole = rows(commerce.product_recommendation_run(spark, folder))
    for name, most in (("SETS_TOGETHER", 15), ("PAIRS_TOGETHER", 300), ("SCORES_TOGETHER", 40)):
        monkeypatch.setattr(products, name, most)
    same_rows(rows(commerce.product_recommendation_run(spark, folder)), whole)


def test_purchase_scores(spark, folder, events):
    commerce.product_performance_report(spark, folder)  # a report leaves an observation in the session
    start = AS_OF - dt.timedelta(days=14)
    history = commerce.customer_history_build(spark, folder, as_of=AS_OF).where("user_pseudo_id is not null").collect()
    at = lambda day: {r.user_pseudo_id: [float(r[c] or 0) for c in scoring.FEATURES] for r in history if r.as_of == day}
    micros = [dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1e6 for d in (start, AS_OF)]
    buyers = {e.user_pseudo_id for e in events if e.event_name == "purchase" and micros[0] <= e.event_timestamp < micros[1]}
    learning, current = at(start), at(AS_OF)
    x, y = np.array(list(learning.values())), np.array([float(u in buyers) for u in learning])
    mean, spread = x.mean(0), np.where(x.std(0) > 0, x.std(0), np.inf)
    design = lambda values: np.column_stack([np.ones(len(values)), (np.array(values) - mean) / spread])
    z, penalty, beta = design(x), np.diag([0.0, 1, 1, 1, 1, 1]), np.zeros(6)
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + penalty, z.T @ (y - p) - penalty @ beta)
    expected = dict(zip(current, 1 / (1 + np.exp(-design(list(current.values())) @ beta))))
    found = {r.user_pseudo_id: r.buy_probability for r in commerce.next_purchase_scoring_run(spark, folder, as_of=AS_OF).collect()}
    assert 0 < y.sum() < len(y) and set(found) == set(expected)
    assert all(math.isclose(found[u], p, abs_tol=1e-6) for u, p in expected.items())
    # Nobody buys in an export without purchases.
    assert {r.buy_probability for r in rows_without_purchases(spark, folder)} == {0.0}


def rows_without_purchases(spark, folder):
    from marketlens.plans.models import ExportModels

    visits = ExportModels(spark, folder).raw.where("event_name <> 'purchase'")
    return commerce.next_purchase_scoring_run(spark, folder, as_of=AS_OF, events=visits).collect()
