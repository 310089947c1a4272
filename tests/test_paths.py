"""Second orders, page sequences and channel removal against plain Python on small exports."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from marketlens.operators import paths
from marketlens.plans import commerce
from tests.helpers import same_rows
from tests.test_commerce import events, folder, plain_orders, rows, text_param

DAY = 86_400_000_000


def user_orders(events):
    """Times of each user's orders; of tied first purchase rows the smallest user is taken."""
    found = defaultdict(list)
    for ts, sent in plain_orders(events).values():
        users = [e.user_pseudo_id for e in sent if e.event_timestamp == ts]
        found[None if None in users else min(users)].append(ts)
    return found


def test_survival(spark, folder, events):
    latest = max(e.event_timestamp for e in events)
    ends = Counter()
    for user, times in user_orders(events).items():
        if user is not None:
            first, *later = sorted(times)
            ends[((later[0] if later else latest) - first) // DAY, bool(later)] += 1
    expected, staying, left = [], 1.0, sum(ends.values())
    for days in sorted({d for d, _ in ends}):
        returned, waiting = ends[days, True], ends[days, False]
        staying *= 1 - returned / left
        expected.append((days, left, returned, waiting, staying))
        left -= returned + waiting
    same_rows(rows(commerce.repeat_purchase_survival(spark, folder)), expected)


def session_id(event):
    return next((p.value.int_value if p.value else None for p in event.event_params or () if p and p.key == "ga_session_id"), None)


def test_page_patterns(spark, folder, events):
    sessions = defaultdict(list)
    for e in events:
        if session_id(e) is not None:
            sessions[e.user_pseudo_id, session_id(e)].append(e)
    sequences = []
    for es in sessions.values():
        if bought := [e.event_timestamp for e in es if e.event_name == "purchase"]:
            views = [(e.event_timestamp, text_param(e, "page_location").split("?")[0].split("#")[0]) for e in es
                     if e.event_name == "page_view" and e.event_timestamp <= min(bought) and text_param(e, "page_location") is not None]
            pages = [page for _, page in sorted(views)]
            sequences.append([p for i, p in enumerate(pages) if i == 0 or p != pages[i - 1]])
    least = max(2, math.ceil(len(sequences) / 100))
    counts = Counter(p for s in sequences for p in {c for n in range(2, len(s) + 1) for c in combinations(s, n)})
    expected = [(" > ".join(p), n, n / len(sequences)) for p, n in counts.items() if n >= least]
    same_rows(rows(commerce.page_path_patterns(spark, folder)), expected)


def test_patterns_of_few_sessions(spark):
    none = spark.createDataFrame([([],), (["a"],)], "pages array<string>")
    assert paths.page_patterns(none).collect() == paths.page_patterns(none.limit(0)).collect() == []
    twice = spark.createDataFrame([(["a", "b", "a"],), (["a", "c", "b", "a"],), ([],)], "pages array<string>")
    assert {tuple(r)[:2] for r in paths.page_patterns(twice).collect()} == {("a > b", 2), ("b > a", 2), ("a > a", 2), ("a > b > a", 2)}


def plain_removal(steps):
    """Removal effects by solving for each channel the equations of its own walk."""
    channels = sorted({s for pair in steps for s in pair} - {"start", "order", "end"})
    states = ["start", *channels]
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(removed=None):
        matrix, direct = np.eye(len(states)), np.zeros(len(states))
        for (a, b), n in steps.items():
            if b == "order":
                direct[states.index(a)] += n / leaving[a]
            elif b in channels and b != removed:
                matrix[states.index(a), states.index(b)] -= n / leaving[a]
        return np.linalg.solve(matrix, direct)[0]

    return {c: 1 - chance(c) / chance() for c in channels}


def test_channel_removal(spark, folder, events):
    timeline = defaultdict(set)
    for e in events:
        labels = [text_param(e, k) for k in ("source", "medium", "campaign")]
        if e.user_pseudo_id is not None and any(x is not None for x in labels):
            timeline[e.user_pseudo_id].add((e.event_timestamp, 0, " / ".join(x if x is not None else "(none)" for x in labels[:2]), 0))
    steps = Counter()
    for user, times in user_orders(events).items():
        for number, ts in enumerate(times):
            if user is None:
                steps.update([("start", "(none) / (none)"), ("(none) / (none)", "order")])
            else:
                timeline[user].add((ts, 1, "", number))
    for moments in timeline.values():
        at = "start"
        for _, is_order, channel, _ in sorted(moments):
            if is_order:
                if at == "start":
                    steps["start", "(none) / (none)"] += 1
                    at = "(none) / (none)"
                steps[at, "order"] += 1
                at = "start"
            else:
                steps[at, channel] += 1
                at = channel
        if at != "start":
            steps[at, "end"] += 1
    expected = plain_removal(steps)
    total = sum(expected.values())
    same_rows(rows(commerce.channel_removal_effect(spark, folder)), [(c, e, e / total) for c, e in expected.items()])


def test_no_orders_give_no_effect(spark):
    steps = spark.createDataFrame([("start", "ca", 3), ("ca", "ca", 2), ("ca", "end", 3)], "origin string, target string, steps bigint")
    assert rows(paths.removal_effects(steps)) == [("a", None, None)]
    assert rows(paths.removal_effects(steps.limit(0))) == []


@pytest.mark.parametrize("share", [0.5, 1.0])
def test_removing_the_only_channel_loses_every_order(spark, share):
    steps = [("start", "ca", 4), ("ca", "order", int(4 * share)), ("ca", "end", 4 - int(4 * share))]
    (row,) = rows(paths.removal_effects(spark.createDataFrame(steps, "origin string, target string, steps bigint")))
    assert row == ("a", 1.0, 1.0)
