"""Builders of small raw-event tables for hand-worked tests (made-up events)."""

from __future__ import annotations

import datetime as dt

from marketlens.sources.schemas import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc
LABELS_A = {"source": "search", "medium": "cpc", "campaign": "sale"}
LABELS_B = {"source": "shop.example", "medium": "referral", "campaign": "ref"}


def micros(day: int, h: int, m: int, s: float) -> int:
    base = dt.datetime(2024, 1, day, h, m, tzinfo=UTC)
    return int(base.timestamp() * 1_000_000) + int(round(s * 1_000_000))


def event(user, ts, name, session=None, labels=None, txn=None, items=None, extra=None,
          device="desktop", country="N1", platform="WEB"):
    params = []
    if session is not None:
        params.append(("ga_session_id", (None, session, None)))
    for k, v in (labels or {}).items():
        params.append((k, (v, None, None)))
    if txn is not None:
        params.append(("transaction_id", (txn, None, None)))
    params += list(extra or [])
    date_text = dt.datetime.fromtimestamp(ts / 1_000_000, UTC).strftime("%Y%m%d")
    item_rows = [(f"I{i}", f"item {i}", "B", "C", price, qty) for i, (price, qty) in enumerate(items or [])]
    return (date_text, ts, name, user, params, (device, "OS"), (country, "R", "C"), platform, item_rows)


def nine_events(u2_price=8.0, t2="T2", u2_country="N1"):
    """The nine-event edge case: labels A and B, missing keys, a midnight session."""
    return [
        event("u1", micros(1, 10, 0, 0.9), "page_view", 1, LABELS_A),
        event("u1", micros(1, 10, 0, 1.0), "click", 1, LABELS_A),
        event("u1", micros(1, 10, 0, 2.1), "purchase", 1, LABELS_A, "T1", [(10.0, 2), (5.0, 1)]),
        event("u2", micros(1, 11, 0, 0), "page_view", 1, country=u2_country),
        event("u2", micros(1, 11, 5, 0), "purchase", 1, items=[(u2_price, 1)], country=u2_country),
        event("u3", micros(1, 23, 59, 0), "page_view", 7, LABELS_B),
        event("u3", micros(2, 0, 1, 0), "purchase", 7, LABELS_B, t2, []),
        event("u4", micros(2, 9, 0, 0), "page_view", None, LABELS_A),
        event("u5", micros(2, 12, 0, 0), "page_view", 3, extra=[("source", (None, 42, None))]),
    ]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
