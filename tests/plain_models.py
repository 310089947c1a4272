"""The joined models in plain Python: dictionaries keyed by grain, filled side by side.

Each function takes a DuckDB connection with the raw tables and returns an Arrow table.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from marketlens.plans.reference_sql import reference_sql

DAY, TEXT, COUNT, AMOUNT = pa.date32(), pa.string(), pa.int64(), pa.float64()
AS_OF = dt.date(2026, 4, 27)


def _read(con, name):
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def _table(types, rows):
    return pa.table({c: pa.array([r[c] for r in rows], t) for c, t in types.items()})


def _ratio(a, b):
    return None if a is None or not b else a / b


def _fact(con, null_safe):
    grain = ["event_date", "source", "medium", "campaign"]
    types = dict(zip(grain, (DAY, TEXT, TEXT, TEXT)))
    found = defaultdict(dict)
    for side in ("daily_event_metrics", "daily_session_metrics", "daily_transaction_metrics"):
        for row in _read(con, side):
            key = tuple(row[c] for c in grain)
            # A key with a NULL meets no other side unless NULLs match.
            apart = side if None in key and not null_safe else None
            found[key, apart].update(row)
    rows = []
    for r in found.values():
        get = r.get
        made = {c: get(c) for c in grain}
        made |= {c: get(c) or 0 for c in ("impressions", "clicks", "sessions", "conversions", "conversions_incl_null", "revenue")}
        made |= {
            "ctr": _ratio(get("clicks"), get("impressions")),
            "cvr": _ratio(get("conversions"), get("sessions")),
            "aov": _ratio(get("revenue"), get("conversions")),
            "session_to_purchase_rate": _ratio(get("conversions"), get("sessions")),
            "cvr_incl_null": _ratio(get("conversions_incl_null"), get("sessions")),
            "aov_incl_null": _ratio(get("revenue"), get("conversions_incl_null")),
        }
        rows.append(made)
    names = list(rows[0]) if rows else grain
    return _table({c: types.get(c, COUNT if c in names[4:9] else AMOUNT) for c in names}, rows)


def campaign_fact(con):
    return _fact(con, null_safe=False)


def campaign_fact_null_safe(con):
    return _fact(con, null_safe=True)


def check_kpi_bounds(con):
    """Fact rows whose rates are no shares, or whose conversions earned nothing."""
    rows = campaign_fact(con)
    share = lambda x: x is None or 0 <= x <= 1
    return rows.filter(pa.array([not (share(r["ctr"]) and share(r["cvr"]) and (not r["conversions"] or (r["aov"] or 0) > 0)) for r in rows.to_pylist()], pa.bool_()))


MEASURES = {"impressions": COUNT, "clicks": COUNT, "sessions": COUNT, "conversions": COUNT, "revenue": AMOUNT}


def staging_daily_totals(con):
    days = defaultdict(lambda: dict.fromkeys(MEASURES, 0))
    for row in _read(con, "stg_events"):
        day = days[row["event_date"]]
        day["impressions"] += row["event_name"] == "page_view"
        day["clicks"] += row["event_name"] == "click"
    for row in _read(con, "stg_sessions"):
        days[row["session_start_ts"].date()]["sessions"] += 1
    sold = set()
    for row in _read(con, "stg_purchases"):
        day, sale = days[row["event_date"]], (row["event_date"], row["transaction_id"])
        day["revenue"] += row["line_revenue"] or 0
        day["conversions"] += sale[1] is not None and sale not in sold
        sold.add(sale)
    return _table({"event_date": DAY, **MEASURES}, [{"event_date": d, **m} for d, m in days.items()])


def check_reconciliation(con):
    con.register("campaign_fact", campaign_fact(con))
    fact = {r.pop("event_date"): r for r in _read(con, "fact_daily_totals")}
    staged = {r.pop("event_date"): r for r in staging_daily_totals(con).to_pylist()}
    cents = lambda x: Decimal(f"{x or 0:.6f}").quantize(Decimal("0.01"), ROUND_HALF_UP)
    rows = []
    for day in sorted({*fact, *staged}, key=lambda d: (d is not None, d)):
        a, b = fact.get(day, {}), staged.get(day, {})
        if any(cents(a.get(m)) != cents(b.get(m)) for m in MEASURES):
            rows.append({"event_date": day} | {f"{side}_{m}": x.get(m) for m in MEASURES for side, x in (("fact", a), ("stg", b))})
    return _table({"event_date": DAY} | {f"{side}_{m}": t for m, t in MEASURES.items() for side in ("fact", "stg")}, rows)


def dim_customers(con):
    """Without the attributes, which may be any non-NULL value of the user."""
    events, bought = ({r["user_pseudo_id"]: r for r in _read(con, n) if r["user_pseudo_id"] is not None} for n in ("user_event_totals", "user_purchases"))
    rows = []
    for user in _read(con, "user_activity"):
        sales = bought.get(user["user_pseudo_id"], {})
        count, total = sales.get("purchases_count"), sales.get("total_revenue")
        rows.append(
            user
            | {
                "recency_days": (AS_OF - user["last_seen_date"]).days,
                "total_events": events.get(user["user_pseudo_id"], {}).get("total_events"),
                "purchases_count": count or 0,
                "total_revenue": total or 0.0,
                "avg_order_value": _ratio(total, count),
                "purchase_per_session": _ratio(count, user["sessions_count"]),
            }
        )
    types = {
        "user_pseudo_id": TEXT, "first_seen_date": DAY, "last_seen_date": DAY, "recency_days": COUNT, "sessions_count": COUNT, "total_events": COUNT,
        "purchases_count": COUNT, "total_revenue": AMOUNT, "avg_order_value": AMOUNT, "purchase_per_session": AMOUNT,
    }
    return _table(types, rows)


PLAIN_MODELS = {
    f.__name__: f for f in (campaign_fact, campaign_fact_null_safe, check_kpi_bounds, staging_daily_totals, check_reconciliation, dim_customers)
}
