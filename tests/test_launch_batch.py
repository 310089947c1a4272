"""The launch batch against one lift regression per launch, on hand-built fact rows."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import lift
from tests.helpers import lift_per_launch

FACT = "event_date date, channel string, campaign string, conversions bigint, revenue double"
CALENDAR = (
    "launch_id bigint, treated_field string, treated_value string, launch_date date, "
    "outcome string, period string"
)


def _fact_rows():
    rows = []
    start = dt.date(2026, 3, 2)
    for day in range(21):
        d = start + dt.timedelta(days=day)
        lifted = 3 if day >= 10 else 0
        rows += [
            (d, "search / cpc", "spring", 4 + day % 3 + lifted, 40.0 + day + 10 * lifted),
            (d, "Search / CPC", "Spring", 1 + day % 2, None if day % 5 == 0 else 9.5),
            (d, "mail / email", "news", 6 - day % 4, 55.25 - day),
            (d, None, None, day % 2, None),
        ]
    rows += [(None, "search / cpc", "spring", 9, 99.0), (start, "search / cpc", "spring", 2, 12.0)]
    return rows


def _calendar_rows():
    launch = dt.date(2026, 3, 12)
    return [
        (1, "channel", "search / cpc", launch, "conversions", "day"),
        (2, "channel", "SEARCH / CPC", launch, "revenue", "week"),
        (3, "campaign", "news", launch, "revenue", "day"),
        (4, "channel", "no such / channel", launch, "conversions", "day"),
        (5, "campaign", "spring", launch, "conversions", "month"),
    ]


def test_batch_matches_one_regression_per_launch(spark):
    clean = spark.createDataFrame(_fact_rows(), FACT).repartition(3)
    calendar = spark.createDataFrame(_calendar_rows(), CALENDAR)
    got = {(r.launch_id, r.variable): tuple(r)[2:] for r in lift.did_launch_batch(clean, calendar).collect()}
    expected = lift_per_launch(clean, _calendar_rows())
    assert set(got) == set(expected)
    for key, want in expected.items():
        for a, b in zip(got[key], want):
            if b is None:
                assert a is None, key
            else:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), key


def test_unidentified_launches_give_one_null_row(spark):
    clean = spark.createDataFrame(_fact_rows(), FACT)
    calendar = spark.createDataFrame(_calendar_rows(), CALENDAR)
    rows = lift.did_launch_batch(clean, calendar).where("launch_id in (4, 5)").collect()
    assert sorted(r.launch_id for r in rows) == [4, 5]
    assert all(r.variable is None and r.coef is None and r.p_value is None for r in rows)


def test_panels_sum_to_period_totals(spark):
    clean = spark.createDataFrame(_fact_rows(), FACT)
    calendar = spark.createDataFrame(_calendar_rows()[:1], CALENDAR)
    panel = lift.launch_panels(clean, calendar)
    per_day = {r.date: r.y for r in panel.groupBy("date").agg({"y": "sum"}).withColumnRenamed("sum(y)", "y").collect()}
    direct = {
        r.event_date: r.c
        for r in clean.where("event_date is not null").groupBy("event_date").agg({"conversions": "sum"})
        .withColumnRenamed("sum(conversions)", "c").collect()
    }
    assert per_day == {d: float(c) for d, c in direct.items()}


def test_holdout_equals_one_regression_per_placebo_date(spark):
    clean = spark.createDataFrame(_fact_rows(), FACT)
    launches = [*_calendar_rows(), (6, "channel", "mail / email", dt.date(2026, 3, 4), "conversions", "day")]
    calendar = spark.createDataFrame(launches, CALENDAR)
    placebos = lift.placebo_lifts(clean, calendar)
    found = {(r.launch_id, r.placebo_date): r.lift for r in placebos.collect()}
    expected = {}
    for launch_id, field, value, launch, outcome, period in launches:
        span = 7 if period == "week" else 1
        ended = clean.where(f"event_date is null or event_date < date'{launch if span == 1 else launch - dt.timedelta(launch.weekday())}'")
        starts = sorted({d - dt.timedelta(d.weekday()) if span == 7 else d for (d, *_) in ended.collect() if d})
        for date in starts[2:-1]:
            row = lift_per_launch(ended, [(launch_id, field, value, date, outcome, period)]).get((launch_id, "treated:post"))
            if row:
                expected[launch_id, date] = row[0]
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-9) and len(found) > 10

    lifts = {k[0]: v[0] for k, v in lift_per_launch(clean, launches).items() if k[1] == "treated:post"}
    rows = {r.launch_id: r for r in lift.launch_holdout(lift.did_launch_batch(clean, calendar), placebos).collect()}
    assert set(rows) == {launch[0] for launch in launches}
    for launch_id, row in rows.items():
        own = [v for (launch, _), v in found.items() if launch == launch_id]
        large = sum(abs(v) >= abs(lifts[launch_id]) - 1e-6 for v in own) if launch_id in lifts else None
        assert (row.placebos, row.as_large) == (len(own), large)
        assert row.chance_share == (large / len(own) if own and large is not None else None)
