"""Landing labels and pages, the traffic cube, active users, busy moments and export differences."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import traffic
from marketlens.plans import traffic as jobs
from marketlens.plans.models import ExportModels
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [
    jobs.landing_label_repair, jobs.landing_page_report, jobs.traffic_cube, jobs.peak_concurrent_sessions, jobs.export_difference,
])
def test_equals_reference_sql(spark, sf_small, folder, job):
    source = os.path.join(os.path.dirname(sf_small), folder)
    assert_matches_sql(job(spark, source), source, job.__name__)


def event(ts, address=None, source=None, user="u", session=1, name="page_view", date="20260301"):
    entries = {"ga_session_id": (None, session, None), "page_location": (address, None, None)}
    if source:
        entries["source"] = (source, None, None)
    return (date, ts, name, user, [(k, v) for k, v in entries.items()], None, None, "WEB", [])


def raw(spark, events):
    from marketlens.sources.schemas import RAW_EVENT_SCHEMA

    return spark.createDataFrame(events, RAW_EVENT_SCHEMA)


@pytest.mark.parametrize(("address", "expected"), [
    ("https://shop/?utm_source=a+b%C3%A9&x=1", "a bé"),
    ("https://shop/?x=?utm_source=late#utm", "late"),
    ("https://shop/?my_utm_source=no&utm_source=&utm_source=second", None),
    ("https://shop/?UTM_SOURCE=case", None),
    ("https://shop/?utm_source=50%", "50%"),
    (None, None),
])
def test_tags_are_read_from_addresses(spark, address, expected):
    row = traffic.repair_labels(raw(spark, [event(5, address)])).first()
    assert (row.source, row.medium, row.repaired) == (expected, None, int(expected is not None))


def test_given_labels_stay_and_the_earliest_tag_counts(spark):
    events = [event(5, "/?utm_source=second"), event(3, "/?utm_source=first&utm_medium=m"), event(9, source=" "), event(1, "/?utm_source=other", session=2)]
    rows = {r.ga_session_id: r for r in traffic.repair_labels(raw(spark, events)).collect()}
    assert (rows[1].source, rows[1].medium, rows[1].repaired) == (" ", "m", 1)
    assert (rows[2].source, rows[2].repaired) == ("other", 1)


def exact_users(sf_dir):
    seen = duck(sf_dir).execute(
        "SELECT DISTINCT user_pseudo_id, CAST(make_timestamp(event_timestamp) AS DATE) FROM web_events WHERE user_pseudo_id IS NOT NULL"
    ).fetchall()
    first, last = min(d for _, d in seen), max(d for _, d in seen)
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    return {day: [len({u for u, d in seen if 0 <= (day - d).days < n}) for n in (1, 7, 28)] for day in days}


def close(found, exact):
    return abs(found - exact) <= (1 if exact < 100 else 0.05 * exact)


def test_rolling_users_are_close_and_update_by_day(spark, sf_small, tmp_path):
    expected = exact_users(sf_small)
    source = str(tmp_path / "exports")
    events = spark.read.parquet(os.path.join(sf_small, "web_events.parquet"))
    split = F.lit(dt.datetime(2026, 4, 1)).cast("timestamp")
    events.where(F.timestamp_micros("event_timestamp") < split).write.parquet(f"{source}/web_events.parquet")
    jobs.rolling_active_users(spark, source)
    # The next run gets later days only; earlier ones come from what is stored.
    events.where(F.timestamp_micros("event_timestamp") >= split).write.mode("overwrite").parquet(f"{source}/web_events.parquet")
    rows = jobs.rolling_active_users(spark, source, since=dt.date(2026, 4, 1)).collect()
    assert [r.activity_date for r in sorted(rows)] == sorted(expected)
    assert all(close(f, e) for r in rows for f, e in zip(r[1:], expected[r.activity_date]))


def test_sketches_hold_for_many_users(spark):
    rows = spark.range(60_000).select(F.concat(F.lit("u"), F.col("id") % 20_000).alias("user_pseudo_id"), (F.col("id") % 3 * 86_400_000_000).alias("event_timestamp"))
    found = {r.activity_date.day: r for r in traffic.rolling_users(traffic.daily_users(rows)).collect()}
    assert close(found[1].users_1d, 20_000) and close(found[3].users_7d, 20_000)


def test_a_session_over_midnights_is_open_on_every_day(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    sessions = [(at(1, 22), at(4, 1)), (at(2, 5), at(2, 6)), (at(2, 6), at(2, 7)), (at(4, 0), at(4, 0)), (at(9, 3), at(9, 3))]
    frame = spark.createDataFrame(sessions, "session_start_ts timestamp, session_end_ts timestamp")
    found = [tuple(r) for r in traffic.peak_sessions(frame).orderBy("session_date").collect()]
    assert found == [
        (dt.date(2026, 3, 1), 1, at(1, 22)), (dt.date(2026, 3, 2), 3, at(2, 6)), (dt.date(2026, 3, 3), 1, at(3)),
        (dt.date(2026, 3, 4), 2, at(4)), (dt.date(2026, 3, 9), 1, at(9, 3)),
    ]
    assert traffic.peak_sessions(frame.limit(0)).collect() == []


def test_empty_exports(spark, sf_small):
    none = ExportModels(spark, sf_small).raw.limit(0)
    assert traffic.repair_labels(none).collect() == traffic.landing_pages(none).collect() == traffic.rolling_users(traffic.daily_users(none)).collect() == []
