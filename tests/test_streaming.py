"""Streamed sessions, customer totals and fact equal their batch builds over the
merged events: on later days, after corrections, and after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import campaigns, customers, staging
from marketlens.plans import runs
from marketlens.plans.models import ExportModels
from marketlens.streaming import incremental
from tests.helpers import same_rows
from tests.plain_models import AS_OF

ALL_BUILDERS = {**incremental.FACT_BUILDERS, **incremental.CUSTOMER_BUILDERS, **incremental.VISIT_BUILDERS}


def rows(df):
    return [tuple(r) for r in df.collect()]


def models(events):
    return {
        "stg_events": staging.stg_events(events),
        "stg_sessions": staging.stg_sessions(events),
        "stg_purchases": staging.stg_purchases(events),
    }


def assert_equals_batch(store, events):
    m = models(events)
    same_rows(rows(incremental.current_sessions(store)), rows(m["stg_sessions"]))
    same_rows(rows(incremental.current_fact(store)), rows(campaigns.build_fact(m, null_safe=True)))
    if "users" in store.builders:
        totals = customers.build_customers(m).select(
            "user_pseudo_id", "sessions_count", "total_events", "purchases_count", "total_revenue"
        )
        same_rows(rows(incremental.current_customer_totals(store)), rows(totals))
    if "visits" in store.builders:
        same_rows(rows(incremental.current_visits(store)), plain_visits(events))


def plain_visits(events):
    """Each user's events in order of time, cut at gaps of half an hour."""
    found, half_hour = [], 30 * 60 * 1_000_000
    seen = events.where("user_pseudo_id is not null").select("user_pseudo_id", "event_timestamp", "event_name").collect()
    for user, ts, name in sorted(seen):
        if not found or found[-1][0] != user or ts - found[-1][2] >= half_hour:
            found.append([user, ts, ts, 0, 0, 0])
        visit = found[-1]
        visit[2:] = [ts, visit[3] + 1, visit[4] + (name == "page_view"), visit[5] + (name == "purchase")]
    moment = lambda ts: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ts)
    return [(user, moment(start), moment(end), *counts) for user, start, end, *counts in found]


@pytest.fixture
def events(spark, sf_small):
    return ExportModels(spark, sf_small, as_of=AS_OF).raw


@pytest.fixture
def landing(spark, tmp_path):
    return incremental.Landing(spark, str(tmp_path / "landing"))


def test_jobs_equal_batch_and_take_in_a_second_day(spark, sf_small, tmp_path):
    source = str(tmp_path / "exports")
    daily = spark.read.parquet(os.path.join(sf_small, "web_events.parquet"))
    intraday = spark.read.parquet(os.path.join(sf_small, "intraday_events.parquet"))
    intraday.write.parquet(f"{source}/intraday_events.parquet")
    # First the last three days have no daily export yet, then they do.
    for days in (daily.where("event_date < '20260422'"), daily):
        days.write.mode("overwrite").parquet(f"{source}/web_events.parquet")
        merged = runs.merged_models(ExportModels(spark, source, as_of=AS_OF))
        same_rows(rows(runs.stream_sessions(spark, source)), rows(merged.models["stg_sessions"]))
        same_rows(rows(runs.stream_gap_sessions(spark, source)), plain_visits(merged.raw))
        same_rows(rows(runs.stream_campaign_fact(spark, source)), rows(merged.fact(null_safe=True)))
        totals = merged.customers().select("user_pseudo_id", "sessions_count", "total_events", "purchases_count", "total_revenue")
        same_rows(rows(runs.stream_customer_totals(spark, source)), rows(totals))


def test_late_corrected_and_withdrawn_days(spark, events, landing, tmp_path):
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, ALL_BUILDERS)
    first = events.where(F.col("event_timestamp") % 3 != 0)
    withdrawn = events.where("event_date <> '20260301'")
    for current in (first, events, withdrawn, events):
        assert landing.land_changes(current)
        store.run(max_files_per_trigger=2)
        assert_equals_batch(store, current)
    assert not landing.land_changes(events)


def test_stop_while_landing_then_restart(spark, events, landing, tmp_path):
    # What a stopped landing leaves: files of a version without its record.
    events.limit(200).write.parquet(f"{landing.events_path}/version=1")
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, incremental.FACT_BUILDERS)
    store.run()
    assert landing.land_changes(events)
    store.run()
    assert_equals_batch(store, events)


def test_stop_midway_then_restart(spark, events, landing, tmp_path):
    landing.land_changes(events.where("event_date < '20260301'"))
    landing.land_changes(events)
    calls = {"n": 0}

    def failing_events(raw):
        # Simulated crash: the second micro-batch stops after its session partial is written.
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped midway")
        return incremental.event_partials(raw)

    builders = {**incremental.FACT_BUILDERS, "events": failing_events}
    with pytest.raises(Exception):
        incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, builders).run(1)
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, incremental.FACT_BUILDERS)
    store.run(1)
    assert_equals_batch(store, events)


def test_events_are_landed_by_the_tasks_that_read_them(events, landing, tmp_path):
    landing.land_changes(events.repartition(5))
    assert len(list((tmp_path / "landing/events/version=1").glob("*.parquet"))) == 5


def test_events_are_not_sorted_into_sessions(events):
    raw = events.withColumns({"landed_day": F.col("event_date"), "landed_version": F.lit(1)})
    plan = incremental.session_partials(raw)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_a_backlog_is_taken_in_one_batch(spark, events, landing, tmp_path):
    landing.land_changes(events.where("event_date < '20260301'"))
    landing.land_changes(events)
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, incremental.CUSTOMER_BUILDERS)
    store.run()
    assert store.batch_ids("users") == [0]
    same_rows(rows(incremental.current_sessions(store)), rows(models(events)["stg_sessions"]))


def test_compaction_keeps_every_merged_table(spark, events, landing, tmp_path):
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, ALL_BUILDERS)
    first = events.where("event_date < '20260320'")
    landing.land_changes(first)
    store.run()
    last = store.batch_ids("sessions")[-1]
    assert store.compact(min_batches=last + 2) == {}
    assert store.compact(min_batches=1) == dict.fromkeys(ALL_BUILDERS, last)
    assert store.compact(min_batches=1) == {}
    assert_equals_batch(store, first)
    # Later versions of the same dates land on top of the snapshot.
    changed = events.where(F.col("event_timestamp") % 2 == 0)
    landing.land_changes(changed)
    store.run()
    assert_equals_batch(store, changed)
    assert set(store.compact(min_batches=1)) == set(ALL_BUILDERS)
    assert_equals_batch(store, changed)


def test_unfinished_snapshot_is_ignored(spark, events, landing, tmp_path):
    landing.land_changes(events)
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, incremental.FACT_BUILDERS)
    store.run()
    # An interrupted compaction leaves a snapshot folder without its commit marker.
    os.makedirs(store.snapshot_path("sessions", 0))
    assert store.snapshot_id("sessions") is None
    assert_equals_batch(store, events)
    assert store.compact(min_batches=1)["sessions"] == store.snapshot_id("sessions")
    assert_equals_batch(store, events)


def test_late_events_extend_and_join_visits(spark, events, landing, tmp_path):
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, incremental.VISIT_BUILDERS)
    one = events.where("user_pseudo_id is not null and event_timestamp is not null").limit(1)
    minutes = [0, 50, 100, 25, 75]  # the last two close the gaps between the first three
    for n in (3, 4, 5):
        at = F.explode(F.array(*[F.lit(m * 60_000_000) for m in minutes[:n]]))
        landing.land_changes(one.withColumn("later", at).withColumn("event_timestamp", F.col("event_timestamp") + F.col("later")).drop("later"))
        store.run()
        found = incremental.current_visits(store).collect()
        assert sorted(r.events for r in found) == {3: [1, 1, 1], 4: [1, 3], 5: [5]}[n]


def test_events_are_counted_before_they_are_joined_to_visits(events):
    raw = events.withColumns({"landed_day": F.col("event_date"), "landed_version": F.lit(1)})
    plan = incremental.visit_partials(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2 and "Sort" not in plan


def test_a_first_landing_reads_events_once(spark, events, landing):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert landing.land_changes(events.mapInArrow(count, events.schema))
    assert read.value == events.count()
    assert not landing.land_changes(events)


def test_amounts_that_are_none_show_as_in_the_batch_tables(spark, events, landing, tmp_path):
    item = lambda i: i.withField("price", F.lit(float("inf")))
    broken = events.withColumn("items", F.when(F.col("event_name") == "purchase", F.transform("items", item)).otherwise(F.col("items")))
    landing.land_changes(broken)
    store = incremental.IncrementalStore(spark, str(tmp_path / "state"), landing, ALL_BUILDERS)
    store.run()
    assert_equals_batch(store, broken)
    assert any(r.total_revenue == float("inf") for r in incremental.current_customer_totals(store).collect())


def test_a_value_that_moves_inside_a_struct_is_landed(spark, events, landing):
    device = lambda a, b: events.withColumn("device", F.struct(F.lit(a).cast("string").alias("category"), F.lit(b).cast("string").alias("operating_system")))
    assert landing.land_changes(device("web", None))
    assert landing.land_changes(device(None, "web"))
    assert not landing.land_changes(device(None, "web"))


def test_many_versions_are_read_in_one_scan(spark, landing):
    for version in (1, 2, 3):
        record = spark.sql(f"select '20260301' as event_date, {version}L as rows, cast({version} as decimal(38,0)) as digest")
        record.write.parquet(f"{landing.record_path}/version={version}")
    os.makedirs(f"{landing.record_path}/version=4")  # left unfinished
    newest = landing.newest()
    assert [tuple(r)[:3] for r in newest.collect()] == [("20260301", 3, 3)]
    assert newest._jdf.queryExecution().analyzed().toString().count("Relation") == 1
