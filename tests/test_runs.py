"""Whole jobs: refreshes equal a build from scratch, merges match SQL, suites add up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from marketlens.plans import jobs, runs
from marketlens.plans.models import ExportModels
from marketlens.session import workspace_dir
from marketlens.sources import fact_store, intraday
from tests.helpers import assert_matches_sql, duck_rows, same_rows
from tests.plain_models import AS_OF


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_intraday_merge(spark, sf_medium):
    assert_matches_sql(runs.intraday_merge(spark, sf_medium), sf_medium, "intraday_merge")


def test_nightly_refresh_over_several_nights(spark, sf_small, tmp_path):
    """New, replaced and withdrawn days change the fact as a build from scratch would."""
    source = str(tmp_path / "exports")
    daily = spark.read.parquet(os.path.join(sf_small, "web_events.parquet"))
    streamed = spark.read.parquet(os.path.join(sf_small, "intraday_events.parquet"))
    streamed.write.parquet(f"{source}/intraday_events.parquet")
    nights = [daily.where("event_date < '20260422'"), daily.where("event_date < '20260424'"), daily, daily.where("event_date <> '20260310'"), daily]
    for exported in nights:
        exported.write.mode("overwrite").parquet(f"{source}/web_events.parquet")
        merged = runs.merged_models(ExportModels(spark, source, as_of=AS_OF))
        same_rows(rows(runs.nightly_refresh(spark, source, as_of=AS_OF)), rows(merged.fact()))


def test_merge_empties_days_that_vanished(spark, sf_small, tmp_path):
    source = str(tmp_path / "exports")
    daily = spark.read.parquet(os.path.join(sf_small, "web_events.parquet"))
    spark.read.parquet(os.path.join(sf_small, "intraday_events.parquet")).limit(0).write.parquet(f"{source}/intraday_events.parquet")
    for exported in (daily, daily.where("event_date <> '20260310'")):
        exported.write.mode("overwrite").parquet(f"{source}/web_events.parquet")
        found = runs.intraday_merge(spark, source)
        same_rows(rows(found.select("event_date", "rows")), rows(exported.groupBy("event_date").count()))


def test_merge_writes_changed_days_only(spark, sf_small, tmp_path):
    daily, late = ExportModels(spark, sf_small).raw, ExportModels(spark, sf_small).intraday_raw
    target = str(tmp_path / "merged")
    assert len(intraday.write_merged(daily, late, target)) > 50
    assert intraday.write_merged(daily, late, target) == []
    corrected = daily.withColumn("platform", F.when(F.col("event_date") == "20260310", "ANDROID").otherwise(F.col("platform")))
    assert intraday.write_merged(corrected, late, target) == [dt.date(2026, 3, 10)]
    expected = intraday.merged_events(corrected, late).groupBy("event_date", "platform").count()
    same_rows(rows(intraday.read_merged(spark, target).groupBy("event_date", "platform").count()), rows(expected))
    # A run that stopped while writing leaves its days unsettled in the record.
    record = spark.read.parquet(f"{target}_days").checkpoint()
    unsettled = F.when(F.col("export_day") != "2026-03-10", F.col("digest"))
    record.withColumn("digest", unsettled).write.mode("overwrite").parquet(f"{target}_days")
    assert dt.date(2026, 3, 10) in intraday.write_merged(corrected, late, target)


def test_window_load_builds_the_fact_once(spark, sf_small, tmp_path):
    source = str(tmp_path / "exports")
    spark.read.parquet(os.path.join(sf_small, "web_events.parquet")).write.parquet(f"{source}/web_events.parquet")
    first = rows(jobs.fact_window_load(spark, source))
    path = ExportModels(spark, source).path("fact_campaign_performance").removeprefix("file:")
    written = os.stat(f"{path}/_SUCCESS").st_mtime_ns
    assert rows(jobs.fact_window_load(spark, source)) == first and os.stat(f"{path}/_SUCCESS").st_mtime_ns == written


def test_refresh_after_a_stopped_first_write(spark, sf_small, tmp_path):
    source = str(tmp_path / "exports")
    spark.read.parquet(os.path.join(sf_small, "web_events.parquet")).write.parquet(f"{source}/web_events.parquet")
    p = ExportModels(spark, source, as_of=AS_OF)
    path = p.path("fact_campaign_performance")
    fact_store.write_fact(p.fact().where("event_date > '2026-04-20'"), path)
    os.remove(os.path.join(path.removeprefix("file:"), "_SUCCESS"))  # as a stopped write leaves it
    same_rows(rows(jobs.fact_partition_refresh(spark, source)), rows(p.fact()))


def test_refresh_empties_dates_without_rows(spark, sf_small, tmp_path):
    fact, path = ExportModels(spark, sf_small, as_of=AS_OF).fact(), str(tmp_path / "fact")
    fact_store.write_fact(fact, path)
    day = dt.date(2026, 3, 10)
    others = fact.where("event_date is null or event_date <> '2026-03-10'")
    fact_store.replace_fact_dates(others, path, [day, None])
    same_rows(rows(fact_store.load_fact(spark, path)), rows(others))


def test_last_export_dates_skips_missing_days(spark):
    days = [dt.date(2026, 4, d) for d in (1, 3, 3, 9)]
    events = spark.createDataFrame([(d,) for d in [*days, None]], "event_date date")
    assert jobs.last_export_dates({"stg_events": events}, 3) == [days[3], days[1], days[0]]


def test_workspace_does_not_depend_on_the_working_folder(spark, sf_small, monkeypatch, tmp_path):
    folder = workspace_dir(spark, sf_small)
    monkeypatch.chdir(tmp_path)
    assert workspace_dir(spark, f"file://{sf_small}/") == folder


def test_window_load_prunes_partitions(spark, sf_medium):
    plan = jobs.fact_window_load(spark, sf_medium)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_check_suite_counts_match_checks(spark, sf_medium):
    suite = {(r.check, r.metric): r.value for r in runs.sanity_check_suite(spark, sf_medium, as_of=AS_OF).collect()}
    for name in runs.ROW_CHECKS:
        assert suite[(name, "rows")] == getattr(jobs, name)(spark, sf_medium, as_of=AS_OF).count()
    labels = jobs.check_channel_labels(spark, sf_medium, as_of=AS_OF).first().asDict()
    for k, v in labels.items():
        assert suite[("check_channel_labels", k)] == v
    assert len(suite) == 6 + 4 + 4 + 3 + 2


def test_approx_reach_within_bounds(spark, sf_medium):
    cols, rows = duck_rows(sf_medium, "approx_exact_reach")
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.event_date, r.channel): r.users_est for r in runs.approx_channel_reach(spark, sf_medium).collect()}
    assert set(got) == set(exact)
    within = [abs(got[k] - v) <= 0.05 * v for k, v in exact.items()]
    assert np.mean(within) >= 0.95
    assert all(abs(got[k] - v) <= 1 for k, v in exact.items() if v < 100)


def test_approx_session_quantiles_rank_error(spark, sf_medium):
    sessions = jobs.sessions_build(spark, sf_medium).toPandas()
    sessions["channel"] = sessions.session_source.fillna("(none)") + " / " + sessions.session_medium.fillna("(none)")
    got = {r.channel: r for r in runs.approx_session_duration_quantiles(spark, sf_medium).collect()}
    for ch, grp in sessions.groupby("channel"):
        d = np.sort(grp.session_duration_sec.to_numpy())
        n = len(d)
        assert got[ch].sessions == n
        for q, v in ((0.5, got[ch].p50), (0.9, got[ch].p90), (0.99, got[ch].p99)):
            lo, hi = np.searchsorted(d, v, "left"), np.searchsorted(d, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (ch, q)
