"""Jobs that write reports: the returned rows, and the files as a reader sees them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import attribution, campaigns, lift, segments
from marketlens.plans import analysis, jobs, runs
from marketlens.plans.models import ExportModels, Launch
from marketlens.sources.reports import export_csv, read_report_text
from tests.helpers import same_rows
from tests.plain_models import AS_OF


@pytest.fixture(scope="module")
def models(spark, sf_small):
    return ExportModels(spark, sf_small, as_of=AS_OF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def assert_written(models, name, expected):
    """The report has the header and rows of ``expected``; numbers are read back from text."""
    found = read_report_text(models.spark, models.path("reports", name))
    assert found.columns == expected.columns
    same_rows(rows(found.select([F.col(f"`{c}`").cast(t).alias(c) for c, t in expected.dtypes])), rows(expected))


def test_ingest_counts_and_quarantine(spark, sf_small, models):
    found = {r.status: r.rows for r in jobs.raw_event_ingest(spark, sf_small).collect()}
    bad = models.raw.where("not coalesce(event_date, '') rlike '^[0-9]{8}$'")
    assert found["bad_date"] == bad.count() > 0
    assert found["no_user"] == models.raw.where("user_pseudo_id is null").join(bad.select("event_date").distinct(), "event_date", "left_anti").count()
    assert sum(found.values()) == models.raw.count()
    assert spark.read.parquet(models.path("quarantine", "bad_date")).count() == found["bad_date"]


@pytest.mark.parametrize("level", ["channel", "campaign"])
def test_leaderboards(spark, sf_small, models, level):
    expected = getattr(campaigns, f"{level}_baseline")(models.clean)
    found = getattr(jobs, f"{level}_leaderboard_report")(spark, sf_small)
    same_rows(rows(found), rows(expected))
    revenue = [r.revenue for r in found.collect()]
    assert revenue == sorted(revenue, reverse=True)
    assert_written(models, f"by_{level}_baseline", expected)


def test_lift_report_for_a_given_launch(spark, sf_small, models):
    day = models.clean.select(F.percentile_approx(F.unix_date("event_date"), 0.5).alias("d")).select(F.date_from_unix_date("d")).first()[0]
    channel = campaigns.channel_baseline(models.clean).orderBy(F.desc("conversions"), "channel").first().channel
    launch = Launch(0, "channel", channel, day, "revenue", "week")
    panel = lift.did_panel(models.clean, "channel", channel, day, "revenue", "week")
    expected = lift.did_regression(panel, "revenue").select("variable", "coef", "p_value")
    same_rows(rows(analysis.did_lift_report(spark, sf_small, launch=launch)), rows(expected), rel=1e-6)
    assert_written(models, "did_daily_conversions", panel)
    assert read_report_text(spark, models.path("reports", "did_results")).count() == expected.count()


def test_attribution_report(spark, sf_small, models):
    expected = attribution.regression_attribution(models.clean)
    found = analysis.attribution_report(spark, sf_small)
    same_rows(rows(found), rows(expected))
    assert abs(sum(r.attribution_share for r in found.collect()) - 1) < 1e-9
    assert_written(models, "regression_attribution_channels", expected)


def test_segment_reports(spark, sf_small, models):
    found = analysis.rfm_segmentation_report(spark, sf_small, as_of=AS_OF)
    users = {r.user_id: r for r in found.collect()}
    assert len(users) == models.customer_load().count() > 0
    assert {r.segment_label for r in users.values()} <= {r.segment_label for r in analysis.segment_summary(spark, sf_small, as_of=AS_OF).collect()}
    assert_written(models, "rfm_assignments", found)
    enriched = analysis.rfm_enriched(spark, sf_small, as_of=AS_OF)
    assert enriched.count() == len(users)
    attributes = {r.user_pseudo_id: r for r in models.customers().collect()}
    for r in enriched.limit(50).collect():
        assert r.segment_label == users[r.user_id].segment_label
        assert r.country == attributes[r.user_id].country
    assert set(segments.RFM) <= set(enriched.columns)


def test_analysis_run_counts_every_report(spark, sf_small, models):
    found = {r.report: r.rows for r in runs.marketing_analysis_run(spark, sf_small, as_of=AS_OF).collect()}
    assert len(found) == 9
    for name, count in found.items():
        assert read_report_text(spark, models.path("reports", name)).count() == count


def test_rows_are_counted_not_lines(spark, tmp_path):
    df = spark.createDataFrame([("a\nb",), ('q"x',)], "label string")
    assert export_csv(df, os.path.join(str(tmp_path), "r"), single_file=True) == 2
