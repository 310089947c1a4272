"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

Further keyword arguments are the options of ``ExportModels``: the run date
``as_of`` and the ``launch`` to evaluate.

``source_dir`` holds the exports (``web_events.parquet``,
``intraday_events.parquet``, ``launch_calendar.parquet``). Tables, reports and
streaming progress go to a stable folder under ``spark.checkpoint.dir``
derived from ``source_dir``, so reruns replace earlier outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import campaigns, customers, quality, staging
from marketlens.plans.models import ExportModels
from marketlens.session import is_written
from marketlens.sources import fact_store
from marketlens.sources.events import ingest_events
from marketlens.sources.reports import export_csv, read_report_text
from marketlens.sources.schemas import FACT_SCHEMA

# --- ingest and staging ---------------------------------------------------------


def raw_event_ingest(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Validate every raw event and count rows per outcome; quarantine bad dates."""
    p = ExportModels(spark, source_dir, **options)
    return ingest_events(spark, p.events_path, p.path("quarantine", "bad_date"))


def stg_events_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    return staging.register_staging_views(p.raw)["stg_events"]


def sessions_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    return staging.register_staging_views(p.raw)["stg_sessions"]


def purchase_lines_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    return staging.register_staging_views(p.raw)["stg_purchases"]


def traffic_touches_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    return staging.register_staging_views(p.raw)["stg_traffic_touches"]


def param_catalog(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return staging.param_catalog(ExportModels(spark, source_dir, **options).raw)


def unnest_params(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return staging.unnest_params(ExportModels(spark, source_dir, **options).raw)


def unnest_items(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return staging.unnest_items(ExportModels(spark, source_dir, **options).raw)


# --- fact ------------------------------------------------------------------------


def daily_event_metrics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return campaigns.daily_event_metrics(ExportModels(spark, source_dir, **options).models["stg_events"])


def daily_session_metrics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return campaigns.daily_session_metrics(ExportModels(spark, source_dir, **options).models["stg_sessions"])


def daily_transaction_metrics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return campaigns.daily_transaction_metrics(
        ExportModels(spark, source_dir, **options).models["stg_purchases"]
    )


def write_and_load_fact(p: ExportModels, null_safe: bool = False) -> DataFrame:
    path = p.path("fact_campaign_performance_null_safe" if null_safe else "fact_campaign_performance")
    fact_store.write_fact(p.fact(null_safe=null_safe), path)
    return fact_store.load_fact(p.spark, path)


def campaign_fact_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the fact, replace the date-partitioned table and read it back."""
    return write_and_load_fact(ExportModels(spark, source_dir, **options))


def campaign_fact_null_safe_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return write_and_load_fact(ExportModels(spark, source_dir, **options), null_safe=True)


def last_export_dates(raw_models: dict[str, DataFrame], days: int) -> list[dt.date]:
    """The latest ``days`` different export dates that have events."""
    dates = raw_models["stg_events"].select("event_date").where("event_date is not null").distinct()
    return [row[0] for row in dates.orderBy(F.desc("event_date")).limit(days).collect()]


def refresh_fact(p: ExportModels, path: str, dates: list[dt.date | None]) -> None:
    """Recompute the fact for ``dates`` from all events and replace only those partitions.

    Event and purchase sides are filtered to the dates before aggregating;
    sessions are rolled up from all events, since a session dated by its UTC
    start may hold events exported on other days. ``None`` stands for rows
    whose export-date text does not parse.
    """
    m = p.models
    wanted = fact_store.date_is_in("event_date", dates)
    ev = campaigns.daily_event_metrics(m["stg_events"].where(wanted))
    sess = campaigns.daily_session_metrics(m["stg_sessions"]).where(wanted)
    tx = campaigns.daily_transaction_metrics(m["stg_purchases"].where(wanted))
    fact_store.replace_fact_dates(campaigns.campaign_fact(ev, sess, tx), path, dates)


def fact_partition_refresh(spark: SparkSession, source_dir: str, days: int = 7, **options) -> DataFrame:
    """Refresh the last ``days`` export dates of the fact table; other dates stay as written."""
    p = ExportModels(spark, source_dir, **options)
    path = p.path("fact_campaign_performance")
    if not is_written(spark, path):
        fact_store.write_fact(p.fact(), path)
    refresh_fact(p, path, last_export_dates(p.models, days))
    return fact_store.load_fact(spark, path)


def fact_window_load(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(2026, 3, 1), end: dt.date = dt.date(2026, 3, 31), **options
) -> DataFrame:
    """The written fact from ``start`` to ``end`` (inclusive), read through partition pruning.

    The fact is built only if no finished table exists; the build and refresh jobs keep it current.
    """
    p = ExportModels(spark, source_dir, **options)
    path = p.path("fact_campaign_performance")
    if not is_written(spark, path):
        fact_store.write_fact(p.fact(), path)
    return fact_store.load_fact(spark, path, start, end)


def clean_fact(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return ExportModels(spark, source_dir, **options).clean


def row_kpis(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return campaigns.row_kpis(ExportModels(spark, source_dir, **options).clean)


def fact_daily_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.fact_daily_totals(ExportModels(spark, source_dir, **options).fact())


def staging_daily_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    m = ExportModels(spark, source_dir, **options).models
    return quality.staging_daily_totals(m["stg_events"], m["stg_sessions"], m["stg_purchases"])


def channel_baseline(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return campaigns.channel_baseline(ExportModels(spark, source_dir, **options).clean)


def campaign_baseline(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return campaigns.campaign_baseline(ExportModels(spark, source_dir, **options).clean)


def top_channels(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return campaigns.top_channels(campaigns.channel_baseline(ExportModels(spark, source_dir, **options).clean))


def channel_leaderboard_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Raw events to the written fact to the channel leaderboard CSV."""
    p = ExportModels(spark, source_dir, **options)
    fact = write_and_load_fact(p)
    board = campaigns.channel_baseline(campaigns.clean_fact(fact)).orderBy(
        F.desc_nulls_last("revenue"), F.asc("channel")
    )
    export_csv(board, p.path("reports", "by_channel_baseline"), single_file=True)
    return board


def campaign_leaderboard_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    fact = write_and_load_fact(p)
    board = campaigns.campaign_baseline(campaigns.clean_fact(fact)).orderBy(
        F.desc_nulls_last("revenue"), F.asc("channel"), F.asc("campaign")
    )
    export_csv(board, p.path("reports", "by_campaign_baseline"), single_file=True)
    return board


# --- profiles and checks -----------------------------------------------------------


def profile_columns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Exact profile of the fact; the fact is checkpointed since the profile reads it four times."""
    return quality.profile_columns(ExportModels(spark, source_dir, **options).fact().checkpoint())


def profile_date_range(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.profile_date_range(ExportModels(spark, source_dir, **options).fact())


def profile_nulls(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.profile_nulls(ExportModels(spark, source_dir, **options).fact())


def approx_profile_quartiles(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.approx_profile_quartiles(ExportModels(spark, source_dir, **options).fact())


def check_reconciliation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    m = p.models
    return quality.check_reconciliation(
        quality.fact_daily_totals(p.fact()),
        quality.staging_daily_totals(m["stg_events"], m["stg_sessions"], m["stg_purchases"]),
    )


def check_kpi_bounds(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_kpi_bounds(ExportModels(spark, source_dir, **options).fact())


def check_negative_metrics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_negative_metrics(ExportModels(spark, source_dir, **options).fact())


def check_multiday_transactions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_multiday_transactions(ExportModels(spark, source_dir, **options).models["stg_purchases"])


def check_channel_labels(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_channel_labels(ExportModels(spark, source_dir, **options).fact())


def check_conversions_vs_sessions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_conversions_vs_sessions(ExportModels(spark, source_dir, **options).fact())


def check_fact_completeness(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    return quality.check_fact_completeness(p.models["stg_events"], p.fact())


def check_customer_nulls(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_customer_nulls(ExportModels(spark, source_dir, **options).customers())


def check_rfm_sanity(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_rfm_sanity(ExportModels(spark, source_dir, **options).customers())


def check_touch_readiness(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.check_touch_readiness(ExportModels(spark, source_dir, **options).models["stg_traffic_touches"])


def raw_duplicate_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    p = ExportModels(spark, source_dir, **options)
    return quality.raw_duplicate_audit({"web_events": p.raw, "intraday_events": p.intraday_raw})


def late_event_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return quality.late_event_audit(ExportModels(spark, source_dir, **options).raw)


# --- customers ---------------------------------------------------------------------


def user_activity(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return customers.user_activity(ExportModels(spark, source_dir, **options).models["stg_sessions"])


def user_event_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return customers.user_event_totals(ExportModels(spark, source_dir, **options).models["stg_events"])


def user_purchases(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return customers.user_purchases(ExportModels(spark, source_dir, **options).models["stg_purchases"])


def user_attributes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return customers.user_attributes(ExportModels(spark, source_dir, **options).models["stg_events"])


def customer_dimension_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    dim = ExportModels(spark, source_dir, **options).customers()
    dim.createOrReplaceTempView("dim_customers")
    return dim


def customer_load(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    return ExportModels(spark, source_dir, **options).customer_load()


def coerce_types(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write the fact as text, read it back and convert it to typed columns."""
    p = ExportModels(spark, source_dir, **options)
    path = p.path("reports", "fact_as_text")
    export_csv(p.fact(), path)
    text = read_report_text(spark, path)
    typed = customers.coerce_columns(text, FACT_SCHEMA)
    return typed.select(
        "event_date", "source", "medium", "campaign",
        "impressions", "clicks", "sessions", "conversions", "revenue",
    )


def label_variant_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Label texts that differ only by case, spaces or accents, with rows and users per variant."""
    return quality.label_variant_audit(ExportModels(spark, source_dir, **options).models["stg_events"])


def purchase_currency_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Purchase lines, transactions and revenue per stored currency text."""
    return quality.purchase_currency_audit(ExportModels(spark, source_dir, **options).models["stg_purchases"])
