"""Jobs on visits: landing pages and labels, totals at every level, active people and busy moments.

Each takes ``(spark, source_dir)`` and options like the jobs in ``marketlens.plans.jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import traffic
from marketlens.plans.models import ExportModels
from marketlens.session import is_written
from marketlens.sources import intraday
from marketlens.sources.reports import export_csv


def landing_label_repair(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Sessions whose missing labels are filled from the tags in their page addresses."""
    return traffic.repair_labels(ExportModels(spark, source_dir, **options).raw)


def landing_page_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Which pages sessions start on, and how often they end there or lead to an order."""
    p = ExportModels(spark, source_dir, **options)
    pages = traffic.landing_pages(p.raw).checkpoint()
    export_csv(pages, p.path("reports", "landing_pages"))
    return pages


def traffic_cube(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Visits, users, pageviews and purchases by date, device, country and channel at every level."""
    return traffic.traffic_cube(ExportModels(spark, source_dir, **options).models["stg_sessions"])


def rolling_active_users(spark: SparkSession, source_dir: str, since: dt.date | None = None, **options) -> DataFrame:
    """People active on each day and in the 7 and 28 days up to it.

    Writes one sketch of users per day and counts from those. With ``since``, only days
    from then on are summarised again; the others stay as stored.
    """
    p = ExportModels(spark, source_dir, **options)
    path = p.path("daily_users")
    mode = "dynamic" if since is not None and is_written(spark, path) else "static"
    found = traffic.daily_users(p.raw, since if mode == "dynamic" else None)
    found.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("activity_date").parquet(path)
    stored = spark.read.schema("users binary, activity_date date").parquet(path)
    return traffic.rolling_users(stored)


def peak_concurrent_sessions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The most visits open at the same moment of each day."""
    return traffic.peak_sessions(ExportModels(spark, source_dir, **options).models["stg_sessions"])


def export_difference(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Events on which the daily and the streaming export disagree; written with all their columns."""
    p = ExportModels(spark, source_dir, **options)
    path = p.path("export_difference")
    intraday.export_difference(p.raw, p.intraday_raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("event_date", "event_timestamp", "event_name", "user_pseudo_id", "daily_rows", "intraday_rows")
