"""Scans of the raw event exports and the launch calendar."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.params import export_date
from marketlens.sources.schemas import LAUNCH_CALENDAR_SCHEMA, RAW_EVENT_SCHEMA


def _paths(path: str | Iterable[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def read_events(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Read every event shard under ``path`` (a folder, file or glob) as one table.

    The nested schema is declared, never inferred: fields the exports add later
    are ignored, and column pruning reaches the Parquet reader.
    """
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(*_paths(path))


def read_launch_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The planned launches to evaluate, one row per launch."""
    raw = spark.read.parquet(path)
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LAUNCH_CALENDAR_SCHEMA.fields]
    )


def validation_status(raw: DataFrame) -> DataFrame:
    """Adds ``status``: 'bad_date' for export-date text that is not yyyyMMdd,
    else 'no_user' for a NULL client id (consent denied), else 'ok'."""
    return raw.withColumn(
        "status",
        F.when(export_date("event_date").isNull(), F.lit("bad_date"))
        .when(F.col("user_pseudo_id").isNull(), F.lit("no_user"))
        .otherwise(F.lit("ok")),
    )


def ingest_events(
    spark: SparkSession,
    path: str | Iterable[str],
    quarantine_path: str,
    view_name: str = "raw_events",
) -> DataFrame:
    """Read and validate raw events; returns ``(status, rows)`` per outcome.

    Rows with an unusable export date are written to ``quarantine_path`` (one
    overwrite, so reruns do not pile up copies) and all rows stay available in
    the ``view_name`` view for the staging models.
    """
    raw = read_events(spark, path)
    raw.createOrReplaceTempView(view_name)
    checked = validation_status(raw)
    (
        checked.where(F.col("status") == "bad_date")
        .drop("status")
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    return checked.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
