"""Folding the streaming (intraday) export into the daily export.

The daily export is final: once a date's daily text exists, the intraday rows
of that date are ignored. Merged rows are stored partitioned by the parsed
export day (``export_day``); the original ``event_date`` text is kept as a
data column, so empty or dashed text survives the round trip unchanged.
Only days whose events changed are written, as whole partitions, so rerunning a merge,
or rerunning after a stop, converges to the merge computed from scratch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.params import export_date
from marketlens.session import is_written, path_exists
from marketlens.sources.fact_store import blank_partitions, changed_days, daily_digests, date_is_in
from marketlens.sources.schemas import RAW_EVENT_COLUMNS, RAW_EVENT_SCHEMA

PARTITION = "export_day"


def merged_events(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Every daily row plus intraday rows whose date text never occurs in the daily export.

    Adds ``origin`` ('daily' or 'intraday'). Repeats are kept as sent. The
    daily date set is small (one row per export day), so it is sent to the intraday
    rows and they stay where they are.
    """
    daily_days = F.broadcast(daily.select("event_date").distinct())
    late = intraday.join(daily_days, "event_date", "left_anti")
    return daily.select(*RAW_EVENT_COLUMNS, F.lit("daily").alias("origin")).unionByName(
        late.select(*RAW_EVENT_COLUMNS, F.lit("intraday").alias("origin"))
    )


def write_merged(daily: DataFrame, intraday: DataFrame, target: str) -> list[dt.date | None]:
    """Bring the merge at ``target`` up to date; returns the export days that were rewritten.

    A record of each day's row count and digest lies beside the table. Only days that differ from it are
    written, as whole partitions, and days that vanished are emptied. While that happens the
    record says that they are unsettled, so a rerun after a stop writes them again.
    """
    spark, record = daily.sparkSession, f"{target}_days"
    merged = merged_events(daily, intraday).withColumn(PARTITION, export_date("event_date"))
    now = daily_digests(merged, PARTITION).checkpoint()
    before = spark.read.parquet(record) if is_written(spark, record) else now.limit(0)
    changes = changed_days(before, now, PARTITION).select(PARTITION, "rows").checkpoint()
    found = {row[0]: row[1] for row in changes.collect()}  # one row per export day
    if not found and path_exists(spark, target):
        return []
    unsettled = changes.withColumn("digest", F.lit(None).cast("decimal(38,0)"))
    settled = before.where(~date_is_in(PARTITION, found))
    settled.unionByName(unsettled).checkpoint().coalesce(1).write.mode("overwrite").parquet(record)
    (
        merged.where(date_is_in(PARTITION, found))
        .hint("rebalance", PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(target)
    )
    blank_partitions(merged, target, PARTITION, [day for day, rows in found.items() if rows == 0])
    now.coalesce(1).write.mode("overwrite").parquet(record)
    return list(found)


def read_merged(spark: SparkSession, target: str, with_origin: bool = False) -> DataFrame:
    """The merged events as raw rows (optionally with ``origin``)."""
    schema = T.StructType(
        [*RAW_EVENT_SCHEMA.fields, T.StructField("origin", T.StringType()), T.StructField(PARTITION, T.DateType())]
    )
    df = spark.read.schema(schema).parquet(target)
    return df.select(*RAW_EVENT_COLUMNS, *(["origin"] if with_origin else []))


def merge_summary(merged: DataFrame) -> DataFrame:
    """Rows per event_date text and origin."""
    return merged.groupBy("event_date", "origin").agg(F.count(F.lit(1)).alias("rows"))


def export_difference(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Events of the dates in both exports that one holds more often than the other.

    Events are the same if all their columns are, nested ones included. Both exports
    are counted in one aggregation, so no join has to match them.
    """
    shared = daily.select("event_date").distinct().join(intraday.select("event_date").distinct(), "event_date")
    shared = F.broadcast(shared)  # one row per export date
    sides = [
        events.select(*RAW_EVENT_COLUMNS, F.lit(n).alias("daily"), F.lit(1 - n).alias("intraday")).join(shared, "event_date", "left_semi")
        for events, n in ((daily, 1), (intraday, 0))
    ]
    copies = sides[0].unionByName(sides[1]).groupBy(*RAW_EVENT_COLUMNS)
    return copies.agg(F.sum("daily").alias("daily_rows"), F.sum("intraday").alias("intraday_rows")).where("daily_rows <> intraday_rows")
