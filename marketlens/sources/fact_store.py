"""Writing and reading the date-partitioned campaign fact table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import is_written, path_exists
from marketlens.sources.schemas import FACT_COLUMNS, FACT_SCHEMA, GRAIN


def _clustered(fact: DataFrame) -> DataFrame:
    # REBALANCE lets adaptive execution split a heavy date across several
    # tasks and merge light ones, instead of one task per date.
    return fact.hint("rebalance", "event_date").sortWithinPartitions(*GRAIN)


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the whole table: one folder per export date, rows sorted by labels."""
    (
        _clustered(fact)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("event_date")
        .parquet(path)
    )


def replace_fact_dates(fact: DataFrame, path: str, dates: Iterable[dt.date | None]) -> None:
    """Replace the partitions of ``dates`` with the rows of ``fact``; other dates stay.

    Dynamic partition overwrite stages new files and swaps whole partitions at
    commit, so a stopped run leaves the old partitions and a rerun converges
    to the same table. Dates without rows any more are replaced by empty partitions.
    """
    fact = fact.where(date_is_in("event_date", dates)).checkpoint()
    (
        _clustered(fact)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    filled = {row[0] for row in fact.select("event_date").distinct().collect()}
    blank_partitions(fact, path, "event_date", set(dates) - filled)


def blank_partitions(table: DataFrame, path: str, column: str, days: Iterable[dt.date | None]) -> None:
    """Replace the existing partitions of ``days`` at ``path`` by ones without rows."""
    for day in days:
        folder = f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        if path_exists(table.sparkSession, folder):
            table.limit(0).drop(column).write.mode("overwrite").parquet(folder)


def date_is_in(column: str, dates: Iterable[dt.date | None]) -> F.Column:
    """Whether a date column holds one of ``dates``; None stands for NULL."""
    dates = list(dates)
    known = F.col(column).isin([F.lit(d) for d in dates if d is not None])
    return F.when(F.col(column).isNull(), F.lit(None in dates)).otherwise(known)


def with_digests(rows: DataFrame) -> DataFrame:
    """Adds ``digest``, a hash of the whole row.

    Rows are hashed in their JSON form: a plain hash skips NULLs, so it would miss a
    value that moves from one field of a struct to another.
    """
    return rows.withColumn("digest", F.xxhash64(F.to_json(F.struct(*rows.columns))))


def sum_digests(rows: DataFrame, day: str) -> DataFrame:
    """Row count and summed ``digest`` per value of ``day``."""
    return rows.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("digest").cast("decimal(38,0)")).alias("digest"))


def daily_digests(rows: DataFrame, day: str) -> DataFrame:
    """Row count and content digest per value of ``day``; the order of rows does not matter."""
    return sum_digests(with_digests(rows), day)


def changed_days(before: DataFrame, now: DataFrame, day: str) -> DataFrame:
    """Rows of ``now`` (see ``daily_digests``) that differ from ``before``; vanished days have 0 rows."""
    old = before.select(F.col(day).alias("old_day"), F.col("rows").alias("old_rows"), F.col("digest").alias("old_digest"))
    both = now.join(old, F.col(day).eqNullSafe(F.col("old_day")), "full")
    same = F.col("rows").eqNullSafe(F.col("old_rows")) & F.col("digest").eqNullSafe(F.col("old_digest"))
    gone = F.col("rows").isNull() & (F.col("old_rows") == 0)
    return both.where(~same & ~gone).select(
        F.when(F.col("rows").isNull(), F.col("old_day")).otherwise(F.col(day)).alias(day), F.coalesce("rows", F.lit(0)).alias("rows"), "digest"
    )


def refresh_changed_dates(fact: DataFrame, path: str) -> None:
    """Bring the table at ``path`` in line with ``fact``, rewriting only dates whose rows differ."""
    spark = fact.sparkSession
    if not is_written(spark, path):
        return write_fact(fact, path)
    fact = fact.select(*FACT_COLUMNS).checkpoint()
    changes = changed_days(daily_digests(load_fact(spark, path), "event_date"), daily_digests(fact, "event_date"), "event_date")
    days = [row[0] for row in changes.select("event_date").collect()]
    if days:
        replace_fact_dates(fact, path, days)


def load_fact(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """The sixteen fact columns, optionally for an inclusive date window.

    The window filter is on the partition column, so only the window's date
    folders are listed and read.
    """
    fact = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
    if start is not None:
        fact = fact.where(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        fact = fact.where(F.col("event_date") <= F.lit(end).cast("date"))
    return fact


def fact_for_dates(fact: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Rows of ``fact`` whose export date is one of ``dates``."""
    wanted = sorted(set(dates))
    return fact.where(F.col("event_date").isin([F.lit(d) for d in wanted]))
