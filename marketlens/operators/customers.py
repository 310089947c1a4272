"""The customer dimension: one row per user with at least one session.

Four user-level rollups are built and left-joined on the user id. Each rollup
is aggregated first, so the joins see one row per user on every side and the
crawler that owns a tenth of all events is only a hot key during the
(partially aggregated) rollups, never in a join.
"""

from __future__ import annotations

from collections.abc import Mapping

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import latest_non_null, money_sum, safe_ratio
from marketlens.sources.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA

USER = "user_pseudo_id"


def user_activity(sessions: DataFrame) -> DataFrame:
    """First session start date, last session end date and session count per user."""
    return sessions.groupBy(USER).agg(
        F.min(F.to_date("session_start_ts")).alias("first_seen_date"),
        F.max(F.to_date("session_end_ts")).alias("last_seen_date"),
        F.count(F.lit(1)).alias("sessions_count"),
    )


def user_event_totals(events: DataFrame) -> DataFrame:
    """All events per user, with or without a session."""
    return events.groupBy(USER).agg(F.count(F.lit(1)).alias("total_events"))


def user_purchases(lines: DataFrame) -> DataFrame:
    """Distinct transactions and total line revenue per purchasing user."""
    return lines.groupBy(USER).agg(
        F.count_distinct("transaction_id").alias("purchases_count"),
        F.coalesce(money_sum("line_revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def user_attributes(events: DataFrame) -> DataFrame:
    """Latest non-NULL device category, country and platform per user."""
    return events.groupBy(USER).agg(
        latest_non_null("device_category", "event_ts").alias("device_category"),
        latest_non_null("country", "event_ts").alias("country"),
        latest_non_null("platform", "event_ts").alias("platform"),
    )


def user_event_profile(events: DataFrame) -> DataFrame:
    """Event totals and representative attributes in one pass over the events."""
    return events.groupBy(USER).agg(
        F.count(F.lit(1)).alias("total_events"),
        latest_non_null("device_category", "event_ts").alias("device_category"),
        latest_non_null("country", "event_ts").alias("country"),
        latest_non_null("platform", "event_ts").alias("platform"),
    )


def dim_customers(
    events: DataFrame,
    sessions: DataFrame,
    lines: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """One row per user with a session, with activity, recency, totals and attributes.

    ``as_of`` defaults to today; pin it for reproducible recency. Ratios use
    the unfilled purchase values, so a user who never bought has a NULL
    average order value and purchase rate.
    """
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    activity = user_activity(sessions)
    profile = user_event_profile(events)
    purchases = user_purchases(lines)
    joined = activity.join(profile, USER, "left").join(purchases, USER, "left")
    return joined.select(
        USER,
        "device_category",
        "country",
        "platform",
        "first_seen_date",
        "last_seen_date",
        F.datediff(as_of_col, F.col("last_seen_date")).cast("bigint").alias("recency_days"),
        "sessions_count",
        "total_events",
        F.coalesce("purchases_count", F.lit(0)).alias("purchases_count"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        safe_ratio("total_revenue", F.nullif("purchases_count", F.lit(0))).alias(
            "avg_order_value"
        ),
        safe_ratio("purchases_count", F.nullif("sessions_count", F.lit(0))).alias(
            "purchase_per_session"
        ),
    )


def customer_history(
    events: DataFrame, lines: DataFrame, as_of: dt.date | str | None = None, weeks: int = 12
) -> DataFrame:
    """The dimension's dates, counts and revenue as known on ``as_of`` and each of the weeks before.

    ``events`` are those of ``staging.session_events`` and ``lines`` the purchase
    lines. All snapshots come from one pass: each event belongs to the oldest
    snapshot that knows it, users are summed per such snapshot, and only these few
    rows per user are repeated for the later ones. Sessions and transactions count from
    the snapshot that knows their first event on.
    """
    end = F.current_date() if as_of is None else F.lit(as_of).cast("date")

    def known(rows: DataFrame, ts: str) -> DataFrame:
        age = F.datediff(end, F.to_date(ts))
        return rows.where(age > 0).withColumn("back", F.least(F.lit(weeks - 1), F.floor((age - 1) / 7)).cast("int"))

    def first_known(*key: str):
        """1 on the row of the oldest snapshot; a key has at most one row per snapshot."""
        oldest = F.max("back").over(Window.partitionBy(*key)) == F.col("back")
        return F.when(F.col(key[-1]).isNotNull() & oldest, 1).otherwise(0)

    in_session = F.col("ga_session_id").isNotNull()
    day = F.when(in_session, F.to_date("event_ts"))
    activity = (
        known(events, "event_ts").groupBy(USER, "ga_session_id", "back")
        .agg(F.count(F.lit(1)).alias("events"), F.min(day).alias("first_seen"), F.max(day).alias("last_seen"))
        .withColumn("sessions", first_known(USER, "ga_session_id"))
        .groupBy(USER, "back")
        .agg(*[F.sum(c).alias(c) for c in ("events", "sessions")], F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    )
    bought = (
        known(lines.where(F.col(USER).isNotNull()), "purchase_ts").groupBy(USER, "transaction_id", "back")
        .agg(money_sum("line_revenue").alias("revenue"))
        .withColumn("purchases", first_known(USER, "transaction_id"))
        .groupBy(USER, "back").agg(F.sum("purchases").alias("purchases"), money_sum("revenue").alias("revenue"))
    )
    weekly = activity.unionByName(bought, allowMissingColumns=True)
    snapshots = weekly.withColumn("back", F.explode(F.sequence(F.lit(0), "back"))).groupBy(USER, "back").agg(
        F.min("first_seen").alias("first_seen_date"), F.max("last_seen").alias("last_seen_date"),
        F.sum("sessions").alias("sessions_count"), F.sum("events").alias("total_events"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases_count"), F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("total_revenue"),
    )
    date = F.date_sub(end, F.col("back") * 7)
    return snapshots.where("sessions_count > 0").select(
        date.alias("as_of"), USER, "first_seen_date", "last_seen_date", F.datediff(date, "last_seen_date").cast("bigint").alias("recency_days"),
        "sessions_count", F.when(F.col(USER).isNotNull(), F.col("total_events")).alias("total_events"), "purchases_count", "total_revenue",
    )


def build_customers(models: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """The dimension from the staging models."""
    return dim_customers(
        models["stg_events"], models["stg_sessions"], models["stg_purchases"], as_of
    )


def coerce_columns(df: DataFrame, schema) -> DataFrame:
    """Cast each column of ``schema`` from ``df``; values that do not convert become NULL.

    Dates are read as ``yyyy-MM-dd`` text, numbers through ``try_cast``.
    """
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "date":
            out.append(
                F.coalesce(
                    F.try_to_date(c.cast("string"), "yyyy-MM-dd"),
                ).alias(field.name)
            )
        elif field.dataType.simpleString() == "string":
            out.append(c.cast("string").alias(field.name))
        elif field.dataType.simpleString() == "bigint":
            # Integral text such as "3.0" or "1e3" still converts.
            out.append(
                F.coalesce(
                    c.try_cast("bigint"),
                    F.when(
                        F.floor(c.try_cast("double")) == c.try_cast("double"),
                        c.try_cast("double").try_cast("bigint"),
                    ),
                ).alias(field.name)
            )
        else:
            out.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def customer_load(customers: DataFrame) -> DataFrame:
    """The dimension's thirteen columns, ``user_pseudo_id`` renamed ``user_id``, types coerced."""
    typed = coerce_columns(customers.select(*CUSTOMER_COLUMNS), CUSTOMER_SCHEMA)
    return typed.withColumnRenamed(USER, "user_id")
