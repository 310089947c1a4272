"""Staging models: the raw nested events flattened into typed tables.

``stg_events`` is one row per raw event, ``stg_sessions`` one row per user and
session id, ``stg_purchases`` one row per purchased item and
``stg_traffic_touches`` one row per event carrying a traffic label key. All are
lazy DataFrames; parameter lookups are array expressions evaluated in the scan
stage, so nothing here shuffles except the session rollup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import earliest_non_null
from marketlens.functions.params import (
    INT_SLOT,
    STRING_SLOT,
    event_param,
    event_time,
    export_date,
    has_any_param,
)

STG_EVENT_COLUMNS = [
    "event_date",
    "event_ts",
    "event_name",
    "user_pseudo_id",
    "ga_session_id",
    "ga_session_number",
    "page_location",
    "campaign",
    "source",
    "medium",
    "engagement_time_msec",
    "transaction_id",
    "event_value",
    "device_category",
    "operating_system",
    "country",
    "region",
    "city",
    "platform",
]


def stg_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per raw event; no row is dropped or merged. Columns in ``keep`` are passed on."""
    return raw.select(
        export_date("event_date").alias("event_date"),
        event_time("event_timestamp").alias("event_ts"),
        "event_name",
        "user_pseudo_id",
        event_param("ga_session_id", INT_SLOT).alias("ga_session_id"),
        event_param("ga_session_number", INT_SLOT).alias("ga_session_number"),
        event_param("page_location", STRING_SLOT).alias("page_location"),
        event_param("campaign", STRING_SLOT).alias("campaign"),
        event_param("source", STRING_SLOT).alias("source"),
        event_param("medium", STRING_SLOT).alias("medium"),
        event_param("engagement_time_msec", INT_SLOT).alias("engagement_time_msec"),
        event_param("transaction_id", STRING_SLOT).alias("transaction_id"),
        event_param("value", INT_SLOT).alias("event_value"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        "platform",
        *keep,
    )


def session_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The few event columns a session rollup needs, read straight from raw, and those in ``keep``."""
    return raw.select(
        "user_pseudo_id",
        event_param("ga_session_id", INT_SLOT).alias("ga_session_id"),
        event_time("event_timestamp").alias("event_ts"),
        "event_name",
        event_param("source", STRING_SLOT).alias("source"),
        event_param("medium", STRING_SLOT).alias("medium"),
        event_param("campaign", STRING_SLOT).alias("campaign"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        *keep,
    )


SESSION_KEY = ["user_pseudo_id", "ga_session_id"]


def session_rollup(events: DataFrame) -> DataFrame:
    """Aggregate session-shaped events (see ``session_events``) to sessions.

    Events without a session id are dropped before the shuffle. Every
    aggregate is partial-aggregation friendly, so a very long crawler session
    is combined map-side rather than in one task.
    """
    base = (
        events.where(F.col("ga_session_id").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_ts").alias("session_start_ts"),
            F.max("event_ts").alias("session_end_ts"),
            F.count(F.lit(1)).alias("events_in_session"),
            F.count_if(F.col("event_name") == "page_view").alias("pageviews"),
            F.count_if(F.col("event_name") == "purchase").alias("purchases"),
            earliest_non_null("source", "event_ts").alias("session_source"),
            earliest_non_null("medium", "event_ts").alias("session_medium"),
            earliest_non_null("campaign", "event_ts").alias("session_campaign"),
            earliest_non_null("device_category", "event_ts").alias("device_category"),
            earliest_non_null("country", "event_ts").alias("country"),
        )
    )
    return base.withColumn(
        "session_duration_sec",
        F.floor(
            (F.unix_micros("session_end_ts") - F.unix_micros("session_start_ts")) / 1_000_000
        ).cast("bigint"),
    )


def stg_sessions(raw: DataFrame) -> DataFrame:
    """One row per (user, non-NULL session id) with start, end, counts and labels."""
    return session_rollup(session_events(raw))


def stg_purchases(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per item of each purchase event; an empty item list keeps one NULL row.

    Columns in ``keep`` are passed on.
    """
    purchases = raw.where(F.col("event_name") == "purchase").select(
        export_date("event_date").alias("event_date"),
        event_time("event_timestamp").alias("purchase_ts"),
        "user_pseudo_id",
        event_param("ga_session_id", INT_SLOT).alias("ga_session_id"),
        event_param("transaction_id", STRING_SLOT).alias("transaction_id"),
        F.explode_outer("items").alias("item"),
        event_param("currency", STRING_SLOT).alias("currency"),
        event_param("source", STRING_SLOT).alias("source"),
        event_param("medium", STRING_SLOT).alias("medium"),
        event_param("campaign", STRING_SLOT).alias("campaign"),
        *keep,
    )
    return purchases.select(
        "event_date",
        "purchase_ts",
        "user_pseudo_id",
        "ga_session_id",
        "transaction_id",
        F.col("item.item_id").alias("item_id"),
        F.col("item.item_name").alias("item_name"),
        F.col("item.item_brand").alias("item_brand"),
        F.col("item.item_category").alias("item_category"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
        (F.col("item.price") * F.col("item.quantity")).alias("line_revenue"),
        "currency",
        "source",
        "medium",
        "campaign",
        *keep,
    )


TOUCH_KEYS = ["source", "medium", "campaign"]


def stg_traffic_touches(raw: DataFrame) -> DataFrame:
    """Events whose bag has a source, medium or campaign key, even with a NULL value."""
    return raw.where(has_any_param(TOUCH_KEYS)).select(
        export_date("event_date").alias("event_date"),
        event_time("event_timestamp").alias("event_ts"),
        "user_pseudo_id",
        event_param("ga_session_id", INT_SLOT).alias("ga_session_id"),
        "event_name",
        event_param("source", STRING_SLOT).alias("source"),
        event_param("medium", STRING_SLOT).alias("medium"),
        event_param("campaign", STRING_SLOT).alias("campaign"),
    )


def unnest_params(raw: DataFrame) -> DataFrame:
    """One row per bag entry; events with an empty bag give no row."""
    return raw.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.explode("event_params").alias("p"),
    ).select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.col("p.key").alias("key"),
        F.col("p.value.string_value").alias("string_value"),
        F.col("p.value.int_value").alias("int_value"),
        F.col("p.value.double_value").alias("double_value"),
    )


def unnest_items(raw: DataFrame) -> DataFrame:
    """One row per item; an event with no items keeps one row of NULL item fields."""
    return raw.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.explode_outer("items").alias("i"),
    ).select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.col("i.item_id").alias("item_id"),
        F.col("i.item_name").alias("item_name"),
        F.col("i.item_brand").alias("item_brand"),
        F.col("i.item_category").alias("item_category"),
        F.col("i.price").alias("price"),
        F.col("i.quantity").alias("quantity"),
    )


def param_catalog(raw: DataFrame) -> DataFrame:
    """Per event name and key, the smallest non-NULL value of each slot."""
    return (
        unnest_params(raw)
        .groupBy("event_name", "key")
        .agg(
            F.min("string_value").alias("example_string"),
            F.min("int_value").alias("example_int"),
            F.min("double_value").alias("example_double"),
        )
        .orderBy(F.asc_nulls_first("event_name"), F.asc_nulls_first("key"))
    )


def register_staging_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Create or replace the four staging views; returns them by name."""
    models = {
        "stg_events": stg_events(raw),
        "stg_sessions": stg_sessions(raw),
        "stg_purchases": stg_purchases(raw),
        "stg_traffic_touches": stg_traffic_touches(raw),
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models
