"""The daily campaign fact and the channel and campaign leaderboards.

The fact's grain is export date, source, medium and campaign. It combines
three pre-aggregated sides: event counts (``ev``), sessions by UTC start date
(``sess``) and purchase conversions and revenue (``tx``). The reference
semantics are two chained full outer joins with plain equality, so a key with
a NULL label never matches and one grain can give up to three partial rows.

We compute the same result with one union and one aggregation instead of two
joins: rows whose labels are all present merge across sides, while a row with
any NULL key keeps its side tag in the grouping key and therefore stays alone.
With ``null_safe=True`` the tag is dropped and NULL matches NULL. Each side is
already aggregated, so the final shuffle moves only grain-level rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import money_sum, safe_ratio
from marketlens.sources.schemas import FACT_COLUMNS, GRAIN, LABELS


def daily_event_metrics(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Page views (impressions) and clicks per export date and labels, and per columns in ``by``."""
    return events.groupBy(*by, *GRAIN).agg(
        F.count_if(F.col("event_name") == "page_view").alias("impressions"),
        F.count_if(F.col("event_name") == "click").alias("clicks"),
    )


def daily_session_metrics(sessions: DataFrame) -> DataFrame:
    """Sessions per UTC start date and session labels."""
    return (
        sessions.select(
            F.to_date("session_start_ts").alias("event_date"),
            F.col("session_source").alias("source"),
            F.col("session_medium").alias("medium"),
            F.col("session_campaign").alias("campaign"),
        )
        .groupBy(*GRAIN)
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def inclusive_transaction_key(lines: DataFrame) -> F.Column:
    """Transaction id, or a stand-in built from user and purchase time when it is NULL.

    One multi-item purchase without an id counts once; a NULL user leaves it NULL.
    """
    return F.coalesce(
        F.col("transaction_id"),
        F.concat(
            F.lit("missing#"),
            F.col("user_pseudo_id"),
            F.lit("#"),
            F.unix_micros("purchase_ts").cast("string"),
        ),
    )


def daily_transaction_metrics(lines: DataFrame) -> DataFrame:
    """Strict and inclusive conversions and line revenue per export date and purchase labels."""
    return lines.groupBy(*GRAIN).agg(
        F.count_distinct("transaction_id").alias("conversions"),
        F.count_distinct(inclusive_transaction_key(lines)).alias("conversions_incl_null"),
        money_sum("line_revenue").alias("revenue"),
    )


_SIDE_MEASURES = {
    "ev": ["impressions", "clicks"],
    "sess": ["sessions"],
    "tx": ["conversions", "conversions_incl_null", "revenue"],
}
_MEASURE_TYPES = {
    "impressions": "bigint",
    "clicks": "bigint",
    "sessions": "bigint",
    "conversions": "bigint",
    "conversions_incl_null": "bigint",
    "revenue": "double",
}


def _tagged(side: str, df: DataFrame, null_safe: bool) -> DataFrame:
    any_null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in GRAIN])
    tag = F.lit(None).cast("string") if null_safe else F.when(any_null_key, F.lit(side))
    cols = [F.col(c) for c in GRAIN] + [tag.alias("_unmatched_side")]
    for m, t in _MEASURE_TYPES.items():
        v = F.col(m) if m in _SIDE_MEASURES[side] else F.lit(None)
        cols.append(v.cast(t).alias(m))
    return df.select(*cols)


def campaign_fact(
    ev: DataFrame, sess: DataFrame, tx: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Combine the three daily metric sets at the fact grain.

    Measures missing on a side become 0; ratios use the unfilled side values
    and are NULL on a zero or NULL divisor.
    """
    unioned = (
        _tagged("ev", ev, null_safe)
        .unionByName(_tagged("sess", sess, null_safe))
        .unionByName(_tagged("tx", tx, null_safe))
    )
    # At most one row per side lands in a group, so each sum is that side's
    # value, or NULL when the side is absent.
    merged = unioned.groupBy(*GRAIN, "_unmatched_side").agg(
        *[F.sum(m).alias(m) for m in _MEASURE_TYPES]
    )
    return merged.select(
        *GRAIN,
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in _MEASURE_TYPES if m != "revenue"],
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("conversions", "sessions").alias("cvr"),
        safe_ratio("revenue", "conversions").alias("aov"),
        safe_ratio("conversions", "sessions").alias("session_to_purchase_rate"),
        safe_ratio("conversions_incl_null", "sessions").alias("cvr_incl_null"),
        safe_ratio("revenue", "conversions_incl_null").alias("aov_incl_null"),
    ).select(*FACT_COLUMNS)


def build_fact(models: Mapping[str, DataFrame], null_safe: bool = False) -> DataFrame:
    """The fact from the staging models ``stg_events``, ``stg_sessions``, ``stg_purchases``."""
    return campaign_fact(
        daily_event_metrics(models["stg_events"]),
        daily_session_metrics(models["stg_sessions"]),
        daily_transaction_metrics(models["stg_purchases"]),
        null_safe=null_safe,
    )


def clean_fact(fact: DataFrame) -> DataFrame:
    """NULL labels become '(none)' (blank text stays); adds ``channel`` = source / medium."""
    filled = fact.fillna("(none)", subset=LABELS)
    return filled.withColumn(
        "channel", F.concat(F.col("source"), F.lit(" / "), F.col("medium"))
    )


def row_kpis(clean: DataFrame) -> DataFrame:
    """Per-row CTR, CVR (conversions per click, may exceed 1) and AOV."""
    return clean.withColumns(
        {
            "CTR_calc": safe_ratio("clicks", "impressions"),
            "CVR_calc": safe_ratio("conversions", "clicks"),
            "AOV_calc": safe_ratio("revenue", "conversions"),
        }
    )


def _leaderboard(clean: DataFrame, keys: list[str]) -> DataFrame:
    sums = clean.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        money_sum("revenue").alias("revenue"),
    )
    return sums.select(
        *keys,
        "impressions",
        "clicks",
        "conversions",
        "revenue",
        safe_ratio("clicks", "impressions").alias("CTR"),
        safe_ratio("conversions", "clicks").alias("CVR"),
        safe_ratio("revenue", "conversions").alias("AOV"),
    )


def channel_baseline(clean: DataFrame) -> DataFrame:
    """Channel leaderboard: summed volume and revenue, ratios of the sums."""
    return _leaderboard(clean, ["channel"])


def campaign_baseline(clean: DataFrame) -> DataFrame:
    """Campaign-within-channel leaderboard with the same sums and ratios."""
    return _leaderboard(clean, ["channel", "campaign"])


def top_channels(baseline: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` channels with the most revenue, ties by channel."""
    return baseline.orderBy(F.desc_nulls_last("revenue"), F.asc("channel")).limit(n)
