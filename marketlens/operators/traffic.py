"""Visits seen from the outside: where they land, how many there are at every level and moment, and how many people make them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import earliest_non_null, safe_ratio
from marketlens.functions.params import STRING_SLOT, event_param, event_time
from marketlens.operators import staging
from marketlens.operators.approx import channel_of

LABELS = ("source", "medium", "campaign")
CUBE = ("session_date", "device_category", "country", "channel")
#: A sketch of 2^13 registers estimates distinct users with a standard error of about 1.2 %, and nearly exactly while they are few.
LOG2_REGISTERS = 13


# --- landing pages and labels ------------------------------------------------------


def address_tag(address: Column, name: str) -> Column:
    """The text of the first ``name=`` directly behind a ``?`` or ``&``, still encoded; NULL if empty or absent."""
    return F.nullif(F.regexp_extract(address, f"[?&]{name}=([^&#]*)", 1), F.lit(""))


def repair_labels(raw: DataFrame) -> DataFrame:
    """Sessions with missing labels filled from the campaign tags of their page addresses.

    Each label is looked up on its own, in the session's earliest event whose address has
    the tag. A tag that can't be decoded is taken as written. Labels and tags are picked
    in the one aggregation that makes the sessions.
    """
    address = event_param("page_location", STRING_SLOT)
    events = staging.session_events(raw, [address_tag(address, f"utm_{label}").alias(f"{label}_tag") for label in LABELS])
    picked = [earliest_non_null(c, "event_ts").alias(c) for label in LABELS for c in (label, f"{label}_tag")]
    sessions = events.where(F.col("ga_session_id").isNotNull()).groupBy(*staging.SESSION_KEY).agg(*picked)
    tags = {label: F.coalesce(F.try_url_decode(f"{label}_tag"), F.col(f"{label}_tag")) for label in LABELS}
    filled = [(F.col(label).isNull() & F.col(f"{label}_tag").isNotNull()).cast("int") for label in LABELS]
    return sessions.select(*staging.SESSION_KEY, *[F.coalesce(F.col(c), tag).alias(c) for c, tag in tags.items()], sum(filled).alias("repaired"))


def page_of(address: Column | str) -> Column:
    """An address without its query and fragment."""
    return F.regexp_extract(address, r"^([^?#]*)", 1)


def landing_pages(raw: DataFrame) -> DataFrame:
    """Sessions, bounces and buying sessions per page on which sessions start."""
    events = staging.session_events(raw, [page_of(event_param("page_location", STRING_SLOT)).alias("page")])
    sessions = events.where(F.col("ga_session_id").isNotNull()).groupBy(*staging.SESSION_KEY).agg(
        earliest_non_null("page", "event_ts").alias("landing_page"),
        (F.count_if(F.col("event_name") == "page_view") <= 1).alias("bounced"),
        (F.count_if(F.col("event_name") == "purchase") > 0).alias("bought"),
    )
    counted = sessions.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("bounced").alias("bounces"), F.count_if("bought").alias("buying_sessions")
    )
    return counted.select("*", safe_ratio("bounces", "sessions").alias("bounce_rate"), safe_ratio("buying_sessions", "sessions").alias("conversion_rate"))


# --- totals at every level ------------------------------------------------------------


def traffic_cube(sessions: DataFrame) -> DataFrame:
    """Sessions, exact users, pageviews and purchases for every subset of CUBE.

    Sessions are first summed per user and finest level, so what is repeated for the
    sixteen subsets is no longer every session; a crawler leaves a few rows a day.
    """
    finest = sessions.select(
        F.to_date("session_start_ts").alias("session_date"), "device_category", "country",
        channel_of("session_source", "session_medium").alias("channel"), "user_pseudo_id", "pageviews", "purchases",
    ).groupBy(*CUBE, "user_pseudo_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum("pageviews").alias("pageviews"), F.sum("purchases").alias("purchases"))
    kept = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return finest.cube(*CUBE).agg(
        kept.alias("split_by"), F.sum("sessions").alias("sessions"), F.count_distinct("user_pseudo_id").alias("users"),
        F.sum("pageviews").alias("pageviews"), F.sum("purchases").alias("purchases"),
    ).select("split_by", *CUBE, "sessions", "users", "pageviews", "purchases")


# --- people over days -------------------------------------------------------------------


def daily_users(raw: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Per UTC date, from ``since`` on, a mergeable sketch of its users."""
    day = F.to_date(event_time("event_timestamp"))
    seen = raw.where(F.col("user_pseudo_id").isNotNull()).select(day.alias("activity_date"), "user_pseudo_id")
    if since is not None:
        seen = seen.where(F.col("activity_date") >= F.lit(since))
    return seen.groupBy("activity_date").agg(F.hll_sketch_agg("user_pseudo_id", F.lit(LOG2_REGISTERS)).alias("users"))


def rolling_users(daily: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated users of each date and of the days up to it, from daily sketches alone.

    Every date between the first and the last has a row. A sketch is handed to the
    dates whose windows hold its day and merged there.
    """
    span = daily.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    dates = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    reach = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(max(windows) - 1)), lambda n: F.date_add("activity_date", n)))
    spread = daily.select("users", reach.alias("age", "activity_date"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))) for n in windows]
    names = [f"users_{n}d" for n in windows]
    counted = spread.groupBy("activity_date").agg(*[c.alias(name) for c, name in zip(merged, names)])
    return dates.join(counted, "activity_date", "left").select("activity_date", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names])


# --- visits at one moment -----------------------------------------------------------------


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """The most sessions open at one moment of each UTC date, and the first such moment.

    What is open at a moment is what opened up to it less what closed before it. These
    sums run inside single minutes, on top of sums over the minutes of a day and over days, so
    no task has to order all sessions of a busy day.
    """
    ends = F.array(
        F.struct(F.col("session_start_ts").alias("ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("session_end_ts").alias("ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    moments = sessions.where("session_start_ts is not null").select(F.inline(ends)).groupBy("ts").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    moments = moments.withColumns({"minute": F.date_trunc("minute", "ts"), "session_date": F.to_date("ts")}).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    net = F.sum(F.col("opened") - F.col("closed")).alias("net")

    minutes = moments.groupBy("session_date", "minute").agg(net)
    days = minutes.groupBy("session_date").agg(F.sum("net").alias("net"))
    span = days.agg(F.min("session_date").alias("first"), F.max("session_date").alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("session_date")).join(days, "session_date", "left")
    # One row per date, so one ordered window is small.
    dates = dates.select("session_date", F.coalesce(F.sum("net").over(before.orderBy("session_date")), F.lit(0)).alias("at_midnight"))
    minutes = minutes.select("session_date", "minute", F.coalesce(F.sum("net").over(before.partitionBy("session_date").orderBy("minute")), F.lit(0)).alias("earlier"))

    within = Window.partitionBy("session_date", "minute").orderBy("ts")
    # Only a moment at which a session opens can be a peak.
    opened, closed = F.sum("opened").over(within), F.coalesce(F.sum("closed").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = moments.select("session_date", "minute", "ts", (opened - closed).alias("inside")).join(minutes, ["session_date", "minute"])
    busiest = inside.groupBy("session_date").agg(F.min(F.struct((-F.col("inside") - F.col("earlier")).alias("n"), "ts")).alias("busiest"))
    midnight = F.struct((-F.col("at_midnight")).alias("n"), F.col("session_date").cast("timestamp").alias("ts"))
    moment = F.struct((F.col("busiest.n") - F.col("at_midnight")).alias("n"), F.col("busiest.ts").alias("ts"))
    peak = dates.join(busiest, "session_date", "left").select("session_date", F.least(midnight, F.when(F.col("busiest").isNotNull(), moment)).alias("peak"))
    return peak.select("session_date", (-F.col("peak.n")).cast("bigint").alias("peak_sessions"), F.col("peak.ts").alias("peak_ts")).where("peak_sessions > 0")
