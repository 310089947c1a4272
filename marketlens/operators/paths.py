"""What the order of events tells: time to the second order, page sequences before buying, and channels that orders depend on."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.params import STRING_SLOT, event_param
from marketlens.operators import staging
from marketlens.operators.approx import channel_of
from marketlens.operators.traffic import page_of

USER = "user_pseudo_id"


# --- time to the second order ----------------------------------------------------------


def repeat_purchase_survival(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Share of customers without a second order after each number of days (Kaplan-Meier).

    Customers who haven't returned count as at risk until the latest event. Per
    user only the first two orders are kept, which Spark cuts down to before the shuffle.
    """
    latest = F.timestamp_micros(F.lit(raw.agg(F.max("event_timestamp")).first()[0]).cast("bigint"))
    first_two = Window.partitionBy(USER).orderBy("order_ts", "transaction_id")
    orders = ledger.where(F.col(USER).isNotNull()).select(USER, "order_ts", F.row_number().over(first_two).alias("number")).where("number <= 2")
    users = orders.groupBy(USER).agg(F.min("order_ts").alias("first"), F.max(F.when(F.col("number") == 2, F.col("order_ts"))).alias("second"))
    waited = F.unix_micros(F.coalesce("second", latest)) - F.unix_micros("first")
    counted = users.groupBy(F.floor(waited / 86_400_000_000).cast("int").alias("days")).agg(
        F.count("second").alias("returned"), F.count_if(F.col("second").isNull()).alias("waiting")
    )
    # One row per number of days, so the ordered windows are small.
    left = F.sum(F.col("returned") + F.col("waiting")).over(Window.orderBy(F.desc("days")))
    table = counted.select("days", left.alias("at_risk"), "returned", "waiting")
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return table.select("*", staying.alias("not_returned"))


# --- pages before buying -------------------------------------------------------------------


def pages_before_buying(raw: DataFrame) -> DataFrame:
    """(pages) of each session with a purchase: what was viewed up to it, in order, direct repeats once."""
    events = staging.session_events(raw, [page_of(event_param("page_location", STRING_SLOT)).alias("page")]).where(F.col("ga_session_id").isNotNull())
    bought = events.where(F.col("event_name") == "purchase").groupBy(*staging.SESSION_KEY).agg(F.min("event_ts").alias("bought_ts"))
    bought = bought.withColumnsRenamed({USER: "buyer", "ga_session_id": "session"})
    views = events.where((F.col("event_name") == "page_view") & F.col("page").isNotNull()).select(*staging.SESSION_KEY, "event_ts", "page")
    same = F.col("buyer").eqNullSafe(F.col(USER)) & (F.col("session") == F.col("ga_session_id")) & (F.col("event_ts") <= F.col("bought_ts"))
    seen = bought.join(views, same, "left").groupBy("buyer", "session").agg(F.array_sort(F.collect_list(F.when(F.col("page").isNotNull(), F.struct("event_ts", "page")))).alias("v"))
    pages = F.transform("v", lambda v: v["page"])
    return seen.select(F.filter(pages, lambda p, i: (i == 0) | (p != F.get(pages, i - 1))).alias("pages"))


def page_patterns(sequences: DataFrame, min_share: float = 0.01, min_sessions: int = 2) -> DataFrame:
    """Sequences of two or more pages, gaps allowed, that enough buying sessions hold (PrefixSpan)."""
    sequences = sequences.checkpoint()
    total = sequences.count()
    filled = sequences.where(F.size("pages") > 0)
    count = filled.count()
    least = max(min_sessions, math.ceil(round(min_share * total, 6)))
    schema = "pattern string, sessions bigint, share double"
    if count < least:
        return sequences.sparkSession.createDataFrame([], schema)
    # The support lies half a session below the least number, so rounding can't move it.
    span = PrefixSpan(minSupport=(least - 0.5) / count, maxPatternLength=2**31 - 1, sequenceCol="items")
    found = span.findFrequentSequentialPatterns(filled.select(F.transform("pages", lambda p: F.array(p)).alias("items")))
    pages = F.flatten("sequence")
    return found.where(F.size(pages) >= 2).select(F.array_join(pages, " > ").alias("pattern"), F.col("freq").alias("sessions"), (F.col("freq") / total).alias("share"))


# --- channels that orders depend on -----------------------------------------------------------

#: States of a walk that are no channel; channels follow a "c".
START, ORDER, END = "start", "order", "end"


def channel_steps(ledger: DataFrame, touches: DataFrame) -> DataFrame:
    """(origin, target, steps): how often customers' paths go from one state to the next.

    An order ends a path, and so does a user's last touch without one. An order without
    touches of its own comes from the channel '(none) / (none)'.
    """
    labelled = F.coalesce("source", "medium", "campaign").isNotNull() & F.col(USER).isNotNull()
    seen = touches.where(labelled).select(USER, F.col("event_ts").alias("ts"), channel_of("source", "medium").alias("channel")).distinct()
    orders = ledger.select(USER, F.col("order_ts").alias("ts"), F.lit(None).cast("string").alias("channel"))
    timeline = seen.unionByName(orders.where(F.col(USER).isNotNull()))
    along = Window.partitionBy(USER).orderBy("ts", F.col("channel").isNull(), "channel")
    # At the start, and behind an order, a new path begins.
    path = timeline.select("channel", F.lag("channel").over(along).alias("before"), F.lead(F.lit(1)).over(along).isNull().alias("last"))

    def step(origin, target):
        return F.struct(origin.alias("origin"), target.alias("target"))

    name = lambda channel: F.concat(F.lit("c"), channel)
    start, order, end, none = F.lit(START), F.lit(ORDER), F.lit(END), F.lit("c(none) / (none)")
    origin = F.coalesce(name(F.col("before")), start)
    unprepared = F.array(step(start, none), step(none, order))
    steps = F.when(F.col("channel").isNull(), F.when(F.col("before").isNull(), unprepared).otherwise(F.array(step(origin, order)))).otherwise(
        F.concat(F.array(step(origin, name(F.col("channel")))), F.when(F.col("last"), F.array(step(name(F.col("channel")), end))).otherwise(F.array()))
    )
    unknown = orders.where(F.col(USER).isNull()).select(F.inline(unprepared))
    return path.select(F.inline(steps)).unionByName(unknown).groupBy("origin", "target").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: DataFrame) -> DataFrame:
    """Share of orders lost if every step into a channel ended the walk, per channel.

    Chances to reach an order are found by passing them back along the steps until they no
    longer change. Each channel's removal is worked out in a task of its own, which holds the
    steps between channels (one row per pair of channels that follow each other, however many paths there are).
    """
    spark = steps.sparkSession
    table = steps.toPandas()
    states = pd.Index([START, ORDER, END]).append(pd.Index(sorted({*table["origin"], *table["target"]} - {START, ORDER, END})))
    origin, target = states.get_indexer(table["origin"]), states.get_indexer(table["target"])
    share = table["steps"].to_numpy(float) / np.bincount(origin, table["steps"], len(states))[origin]
    # Staying in a state only delays the next step.
    stays = np.bincount(origin[origin == target], share[origin == target], len(states))
    moves = origin != target
    origin, target, share = origin[moves], target[moves], share[moves] / (1 - stays[origin[moves]])
    size = len(states)

    def chance(removed: int | None = None) -> float:
        reach, change = np.zeros(size), 1.0
        reach[1] = 1.0
        open_steps = target != removed if removed is not None else np.ones(len(target), bool)
        a, b, s = origin[open_steps], target[open_steps], share[open_steps]
        while change > 1e-13:
            later = np.bincount(a, s * reach[b], size)
            later[1] = 1.0
            reach, change = later, float(np.abs(later - reach).max())
        return float(reach[0])

    def effects(batches):
        for batch in batches:
            lost = [1 - chance(int(i)) / whole if whole else None for i in batch["number"]]
            yield pd.DataFrame({"channel": batch["channel"], "removal_effect": pd.array(lost, "Float64")})

    whole = chance()
    channels = spark.createDataFrame([(i, c[1:]) for i, c in enumerate(states) if i > 2], "number int, channel string").repartition("number")
    found = channels.mapInPandas(effects, "channel string, removal_effect double").checkpoint()
    total = found.agg(F.sum("removal_effect")).first()[0]
    return found.withColumn("removal_share", F.col("removal_effect") / F.lit(total).cast("double"))
