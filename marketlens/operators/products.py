"""Products: how many people look at, take and buy them, and which ones to recommend."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import money_sum, safe_ratio

USER = "user_pseudo_id"
VIEW, CART, PURCHASE = "view_item", "add_to_cart", "purchase"


def product_events(raw: DataFrame) -> DataFrame:
    """(item_id, user, event name, time) for each product in events that view, take or buy it."""
    events = raw.where(F.col("event_name").isin(VIEW, CART, PURCHASE))
    return events.select(USER, "event_name", "event_timestamp", F.explode("items").alias("item")).select(
        F.col("item.item_id").alias("item_id"), USER, "event_name", F.col("event_timestamp").alias("ts")
    )


def product_performance(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Viewers, cart users, buyers among the viewers, orders, units and revenue per product.

    Events are first reduced to one row per product and user, so a product that everybody
    views is spread over many tasks.
    """
    when = lambda name: F.when(F.col("event_name") == name, F.col("ts"))
    per_user = product_events(raw).groupBy("item_id", USER).agg(
        F.min(when(VIEW)).alias("viewed"), F.min(when(CART)).alias("taken"), F.max(when(PURCHASE)).alias("bought")
    )
    known = F.col(USER).isNotNull()
    people = per_user.groupBy("item_id").agg(
        F.count_if(known & F.col("viewed").isNotNull()).alias("viewers"), F.count_if(known & F.col("taken").isNotNull()).alias("cart_users"),
        F.count_if(known & (F.col("bought") >= F.col("viewed"))).alias("viewers_buying"),
    )
    lines = ledger.select("transaction_id", F.explode("items").alias("item")).select(
        "transaction_id", F.col("item.item_id").alias("item_id"), F.col("item.quantity").alias("units"), (F.col("item.price") * F.col("item.quantity")).alias("revenue")
    )
    per_order = lines.groupBy("item_id", "transaction_id").agg(F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))
    sold = per_order.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))
    # Added up instead of joined, so that the missing product id meets itself.
    counts = ["viewers", "cart_users", "viewers_buying", "orders", "units", "revenue"]
    both = people.unionByName(sold, allowMissingColumns=True).groupBy("item_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return both.select("item_id", *counts[:3], safe_ratio("viewers_buying", "viewers").alias("buy_rate"), *counts[3:])


#: Sets of products that are scored together, and similar pairs that a task holds for them.
SETS_TOGETHER, PAIRS_TOGETHER = 10_000, 1 << 20
#: Scores that are held at once while sets are gone through.
SCORES_TOGETHER = 1 << 19


def recommend_products(raw: DataFrame, per_user: int = 5) -> DataFrame:
    """The products each user is likeliest to care for: similar (cosine) to those they looked at or bought.

    Users with the same interests get the same products, so similarities and scores are
    worked out once per distinct set of products and then handed to its users.
    """
    interest = product_events(raw).where(F.col(USER).isNotNull() & F.col("item_id").isNotNull())
    users = interest.groupBy(USER).agg(F.array_sort(F.collect_set("item_id")).alias("items")).checkpoint()
    sets = users.groupBy("items").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    single = sets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    later = sets.select("n", "items", F.posexplode("items").alias("at", "a"))
    pairs = later.select("n", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("item").alias(side), F.col("n").alias(f"n_{side}")), side)
    alike = pairs.select("a", "b", (F.col("n") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("similarity")).checkpoint()
    alike = alike.unionByName(alike.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
    best = best_products(sets.select("items"), alike, per_user)
    return users.join(best, "items").select(USER, F.posexplode("best").alias("at", "found")).select(
        USER, (F.col("at") + 1).alias("rank"), "found.item_id", (-F.col("found.minus_score")).alias("score")
    )


def best_products(sets: DataFrame, alike: DataFrame, count: int) -> DataFrame:
    """(items, best): for each set the ``count`` products outside it with the largest sum of similarities.

    Nearly every product is a little like some product of a set, so the sums outnumber the
    sets by far. They never leave their task: parts of the sets meet parts of the products
    to recommend, and only the best of each meeting are passed on.
    """
    groups = lambda rows, most: max(1, math.ceil(rows.count() / most))
    set_parts, product_parts = groups(sets, SETS_TOGETHER), groups(alike, PAIRS_TOGETHER)
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    sets = sets.select("items", part("items", set_parts).alias("set_part"), every(product_parts).alias("product_part"))
    alike = alike.select("*", part("b", product_parts).alias("product_part"), every(set_parts).alias("set_part"))
    keys = ["set_part", "product_part"]
    found = sets.groupBy(*keys).cogroup(alike.groupBy(*keys)).applyInArrow(
        lambda some, pairs: _best_of_part(some, pairs, count), "items array<string>, best array<struct<minus_score: double, item_id: string>>"
    )
    return found.groupBy("items").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, count).alias("best"))


def _best_of_part(sets: pa.Table, alike: pa.Table, count: int) -> pa.Table:
    """The best products among those in ``alike`` for each of ``sets``; equal scores go by code point."""
    items, a, b = (t[c].combine_chunks() for t, c in ((sets, "items"), (alike, "a"), (alike, "b")))
    names, sources = (v.take(pc.array_sort_indices(v)) for v in (b.unique(), a.unique()))
    code = lambda values, known: pc.fill_null(pc.index_in(values, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    source = code(a, sources)
    order = np.argsort(source, kind="stable")
    product, similarity = code(b, names)[order], alike["similarity"].to_numpy()[order]
    ends = np.append(0, np.cumsum(np.bincount(source, minlength=len(sources))))

    bounds = np.append(0, np.cumsum(items.value_lengths().to_numpy(zero_copy_only=False)))
    own_source, own_product = code(items.flatten(), sources), code(items.flatten(), names)
    step, chosen = max(1, SCORES_TOGETHER // max(1, len(names))), []
    for first in range(0, len(items) if len(names) else 0, step):
        last = min(first + step, len(items))
        here = slice(bounds[first], bounds[last])
        row = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
        known = own_source[here] >= 0
        start, stop = ends[own_source[here][known]], ends[own_source[here][known] + 1]
        sizes = stop - start
        at = np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
        cell = np.repeat(row[known] * len(names), sizes) + product[at]
        scores = np.bincount(cell, similarity[at], (last - first) * len(names)).reshape(last - first, -1)
        scores = np.floor(scores * 1e6 + 0.5) / 1e6
        own = own_product[here] >= 0
        scores[row[own], own_product[here][own]] = 0
        every = np.arange(last - first)
        for _ in range(min(count, len(names))):
            top = scores.argmax(1)  # the first of equal ones
            chosen.append(np.column_stack([every + first, top, scores[every, top]]))
            scores[every, top] = 0
    chosen = np.concatenate([np.empty((0, 3)), *chosen])
    chosen = chosen[chosen[:, 2] > 0]
    chosen = chosen[np.argsort(chosen[:, 0], kind="stable")]
    best = pa.StructArray.from_arrays([pa.array(-chosen[:, 2]), names.take(pa.array(chosen[:, 1].astype(np.int64)))], ["minus_score", "item_id"])
    ends = np.append(0, np.cumsum(np.bincount(chosen[:, 0].astype(np.int64), minlength=len(items))))
    lists = {"items": (bounds, items.flatten()), "best": (ends, best)}
    return pa.table({name: pa.ListArray.from_arrays(pa.array(at, pa.int32()), values) for name, (at, values) in lists.items()})
