"""Orders without repeats, and what they show: baskets, funnels, cohorts and early customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import money_sum, safe_ratio
from marketlens.functions.params import STRING_SLOT, event_param, event_time
from marketlens.operators.approx import channel_of

FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
USER = "user_pseudo_id"


def purchase_events(raw: DataFrame) -> DataFrame:
    """Purchase events with their id, time, currency and items; ``usable`` tells ids that name an order."""
    transaction = event_param("transaction_id", STRING_SLOT)
    usable = F.coalesce(F.col("transaction_id").rlike(r"\S") & (F.col("transaction_id") != "(not set)"), F.lit(False))
    return raw.where(F.col("event_name") == "purchase").select(
        transaction.alias("transaction_id"), event_time("event_timestamp").alias("order_ts"), USER,
        event_param("currency", STRING_SLOT).alias("currency"), "items",
    ).withColumn("usable", usable)


def order_ledger(purchases: DataFrame) -> DataFrame:
    """One row per usable transaction id, as its earliest event tells it, with its ``items``; ``item_ids`` are its products.

    The export repeats rows and sends purchases again on later days; that only
    raises ``times_sent``. Of events tied for earliest the smallest is taken whole.
    """
    event = F.struct("order_ts", USER, "currency", "items")
    first = purchases.where("usable").groupBy("transaction_id").agg(F.min(event).alias("e"), F.count(F.lit(1)).alias("times_sent"))
    items = F.col("e.items")
    amounts = F.transform(items, lambda i: F.coalesce(i["price"] * i["quantity"], F.lit(0.0)))
    return first.select(
        "transaction_id", "e.order_ts", f"e.{USER}", "e.currency",
        F.coalesce(F.size(items), F.lit(0)).cast("bigint").alias("item_lines"),
        F.coalesce(F.aggregate(amounts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)).alias("revenue"),
        "times_sent", "e.items",
        F.array_sort(F.array_distinct(F.filter(F.transform(items, lambda i: i["item_id"]), lambda i: i.isNotNull()))).alias("item_ids"),
    )


def basket_affinity(ledger: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with how much more often than by chance.

    Pairs are formed within one order, whose products are few, and counted.
    """
    baskets = ledger.where(F.size("item_ids") > 0).select("item_ids")
    total = baskets.count()
    single = baskets.select(F.explode("item_ids").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    later = lambda a, i: F.transform(F.slice("item_ids", i + 2, F.size("item_ids")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("item_ids", later))).alias("p")).groupBy("p.item_a", "p.item_b")
    counted = pairs.agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"orders_{side}")), f"item_{side}")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def purchase_funnel(raw: DataFrame) -> DataFrame:
    """Users per device category who reach each funnel step in order, however far apart.

    A user reaches a step at the first such event not before they reached the step
    before; taking the earliest each time loses no one.
    """
    events = raw.where(F.col(USER).isNotNull()).select(F.col("device.category").alias("device_category"), USER, "event_name", F.col("event_timestamp").alias("ts"))
    key = ["device_category", USER]
    reached, steps = None, None
    for number, name in enumerate(FUNNEL_STEPS, 1):
        here = events.where(F.col("event_name") == name)
        if reached is not None:
            before = reached.select(F.col("device_category").alias("_device"), F.col(USER).alias("_user"), F.col("ts").alias("_since"))
            same = F.col("device_category").eqNullSafe(F.col("_device")) & (F.col(USER) == F.col("_user")) & (F.col("ts") >= F.col("_since"))
            here = here.join(before, same)
        reached = here.groupBy(*key).agg(F.min("ts").alias("ts"))
        users = reached.groupBy("device_category").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(number))
        steps = users if steps is None else steps.unionByName(users)
    names = F.posexplode(F.array(*[F.lit(s) for s in FUNNEL_STEPS])).alias("at", "event_name")
    grid = events.select("device_category").distinct().select("device_category", names).withColumn("step", F.col("at") + 1)
    found = steps.select(F.col("device_category").alias("_device"), F.col("step").alias("_step"), "users")
    full = grid.join(found, F.col("device_category").eqNullSafe(F.col("_device")) & (F.col("step") == F.col("_step")), "left")
    counts = full.groupBy("device_category").agg(F.array_sort(F.collect_list(F.struct("step", "event_name", F.coalesce("users", F.lit(0)).alias("users")))).alias("s"))
    row = lambda s, i: F.struct(s["step"].alias("step"), s["event_name"].alias("event_name"), s["users"].alias("users"), safe_ratio(s["users"], F.get("s", i - 1)["users"]).alias("step_rate"))
    return counts.select("device_category", F.inline(F.transform("s", row)))


def cohort_retention(sessions: DataFrame, lines: DataFrame) -> DataFrame:
    """Per week of first session and week since: active users, their share, and revenue."""
    week = lambda ts: F.to_date(F.date_trunc("week", ts))
    active = sessions.where(F.col(USER).isNotNull()).select(USER, week("session_start_ts").alias("week")).distinct()
    cohorts = active.groupBy(USER).agg(F.min("week").alias("cohort_week"))
    number = lambda w: F.floor(F.datediff(w, "cohort_week") / 7).cast("int")
    back = active.join(cohorts, USER).groupBy("cohort_week", number("week").alias("week_no")).agg(F.count(F.lit(1)).alias("active_users"))
    sold = lines.where(F.col(USER).isNotNull()).groupBy(USER, week("purchase_ts").alias("week")).agg(money_sum("line_revenue").alias("revenue"))
    spent = sold.join(cohorts, USER).groupBy("cohort_week", number("week").alias("week_no")).agg(F.sum("revenue").alias("revenue"))
    last = active.agg(F.max("week")).first()[0]
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.withColumn("week_no", F.explode(F.sequence(F.lit(0), number(F.lit(last).cast("date")))))
    key = ["cohort_week", "week_no"]
    full = grid.join(back, key, "left").join(spent, key, "left")
    users = F.coalesce("active_users", F.lit(0))
    return full.select(*key, "cohort_users", users.alias("active_users"), (users / F.col("cohort_users")).alias("retention"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def early_value(events: DataFrame, sessions: DataFrame, lines: DataFrame, early_days: int = 7, horizon_days: int = 56) -> DataFrame:
    """Behaviour in a user's first days and revenue from then to the horizon.

    Only users whose horizon had passed by the latest event are included. Windows
    include their start and not their end.
    """
    latest = events.agg(F.max("event_ts")).first()[0]
    early, horizon = (F.expr(f"INTERVAL {24 * days} HOURS") for days in (early_days, horizon_days))
    first = sessions.where(F.col(USER).isNotNull()).groupBy(USER).agg(F.min("session_start_ts").alias("first"))
    first = first.where(F.col("first") + horizon <= F.lit(latest))

    def within(rows: DataFrame, ts: str, start, end) -> DataFrame:
        return rows.join(first, USER).where((F.col(ts) >= start) & (F.col(ts) < end)).groupBy(USER)

    begin, split, stop = F.col("first"), F.col("first") + early, F.col("first") + horizon
    parts = [
        within(sessions, "session_start_ts", begin, split).agg(F.count(F.lit(1)).alias("early_sessions")),
        within(events, "event_ts", begin, split).agg(F.count(F.lit(1)).alias("early_events")),
        within(lines, "purchase_ts", begin, split).agg(F.count_distinct("transaction_id").alias("early_purchases")),
        within(lines, "purchase_ts", split, stop).agg(money_sum("line_revenue").alias("later_revenue")),
    ]
    joined = first
    for part in parts:
        joined = joined.join(part, USER, "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("early_sessions", "early_events", "early_purchases")]
    return joined.select(F.col(USER).alias("user_id"), *counts, F.coalesce("later_revenue", F.lit(0.0)).alias("later_revenue"))


def multi_touch_attribution(ledger: DataFrame, touches: DataFrame) -> DataFrame:
    """Orders and revenue per channel by first, last and equal-share (linear) credit.

    An order's path is every labelled touch of its user up to the order. Orders and
    touches are laid on one timeline per user and passed twice: forwards to know an
    order's first, last and number of touches, and backwards to add up what each touch
    earns from later orders. So orders are never multiplied by touches.
    """
    labelled = F.coalesce("source", "medium", "campaign").isNotNull() & F.col(USER).isNotNull()
    seen = touches.where(labelled).select(USER, F.col("event_ts").alias("ts"), channel_of("source", "medium").alias("channel")).distinct()
    orders = ledger.select(USER, F.col("order_ts").alias("ts"), "revenue", F.lit(1).alias("is_order"))
    timeline = seen.withColumn("is_order", F.lit(0)).unionByName(orders.where(F.col(USER).isNotNull()), allowMissingColumns=True)

    # Of touches at the same time, the channel that sorts first comes last.
    so_far = Window.partitionBy(USER).orderBy("ts", "is_order", F.desc("channel")).rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy(USER).orderBy(F.desc("ts"), F.desc("is_order")).rowsBetween(Window.unboundedPreceding, 0)
    is_touch = F.col("is_order") == 0
    path = timeline.select(
        "*", F.count_if(is_touch).over(so_far).alias("touches"), F.last("channel", ignorenulls=True).over(so_far).alias("last"),
        F.min(F.when(is_touch, F.struct("ts", "channel"))).over(so_far)["channel"].alias("first"),
    )
    share = F.when(~is_touch & (F.col("touches") > 0), 1 / F.col("touches"))
    earned = path.select("*", F.sum(share).over(from_here).alias("orders"), F.sum(share * F.col("revenue")).over(from_here).alias("earned"))

    credits = ["first_orders", "last_orders", "linear_orders", "first_revenue", "last_revenue", "linear_revenue"]

    def credit(channel, **given):
        return F.struct(channel.alias("channel"), *[given.get(c, F.lit(0)).cast("double" if "revenue" in c or c == "linear_orders" else "bigint").alias(c) for c in credits])

    one, revenue, none = F.lit(1), F.col("revenue"), F.lit("(none) / (none)")
    whole = credit(none, **{c: revenue if "revenue" in c else one for c in credits})
    of_order = F.when(F.col("touches") == 0, F.array(whole)).otherwise(
        F.array(credit(F.col("first"), first_orders=one, first_revenue=revenue), credit(F.col("last"), last_orders=one, last_revenue=revenue))
    )
    of_touch = F.when(F.col("orders").isNotNull(), F.array(credit(F.col("channel"), linear_orders=F.col("orders"), linear_revenue=F.col("earned"))))
    found = earned.select(F.inline(F.when(is_touch, of_touch).otherwise(of_order)))
    unknown = orders.where(F.col(USER).isNull()).select(F.inline(F.array(whole)))
    return found.unionByName(unknown).groupBy("channel").agg(*[F.sum(c).alias(c) for c in credits])
