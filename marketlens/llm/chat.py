"""Chat transcripts formatted as training windows within a token budget. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """`text` with one more backslash between each `<` and `|`, so no control string is left in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """A token estimate that needs no tokenizer: one per four characters, rounded up."""
    return F.ceil(F.length(text) / 4)


def _window_starts(upto: Column, system: Column, budget: int, history: int) -> Column:
    """(first, start) of each window: its first new turn, and the earlier turn it repeats from.

    `upto` holds the prefix sums of turn tokens, so the cost of any span is one
    difference. A window takes turns while the span and the `system` tokens that come
    before it stay within the budget. A new one repeats as many of the last
    `history` turns as fit beside its first new turn.
    """

    def cost(start: Column, last: Column) -> Column:
        return F.get(upto, last) - F.when(start > 0, F.get(upto, start - 1) - system).otherwise(F.lit(0))

    def step(state: Column, _: Column) -> Column:
        at, window = state["at"], F.element_at(state["windows"], -1)
        starts = F.filter(F.sequence(F.greatest(F.lit(0), at - history), at), lambda s: (s == at) | (cost(s, at) <= budget))
        opened = F.concat(state["windows"], F.array(F.struct(at.alias("first"), F.get(starts, F.lit(0)).alias("start"))))
        full = (at > window["first"]) & (cost(window["start"], at) > budget)
        return F.struct(F.when(full, opened).otherwise(state["windows"]).alias("windows"), (at + 1).alias("at"))

    begin = F.struct(F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("start"))).alias("windows"), F.lit(0).alias("at"))
    return F.aggregate(upto, begin, step, lambda s: s["windows"])


def _formatted(turns: Column, repeated: Column) -> Column:
    """The text of `turns`, and where its new assistant texts are."""

    def step(state: Column, turn: Column) -> Column:
        new = (state["at"] >= repeated) & (turn["role"] == "assistant")
        span = F.struct((state["chars"] + F.length(turn["head"])).alias("start"), F.length(turn["body"]).alias("length"))
        return F.struct(
            (state["at"] + 1).alias("at"), (state["chars"] + F.length(turn["head"]) + F.length(turn["body"]) + len(END) + 1).alias("chars"),
            F.when(new, F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("chars"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit(f"{END}\n"))), "")
    return F.struct(text.alias("text"), repeated.alias("repeated"), F.aggregate(turns, begin, step, lambda s: s["loss"]).alias("loss"))


def format_chats(turns: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Training windows (conv_id, window, text, repeated, loss) of the rows (conv_id, turn, role, text).

    A conversation's rows are ordered by turn, then role and text. `text` holds turns as
    `<|im_start|>role`, a line end, the escaped text, `<|im_end|>` and a line end.
    Every turn is new in exactly one window. Later windows repeat a leading system
    turn and up to `history` turns before their first new one: `repeated` turns in all.
    `loss` lists (start, length) in characters of the assistant texts to learn from:
    those of new turns, so none twice. A window exceeds the budget only when its one
    new turn and the system turn do.

    NULL texts and roles count as empty, NULL turns come first, repeated rows are turns of
    their own, and rows without a conv_id form one conversation. A line end in a role
    becomes a space. Other columns are ignored.
    """
    role, text = F.translate(F.coalesce("role", F.lit("")), "\n", " "), F.coalesce("text", F.lit(""))
    marked = turns.select(
        "conv_id", "turn", role.alias("role"), F.concat(F.lit(START), escape(role), F.lit("\n")).alias("head"), escape(text).alias("body")
    )
    tokens = estimated_tokens(F.concat("head", "body", F.lit(f"{END}\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    summed = marked.withColumn("tokens", tokens).withColumn("upto", F.sum("tokens").over(order))
    chats = summed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("upto", "tokens", "role", "head", "body"))).alias("turns"))

    has_system = F.get("turns", F.lit(0))["role"] == "system"
    system_tokens = F.when(has_system, F.get("turns", F.lit(0))["tokens"]).otherwise(F.lit(0))
    starts = chats.withColumn("starts", _window_starts(F.transform("turns", lambda t: t["upto"]), system_tokens, budget, history))

    def window(span: Column, number: Column) -> Column:
        system = F.when(has_system & (span["start"] > 0), 1).otherwise(0)
        end = F.coalesce(F.get("starts", number + 1)["first"], F.size("turns"))
        included = F.concat(F.slice("turns", 1, system), F.slice("turns", span["start"] + 1, end - span["start"]))
        return _formatted(included, system + span["first"] - span["start"])

    windows = starts.select("conv_id", F.posexplode(F.transform("starts", window)).alias("window", "made"))
    return windows.select("conv_id", "window", "made.text", "made.repeated", "made.loss")


def read_chats(windows: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, chars) read back from formatted windows.

    `turns` lists (role, text) of every new turn in order, `learned` joins the texts under
    the loss masks, and `chars` is the length of all windows. Texts are unescaped.
    """

    def turn(part: Column) -> Column:
        head = F.length(F.substring_index(part, "\n", 1)) + 1
        body = F.substring(part, head + 1, F.length(part) - head - len(END) - 1)
        return F.struct(unescape(F.substring_index(part, "\n", 1)).alias("role"), unescape(body).alias("text"))

    parts = F.split("text", r"<\|im_start\|>")
    new = F.transform(F.slice(parts, F.col("repeated") + 2, F.size(parts)), turn)
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", F.struct("window", new.alias("turns"), learned.alias("learned"), F.length("text").alias("chars")).alias("w"))
    chats = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    return chats.select(
        "conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.learned", "").alias("learned"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("chars"),
    )
