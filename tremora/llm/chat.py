"""Chat formatting: conversations as training windows within a token budget.

Prefix sums of turn tokens choose the spans. Every window after the conversation's first system
turn, wherever that stands, opens with it and a few earlier turns as context, then brings turns that no other window
trains on: the loss mask covers each assistant text once in all windows together.

A turn is written as ``<|turn|>role``, a line feed, its text, ``<|end|>`` and a line feed.
A backslash goes before every backslash, before the bar of ``<|`` and, in roles, before a
line feed, so texts may hold any of these strings and come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_estimate(text: Column) -> Column:
    """Tokens of a text, about: words and numbers of up to six characters, and single marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,6}|[^\s\p{L}\p{N}]")).cast("long")


def format_conversations(
    turns: DataFrame, budget: int = 1024, history: int = 2, tokens: Column | None = None
) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``window``, ``n_tokens``, ``text``, ``turns``.

    ``turns`` lists what the text holds, in order: ``context`` (true for repeated turns),
    ``loss`` and the code-point range ``start``, ``end`` of the escaped turn text. A turn
    that straddles a multiple of half the budget gets a window of its own, and all turns
    between two such multiples share one; the rest of the budget goes to the system turn
    and to up to ``history`` directly preceding turns. Only a single turn longer than half
    the budget, or a long system turn, can make a window exceed it.

    Turns are taken by ``turn``; nulls come first and ties are ordered by role and text, so
    repeated rows are formatted as often as they occur. A null text or role counts as empty,
    rows with null ``conv_id`` form one conversation, and other columns are ignored.
    ``tokens`` is the token count of a turn, by default an estimate from its ``text``.
    """
    stride = budget // 2
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("size", F.greatest(F.lit(1), token_estimate(F.col("text")) if tokens is None else tokens))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turn = F.struct("role", "text", "size")
    system = F.when(F.col("role") == "system", F.struct("role", "text", "size", "no"))
    rows = (
        rows.withColumn("no", F.row_number().over(in_order))
        .withColumn("upto", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("span", F.floor((F.col("upto") - F.col("size")) / stride) + F.floor((F.col("upto") - 1) / stride))
        .withColumn("new_span", F.coalesce(F.lag("span").over(in_order) != F.col("span"), F.lit(True)))
        .withColumn("opening", F.when(F.col("new_span"), F.first(system, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))))
        .withColumn("earlier", F.when(F.col("new_span"), F.collect_list(turn).over(in_order.rowsBetween(-history, -1))))
    )
    spans = rows.groupBy("conv_id", "span").agg(
        F.min("no").alias("first_no"),
        F.array_sort(F.collect_list(F.struct("no", "role", "text", "size"))).alias("own"),
        F.min_by("opening", "no").alias("opening"),
        F.min_by("earlier", "no").alias("earlier"),
        F.sum("size").alias("own_size"),
    )
    # The system turn comes first. The history begins after it, so that no turn is repeated twice.
    has_system = F.col("opening").isNotNull()
    room = F.lit(budget) - F.col("own_size") - F.when(has_system, F.col("opening.size")).otherwise(0)
    reach = F.least(F.lit(history), F.col("first_no") - 1 - F.when(has_system, F.col("opening.no")).otherwise(0))
    count = F.size("earlier")
    fitting = F.filter(
        F.sequence(F.lit(0), F.lit(history)),
        lambda n: (n <= reach) & (F.aggregate(
            F.slice("earlier", count - n + 1, n), F.lit(0).cast("long"), lambda a, t: a + t["size"]) <= room))
    context = lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), t["size"].alias("size"), F.lit(True).alias("context"))
    spans = spans.withColumn("n_earlier", F.greatest(F.lit(0), F.array_max(fitting))).withColumn("listed", F.concat(
        F.when(has_system, F.array(context(F.col("opening")))).otherwise(F.array().cast(
            "array<struct<role:string,text:string,size:bigint,context:boolean>>")),
        F.transform(F.slice("earlier", count - F.col("n_earlier") + 1, F.col("n_earlier")), context),
        F.transform("own", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), t["size"].alias("size"), F.lit(False).alias("context"))),
    ))
    written = F.transform("listed", lambda t: F.struct(
        F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"), t["context"].alias("context"),
        (~t["context"] & (t["role"] == "assistant")).alias("loss")))
    mask = F.aggregate(
        "written",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<context:boolean,loss:boolean,start:int,end:int>>").alias("turns")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.concat(a["turns"], F.array(F.struct(
                t["context"].alias("context"), t["loss"].alias("loss"),
                (a["at"] + F.length(t["head"])).alias("start"),
                (a["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end")))).alias("turns")))["turns"]
    return spans.withColumn("written", written).select(
        "conv_id",
        F.col("span").alias("window"),
        F.aggregate("listed", F.lit(0).cast("long"), lambda a, t: a + t["size"]).alias("n_tokens"),
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        mask.alias("turns"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns that windows bring anew, read back from their texts in order:
    ``conv_id``, ``window``, ``turns`` with ``role``, ``text`` and ``loss``."""
    pieces = F.slice(F.split("text", r"<\|turn\|>"), 2, F.greatest(F.size("turns"), F.lit(1)))
    marked = F.zip_with("turns", pieces, lambda t, piece: F.struct(
        unescaped(F.regexp_extract(piece, r"(?s)^((?:[^\\\n]|\\.)*)\n", 1)).alias("role"),
        unescaped(F.substring(F.col("text"), t["start"] + 1, t["end"] - t["start"])).alias("text"),
        t["loss"].alias("loss"), t["context"].alias("context")))
    return windows.select("conv_id", "window", F.filter(marked, lambda t: ~t["context"]).alias("turns"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    ``turns_sha256`` digests role, line feed, text, line feed of every turn; ``loss_sha256``
    and ``loss_chars`` the text under the loss mask; ``formatted_chars`` counts all texts.
    """
    joined = lambda turns: F.array_join(turns, "")
    per_window = windows.select("conv_id", "window", F.length("text").alias("chars")).groupBy("conv_id").agg(
        F.sum("chars").cast("long").alias("formatted_chars"))
    read = read_turns(windows).select(
        "conv_id", "window", F.size("turns").alias("n"),
        joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("said"),
        joined(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"])).alias("learnt"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"), F.array_sort(F.collect_list(F.struct("window", "said", "learnt"))).alias("parts"))
    said, learnt = joined(F.col("parts.said")), joined(F.col("parts.learnt"))
    return whole.join(per_window.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
