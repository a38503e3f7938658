"""Dialogues as training texts from the view of each participant.

For every speaker the dialogue is written once with that speaker as the
assistant and all others as named users. Only the speaker's own turns are to be
learned; their places in the text are the loss mask. All work is in DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What opens and closes a turn; these strings inside a message get a space after their first character.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for mark in (OPEN, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
    return text


def speaker_views(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system: str = "system",
    part_turns: int = 64,
    context_turns: int = 16,
) -> DataFrame:
    """Every conversation once for each of its speakers, in parts of at most `part_turns` turns.

    A later part begins with its context: the conversation's first system turns and
    the last `context_turns` turns before the part. These are not to be learned.

    Turns go by number, then speaker and text; a missing number comes first.
    System turns stay as they are and are nobody's view. A turn without a speaker
    belongs to `unknown`, a null text is an empty message, repeated turns stay,
    and rows without a conversation id form one conversation. A conversation of
    system turns alone has no view. Other columns are ignored, and an empty table
    gives an empty result.

    Returns conv_id, speaker, part, n_turns, context and messages (role, name,
    content, learned), text (context and messages in chat markup) and learned
    (start and stop, in code points of text, of what the speaker says in the
    messages, with its closing mark).
    """
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("name"),
        _plain(F.col(text_col)).alias("content"),
    )
    block = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("block")
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "name", "content")) - 1
    parts = rows.select("*", block).withColumn("piece", F.floor(place / part_turns))
    parts = parts.groupBy("conv_id", "block", "piece").agg(F.array_sort(F.collect_list(F.struct("turn", "name", "content"))).alias("turns"))
    # What comes before a part; a struct makes a missing id a key like any other.
    parts = parts.withColumn("conv", F.struct("conv_id"))
    order = Window.partitionBy("conv").orderBy("block", "piece")
    tail = F.slice("turns", F.greatest(F.size("turns") - context_turns + 1, F.lit(1)), F.lit(context_turns))
    rules = F.filter("turns", lambda t: t["name"] == system)
    parts = parts.withColumns({"tail": tail, "rules": F.when(F.size(rules) > 0, rules)})
    parts = parts.withColumns({
        "recent": F.flatten(F.collect_list("tail").over(order.rowsBetween(-context_turns, -1))),
        "rules": F.coalesce(F.first("rules", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.slice("turns", 1, 0)),
    })
    parts = parts.withColumn("recent", F.slice("recent", F.greatest(F.size("recent") - context_turns + 1, F.lit(1)), F.lit(context_turns)))
    parts = parts.withColumn("before", F.concat(F.filter("rules", lambda t: ~F.array_contains("recent", t)), "recent"))
    speakers = rows.filter(F.col("name") != system).select(F.struct("conv_id").alias("conv"), F.col("name").alias("speaker")).distinct()
    views = parts.select("conv", "conv_id", "block", "piece", "turns", "before").join(speakers, "conv")

    def message(turn: Column, learn: bool = True) -> Column:
        own = turn["name"] == F.col("speaker")
        role = F.when(own, "assistant").when(turn["name"] == system, "system").otherwise("user")
        return F.struct(role.alias("role"), turn["name"].alias("name"), turn["content"].alias("content"), (own & learn).alias("learned"))

    def head(m: Column) -> Column:
        name = F.when(m["role"] == "user", F.concat(F.lit(" name="), _plain(m["name"]))).otherwise("")
        return F.concat(F.lit(OPEN), m["role"], name, F.lit("\n"))

    def length(m: Column) -> Column:
        return F.length(head(m)) + F.length(m["content"]) + len(CLOSE) + 1

    def span(m: Column, i: Column) -> Column:
        before = F.aggregate(F.slice("messages", F.lit(1), i), F.col("skipped"), lambda n, x: n + length(x))
        start = before + F.length(head(m))
        return F.struct(start.alias("start"), (start + F.length(m["content"]) + len(CLOSE)).alias("stop"), m["learned"].alias("own"))

    text = F.array_join(F.transform(F.concat("context", "messages"), lambda m: F.concat(head(m), m["content"], F.lit(CLOSE + "\n"))), "")
    learned = F.transform(F.filter(F.transform("messages", span), lambda s: s["own"]), lambda s: F.struct(s["start"], s["stop"]))
    views = views.withColumns({"messages": F.transform("turns", lambda t: message(t)), "context": F.transform("before", lambda t: message(t, False))})
    views = views.withColumn("skipped", F.aggregate("context", F.lit(0), lambda n, m: n + length(m)))
    part = F.struct("block", "piece").alias("part")
    return views.select("conv_id", "speaker", part, F.size("messages").alias("n_turns"), "context", "messages", text.alias("text"), learned.alias("learned"))


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return speaker_views(spark.read.parquet(f"{root}/conversations.parquet"))
