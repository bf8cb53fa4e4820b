"""Conversations for training from trees of replies.

Every message answers another one or opens a tree.  Each way from an opening
message to a message without answers is a conversation; the best-scored ways are
written as one text each, with marks around every turn, and as segments that say
which characters count for the training loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: First characters of strings that training or serving code may take for control
#: marks: this template's, and the usual ones of other templates.
CONTROL = r"<(?=\|)|<(?=/?s>)|<(?=/?<?SYS>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash follows the first character of
    each, and every backslash and every such character before one, so that
    ``unescape`` gets the very text back."""
    return F.regexp_replace(text, rf"(\\|[<\[](?=\\)|{CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def replies_by_turn(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """``(tree, message, parent, role, text, score)``: conversations in a row as trees
    with one branch.  Turns without a number come first; equal numbers are ordered
    by role and text."""
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return (turns.select(F.col(id_column).alias("tree"), F.col(turn_column).alias("turn"), "role", "text")
            .withColumn("message", F.row_number().over(order).cast("bigint"))
            .select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """``(tree, leaf, message, depth)``: the messages on the way to each leaf, the
    first at depth 0.

    Each round doubles the steps from every message to an ancestor and the length of
    all ways, so the number of self-joins grows with the logarithm of the longest
    way.  ``best`` keeps that many leaves of each tree: those with the highest mean
    score on their way, then the smallest.  A message whose parent is missing opens
    its way itself.  Messages that answer each other in a circle stand once on the
    ways that lead there, and have none of their own.
    """
    keys = messages.select("tree", "message", "parent")
    parents = keys.select("tree", F.col("message").alias("above"))
    jumps = materialize(keys.where("parent is not null and parent <> message").withColumnRenamed("parent", "above")
                        .join(parents, ["tree", "above"], "left_semi").select("tree", "message", "above"))
    answered = jumps.select("tree", F.col("above").alias("message"))
    ways = materialize(keys.join(answered, ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("up")))
    step = 1
    while True:
        further = ways.join(jumps, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), F.col("up") + step)
        further = materialize(further.join(ways, ["tree", "leaf", "message"], "left_anti"))
        if further.isEmpty():
            break
        ways, step = ways.union(further), 2 * step
        next_jumps = jumps.select("tree", F.col("message").alias("above"), F.col("above").alias("top"))
        jumps = materialize(jumps.join(next_jumps, ["tree", "above"]).select(
            "tree", "message", F.col("top").alias("above")))
    if best:
        scored = ways.join(messages.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf").agg(
            F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
        rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
        ways = ways.join(scored.withColumn("rank", rank).where(F.col("rank") <= best), ["tree", "leaf"], "left_semi")
    return ways.select("tree", "leaf", "message", "up")


def format_conversations(messages: DataFrame, best: int | None = 1, learned_role: str = "assistant") -> DataFrame:
    """``(tree, leaf, formatted, segments)`` of the ``best`` branches of every tree.

    ``formatted`` has ``<|turn|>role<|text|>text<|end|>`` for each message, with control
    strings in roles and texts escaped.  ``segments`` are its pieces in order, with
    ``loss`` true for the texts of ``learned_role``.  A null role or text is empty.
    ``messages`` has the columns of ``replies_by_turn``; repeated messages (the same tree
    and message) are kept once.
    """
    messages = messages.dropDuplicates(["tree", "message"])
    spoken = branches(messages, best).join(messages, ["tree", "message"])
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct((-F.col("up")).alias("place"), F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
                    escape(text).alias("text"), (role == learned_role).alias("loss"))
    turns = spoken.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["head"].alias("text"), F.lit(False).alias("loss")), F.struct(t["text"], t["loss"]),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return (turns.select("tree", "leaf", segments.alias("segments"))
            .select("tree", "leaf", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``struct<role, text>``."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
