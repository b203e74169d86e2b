"""Conversations from reply trees, formatted for training on the assistant's turns.

Messages form trees by reply. Self-joins that double their reach each time (parent,
grandparent, four up, ...) list the messages on every path from a root to a leaf,
so a long chain takes few rounds. Paths are ranked by score within their tree, and
each chosen one becomes one text:

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts are escaped with a backslash after their
"<", and existing escapes get one more, so reading back is exact. The loss mask is
a list of spans of the formatted text that hold the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.session import checkpointed

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """A role on one line: line breaks are written as a control string, which no escaped text holds."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("<|n|>"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up): every message `node` on the path from a root to each leaf, `up` steps above the leaf.

    `messages` has tree, node and parent; node is unique within its tree. A parent that is null, missing or not smaller
    than the node makes it a root, so no message replies to itself, however far round."""
    nodes = messages.select("tree", "node")
    links = messages.where("parent < node").select("tree", "node", "parent").join(
        nodes.withColumnRenamed("node", "parent"), ["tree", "parent"]).select("tree", "node", "parent")
    leaves = nodes.join(links.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    jumps = checkpointed(links.select("tree", "node", F.col("parent").alias("above")))
    paths, reach = checkpointed(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))), 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + reach).alias("up"))
        paths = checkpointed(paths.unionByName(further))
        jumps = checkpointed(jumps.join(jumps.select(
            "tree", F.col("node").alias("above"), F.col("above").alias("top")), ["tree", "above"]).select(
            "tree", "node", F.col("top").alias("above")))
        reach *= 2
    return paths


def formatted_chats(messages: DataFrame, best: int = 1) -> DataFrame:
    """(tree, leaf, score, formatted, loss_spans) for the `best` paths of every tree.

    `messages` has tree, node, parent, role, text and score. A path's score is the mean of its messages' scores; ties go
    to the smaller leaf. Null roles and texts are empty, null scores 0. loss_spans are structs of start and length in
    code points of `formatted`, one for each assistant turn, in order."""
    paths = reply_paths(messages)
    told = messages.select(
        "tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    ranked = paths.join(told.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))).where(
        F.col("rank") <= best)
    chosen = paths.join(ranked.drop("rank"), ["tree", "leaf"])
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    turn = F.struct((-F.col("up")).alias("place"), head.alias("head"), escaped(F.col("text")).alias("body"),
                    (F.col("role") == "assistant").alias("learned"))
    turns = chosen.join(told.drop("score"), ["tree", "node"]).groupBy("tree", "leaf", "score").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["head"])
        span = F.struct(start.alias("start"), F.length(t["body"]).alias("length"))
        return F.struct((start + F.length(t["body"]) + len(END)).alias("at"), F.when(
            t["learned"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return turns.select(
        "tree", "leaf", "score",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", begin, step, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (structs of role and text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            unescaped(F.replace(F.substring(role, len(START) + 1, F.length(role)), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            unescaped(F.substring(part, F.length(role) + 2, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The assistant's words: all text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_chats(conversations: DataFrame) -> DataFrame:
    """Format plain conversations (conv_id, turn, role, text) and read them back: one row for each conv_id; rows with a
    null conv_id are one conversation too.

    Each row replies to the one before it by turn; a null turn comes first, and rows of one turn go by role and text.
    turns_sha256 digests role and text of every turn, loss_sha256 the assistant's texts."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = checkpointed(conversations.select(
        F.struct("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text",
        F.lit(0.0).alias("score"))).withColumn("parent", F.col("node") - 1)
    chats = formatted_chats(messages).withColumns({
        "turns": read_turns(F.col("formatted")), "learned": read_learned(F.col("formatted"), F.col("loss_spans"))})
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        F.col("tree.conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
