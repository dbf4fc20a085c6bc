"""Conversations from reply trees.

Every leaf of a reply tree ends one possible conversation: the path from the root to it.
Paths are found by joins of the messages with themselves that double the distance covered each
time, so a thread of a thousand replies needs ten joins. The best paths of each tree are then
formatted as chat text with a mask over what the model shall learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.storage import stored

START, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Where a control string may begin, in this template or in other common ones; a backslash goes
#: after the first character.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """The text without any control string; ``unescaped`` restores it."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def best_paths(messages: DataFrame, keep: int | None = 1) -> DataFrame:
    """Rows (tree, leaf, node, depth) of the ``keep`` best root-to-leaf paths of each tree.

    ``messages`` has tree, node, parent and score, with distinct (tree, node) and no parent that
    is not smaller than its reply. A path is worth the mean score of its messages; ties go to
    the smaller leaf. ``None`` keeps all paths. Depth counts from 0 at the root.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    jump = stored(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).alias("hops"),
        F.coalesce("score", F.lit(0.0)).alias("total")), "reply-jumps")
    jumps = []
    while not (further := jump.filter("up is not null")).isEmpty():
        jumps.append(further.select("tree", "node", "up"))
        above = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                            F.col("hops").alias("more"), F.col("total").alias("added"))
        jump = stored(jump.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total")), "reply-jumps")
    replied = messages.select("tree", F.col("parent").alias("node")).distinct()
    paths = jump.join(replied, ["tree", "node"], "left_anti").withColumn("leaf", F.col("node"))
    if keep is not None:
        order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("hops")), "leaf")
        paths = paths.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
    paths = paths.select("tree", "leaf", "node", (F.col("hops") - 1).alias("depth"))
    for power in reversed(range(len(jumps))):  # each ancestor is met once: by its distance's bits
        higher = F.when(F.col("up").isNotNull(), F.struct(
            F.col("up").alias("node"), (F.col("depth") - 2 ** power).alias("depth")))
        paths = (paths.join(jumps[power], ["tree", "node"], "left")
                 .select("tree", "leaf", F.explode(F.array_compact(
                     F.array(F.struct("node", "depth"), higher))).alias("at"))
                 .select("tree", "leaf", "at.*"))
    return paths


def format_paths(messages: DataFrame, paths: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per path: tree, leaf, text, and learn, the (start, length) in code points of every
    message of ``learn_role`` in the text."""
    turn = F.concat(F.lit(START), escaped(F.coalesce("role", F.lit(""))), F.lit(SAYS),
                    escaped(F.coalesce("text", F.lit(""))), F.lit(END))
    head = F.length(escaped(F.coalesce("role", F.lit("")))) + len(START) + len(SAYS)
    earlier = (Window.partitionBy("tree", "leaf").orderBy("depth")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (paths.join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
              .select("tree", "leaf", "depth", "role", turn.alias("turn"), head.alias("head"))
              .withColumn("before", F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0))))
    spans = F.filter("turns", lambda x: x["learn"])
    return (placed.groupBy("tree", "leaf")
            .agg(F.array_sort(F.collect_list(F.struct(
                "depth", "turn", (F.col("before") + F.col("head")).alias("start"),
                (F.length("turn") - F.col("head") - len(END)).alias("length"),
                F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn"))))
                .alias("turns"))
            .select("tree", "leaf", F.array_join("turns.turn", "").alias("text"),
                    F.transform(spans, lambda x: F.struct(x["start"], x["length"])).alias("learn")))


def read_turns(text: Column) -> Column:
    """The messages of a formatted conversation as an array of (role, text)."""
    parts = F.split(text, r"<\|turn\|>")
    turns = F.slice(parts, 2, F.size(parts))
    return F.transform(turns, lambda turn: F.struct(
        unescaped(F.substring_index(turn, SAYS, 1)).alias("role"),
        unescaped(F.regexp_replace(turn, r"(?s)^.*?<\|says\|>|<\|end\|>$", "")).alias("text")))


def learned_text(text: Column, learn: Column) -> Column:
    """All text under the mask, restored, with nothing between the messages."""
    return unescaped(F.array_join(F.transform(
        learn, lambda x: F.substring(text, (x["start"] + 1).cast("int"), x["length"].cast("int"))),
        ""))


def format_reply_trees(messages: DataFrame, keep: int | None = 1,
                       learn_role: str = "assistant") -> DataFrame:
    """The best conversations of reply trees: tree, leaf, text and learn, as ``format_paths``.

    ``messages`` has tree, node, parent, role, text and score; other columns are ignored. Nodes
    are numbered as they were written: a parent that is unknown or not smaller than its reply is
    not followed, and the reply then starts a tree of its own within the tree's conversations.
    Null roles and texts count as empty, null scores as 0, a null node as the smallest number;
    null trees are one tree. Of rows that repeat a (tree, node) the smallest one stays. An empty
    table gives no rows.
    """
    one = F.min(F.struct("parent", "role", "text", "score"))
    node = F.coalesce(F.col("node").cast("long"), F.lit(-2 ** 63))
    messages = stored(
        messages.groupBy(F.struct("tree").alias("tree"), node.alias("node")).agg(one.alias("m"))
        .select("tree", "node", F.when(F.col("m.parent") < F.col("node"), F.col("m.parent"))
                .cast("long").alias("parent"), "m.role", "m.text",
                F.col("m.score").cast("double").alias("score")), "reply-messages")
    return (format_paths(messages, best_paths(messages, keep), learn_role)
            .select("tree.tree", "leaf", "text", "learn"))
