"""Conversations for training, cut out of trees of replies.

Messages point to the one they answer.  Self-joins that double their reach each
time sum up the scores from the root to every message, rank the branches of each
tree, and gather the messages of those chosen; a branch of any length takes a
number of joins that grows with its logarithm.  Each chosen branch becomes one
text in which turns are marked, and anything in a message that looks like a mark
is escaped so that it can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.graphs import saved

TURN, END = "<|turn|>", "<|end|>\n"
#: Strings that steer chat models; each gets a backslash after its first character.
CONTROL = r"(<|\[)(\\*)(\||/?s>|/?SYS>|/?INST\])"
ESCAPED = r"(<|\[)(\\*)\\(\||/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``restore`` gives it back exactly."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def restore(text: Column) -> Column:
    """The text that ``escape`` got."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def as_tree(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as trees with one branch each.

    Every row is a message that answers the one before it by turn; rows with the
    same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("id"),
                        "role", "text", F.lit(0.0).alias("score")).withColumn(
        "parent", F.when(F.col("id") > 1, F.col("id") - 1))


def same(left: DataFrame, right: DataFrame, own: str, other: str) -> Column:
    """Equal messages of the same tree, where a null tree is a tree of its own."""
    return left["tree"].eqNullSafe(right["tree"]) & (left[own] == right[other])


def reach_roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and total score of each message (tree, id, parent, score), and the steps up.

    Step number ``k`` has the message ``2**k`` above each message.  Messages that
    answer each other in a circle have no root and no depth.
    """
    known = nodes.select(F.col("tree").alias("t"), F.col("id").alias("i"))
    up = nodes.join(known, nodes["tree"].eqNullSafe(known["t"]) & (nodes["parent"] == known["i"]), "left").select(
        "tree", "id", F.col("i").alias("above"), "score", F.lit(1).cast("long").alias("depth"))
    steps = [saved(up, "reply-steps")]
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    for _ in range(int(longest).bit_length()):
        low, rooted = steps[-1].where("above is not null"), steps[-1].where("above is null")
        if low.isEmpty():
            break
        high = steps[-1].select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col("above").alias("next"),
                          F.col("score").alias("more"), F.col("depth").alias("further"))
        steps.append(saved(rooted.unionByName(
            low.join(high, low["tree"].eqNullSafe(high["t"]) & (low["above"] == high["i"]), "left").select(
                "tree", "id", F.col("next").alias("above"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"))), "reply-steps"))
    return steps[-1].where("above is null"), steps


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of each tree as texts: tree, branch, n_turns, text, learn.

    ``messages`` has tree, id, parent (null at a root), role, text and score; ids
    are unique within a tree.  Branches run from a root to a message without
    replies and rank by their mean score, the earliest last id first among
    equals.  A message whose parent is missing is a root; null scores count as 0,
    null roles and texts as empty.  ``learn`` holds the start and length, in
    characters, of each assistant message within ``text``.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    rooted, steps = reach_roots(nodes)
    parents = nodes.where("parent is not null").select(F.col("tree").alias("t"), F.col("parent").alias("p")).distinct()
    leaves = rooted.join(parents, rooted["tree"].eqNullSafe(parents["t"]) & (rooted["id"] == parents["p"]), "left_anti")
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("depth")), "id")
    chosen = leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
    path = saved(chosen.select("tree", "branch", "id", "depth"), "reply-paths")
    for number, step in enumerate(steps):
        above = step.select(F.col("tree").alias("t"), F.col("id").alias("i"), "above").where("above is not null")
        further = path.join(above, path["tree"].eqNullSafe(above["t"]) & (path["id"] == above["i"])).select(
            "tree", "branch", F.col("above").alias("id"), (F.col("depth") - (1 << number)).alias("depth"))
        path = saved(path.union(further), "reply-paths")

    words = messages.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.coalesce("role", F.lit("")).alias("role"),
                            escape(F.coalesce("text", F.lit(""))).alias("said"))
    turns = path.join(words, path["tree"].eqNullSafe(words["t"]) & (path["id"] == words["i"]))
    head = F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n"))
    before = Window.partitionBy("tree", "branch").orderBy("depth")
    turns = turns.select("tree", "branch", "depth", "role", F.concat(head, "said", F.lit(END)).alias("piece"),
                         F.length(head).alias("head"), F.length("said").alias("size"))
    turns = turns.withColumn("start", F.sum(F.length("piece")).over(before) - F.length("piece") + F.col("head"))
    learn = F.when(F.col("role") == "assistant", F.struct("start", "size"))
    return turns.groupBy("tree", "branch").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("depth", "piece"))), lambda one: one["piece"]), "").alias("text"),
        F.array_sort(F.collect_list(learn)).alias("learn"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, said)."""
    pieces = F.filter(F.split(text, r"<\|end\|>\n"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.regexp_extract(piece, r"^<\|turn\|>([^\n]*)\n", 1)).alias("role"),
        restore(F.regexp_replace(piece, r"^<\|turn\|>[^\n]*\n", "")).alias("said")))


def learned_text(text: Column, learn: Column) -> Column:
    """What the loss mask covers, without escapes, joined."""
    return F.array_join(F.transform(learn, lambda part: restore(F.substring(text, part["start"].cast("int") + 1, part["size"]))), "")
