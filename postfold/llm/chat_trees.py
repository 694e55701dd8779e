"""Turn reply trees into training conversations.

Messages point to the message they answer. The best branch of every tree is found by
self-joins that double the distance covered each time, so a thread of a thousand replies
takes ten joins, and its messages are written in one chat template with the spans that a
model should learn to produce. Everything is a column expression or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postfold.workspace import Workspace

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates, cut after their first character: a backslash put
#: there makes them plain text. Any backslashes already there are kept, so it can be undone.
CONTROL = r"([<\[])(\\*)(\|im_start\||\|im_end\||/?s>|/?INST\]|\|endoftext\|)"
ESCAPED = r"([<\[])\\(\\*)(\|im_start\||\|im_end\||/?s>|/?INST\]|\|endoftext\|)"


def escape(text: Column) -> Column:
    """``text`` with no control string in it."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees, each turn answering the one before.

    Turns are taken in order of ``turn`` (null first); rows with the same turn follow one
    another by role and text, so repeated rows are kept. Every message scores 0.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return turns.select(
        F.col("conv_id").alias("tree"),
        node.alias("node"),
        F.when(node > 1, node - 1).alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0.0).alias("score"),
    )


def best_paths(messages: DataFrame) -> DataFrame:
    """The messages on the best root-to-leaf path of every tree, with ``depth`` counted from 1 at the root.

    ``messages`` has tree, node (unique in its tree), parent (null at a root), role, text and
    score. The path with the highest mean score wins, then the longest, then the smallest
    leaf. A message whose parent is missing is a root; of several roots in a tree the best
    path wins. Messages that answer each other in a circle reach no root and are left out.
    Messages with a null tree are one tree.
    """
    work = Workspace.new(messages.sparkSession, "reply_trees")
    # the tree is held in a struct, since joins match a null inside one
    nodes = work.stage(messages.select(F.struct("tree").alias("tree"), "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    known = nodes.select("tree", F.col("node").alias("parent"))
    # up: the message so many steps above, null beyond the root; total and depth cover the steps made
    linked = nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("up"))
    reach = nodes.join(linked, ["tree", "node"], "left").select("tree", "node", "up", F.col("score").alias("total"), F.lit(1).alias("depth"))
    levels = [work.stage(reach, "reach-0")]
    count = levels[0].count()
    while (1 << len(levels)) <= 2 * count and not levels[-1].where("up is not null").isEmpty():
        last = levels[-1]
        above = last.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("steps"))
        doubled = last.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth")
        )
        levels.append(work.stage(doubled, f"reach-{len(levels)}"))

    parents = nodes.where("parent is not null").select("tree", F.col("parent").alias("node"))
    leaves = levels[-1].where("up is null").join(parents, ["tree", "node"], "left_anti")
    rank = F.struct(F.col("total") / F.col("depth"), "depth", -F.col("node"))
    path = leaves.groupBy("tree").agg(F.max_by(F.struct("node", "depth"), rank).alias("leaf")).select("tree", "leaf.*")
    for k, level in enumerate(levels[:-1]):
        up = level.where("up is not null").select("tree", "node", "up")
        above = path.join(up, ["tree", "node"]).select("tree", F.col("up").alias("node"), (F.col("depth") - (1 << k)).alias("depth"))
        path = work.stage(path.unionByName(above), f"path-{k}")  # unstaged, the plan would double with every level
    return path.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).withColumn("tree", F.col("tree.tree"))


def format_conversations(path: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per tree: its messages (tree, depth, role, text) in the chat template.

    Returns tree, formatted and loss: the spans (start, chars), in code points from 0, of the
    texts whose role is ``learn``. Control strings inside roles and texts are escaped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))
    before = Window.partitionBy("tree").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        path.select("tree", "depth", "role", header.alias("header"), escape(text).alias("body"))
        .withColumn("piece", F.concat("header", "body", F.lit(CLOSE)))
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("header"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("depth", "piece", "role", "start", F.length("body").alias("chars"))))
    return pieces.groupBy("tree").agg(in_order.alias("turns")).select(
        "tree",
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == learn), lambda t: F.struct(t["start"].alias("start"), t["chars"].alias("chars"))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs written in a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring(F.substring_index(p, "\n", 1), len(OPEN) + 1, 1 << 30)).alias("role"),
            unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["chars"]))), "")
