"""Conversations from reply trees, formatted for chat training.

Self-joins that double their reach give each message its root, its depth and the score of its branch.  The best branches
of each tree are followed back to the root and formatted as one conversation each.  The template marks every turn;
control strings inside a message are escaped so that they can be restored.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapulse.llm.common import stored

TURN, END = "<|im_start|>", "<|im_end|>\n"
#: What starts a control string of common chat templates: <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """One backslash more after the bracket of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def _role_in(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """(leaf, node, depth) for the messages on the `branches` best paths of each tree of `links` (id, parent, score).

    A path scores the sum of its messages; ties go to the smaller leaf id.  A message whose parent is not there is a
    root.  Messages that reply to each other in a ring have no root and belong to no path.
    """
    links = stored(links.distinct(), "replies")
    known = links.select(F.col("id").alias("up")).distinct()
    # First messages have no parent to look up; joined as well, they would all meet in one task.
    up = links.where("parent is not null").join(known, F.col("parent") == F.col("up"), "left").select("id", "up", "score")
    up = up.union(links.where("parent is null").select("id", "parent", "score"))
    reach = up.select("id", "up", F.lit(1).alias("depth"), F.coalesce("score", F.lit(0)).cast("double").alias("total"), F.col("id").alias("root"))
    reach, jumps = stored(reach, "reach"), []
    for _ in range(math.ceil(math.log2(max(2, links.count()))) + 1):
        below = reach.where("up is not null")
        if below.isEmpty():
            break
        jumps.append(below.select(F.col("id").alias("from"), F.col("up").alias("to")))
        both = below.alias("a").join(reach.alias("b"), F.col("a.up") == F.col("b.id"))
        both = both.select("a.id", "b.up", (F.col("a.depth") + F.col("b.depth")).alias("depth"), (F.col("a.total") + F.col("b.total")).alias("total"), "b.root")
        reach = stored(reach.where("up is null").union(both), "reach")
    rooted = reach.where("up is null")
    leaves = rooted.join(links.select("parent").distinct(), F.col("id") == F.col("parent"), "left_anti")
    rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("total"), "id"))
    path = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).select(F.col("id").alias("leaf"), F.col("id").alias("node"))
    for jump in reversed(jumps):
        path = stored(path, "path")
        path = path.union(path.join(jump, F.col("node") == F.col("from")).select("leaf", F.col("to").alias("node")))
    return path.join(rooted.select(F.col("id").alias("_id"), "depth"), F.col("node") == F.col("_id")).select("leaf", "node", "depth")


def format_conversations(messages: DataFrame, *, keep: list[str], branches: int = 1) -> DataFrame:
    """One row for each chosen path of `messages` (id, parent, score, role, text): `formatted` and its loss mask `loss`.

    `loss` lists start (from 0) and length, in characters, of each assistant text.  The columns `keep` come from the
    last message.  Missing roles and texts are empty.  Ids should be unique; repeated rows with one id all show, in
    order of role and text.  An empty table gives no conversation.
    """
    paths = best_paths(messages.select("id", "parent", "score"), branches)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = messages.select(F.struct(*keep).alias("kept"), "id", role.alias("role"), text.alias("raw"), F.concat(F.lit(TURN), _role_in(role), F.lit("\n")).alias("head"), escape(text).alias("body"))
    rows = turns.join(paths, F.col("id") == F.col("node"))
    size = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy("leaf").orderBy("depth", "role", "raw")
    rows = rows.withColumn("at", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size + F.length("head")).withColumn("n", F.row_number().over(order))
    mask = F.when(F.col("role") == "assistant", F.struct(F.col("at").alias("start"), F.length("body").alias("length")))
    made = rows.groupBy("leaf").agg(
        F.max_by("kept", "n").alias("kept"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", F.concat("head", "body", F.lit(END)).alias("turn")))), lambda x: x["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(mask)).alias("loss"),
    )
    return made.select("kept.*", "formatted", "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != "")
    head = F.length(F.lit(TURN))
    return F.transform(turns, lambda x: F.struct(
        _role_out(F.substring(x, head + 1, F.instr(x, "\n") - head - 1)).alias("role"), unescape(F.substring(x, F.instr(x, "\n") + 1, F.length(x))).alias("text")
    ))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) and digest what can be read back from the result.

    Each row replies to the one before it; rows of one turn follow by role and text, those without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rows = conversations.withColumn("n", F.row_number().over(order))
    name = lambda n: F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), n.cast("string"))
    messages = rows.select("conv_id", name(F.col("n")).alias("id"), F.when(F.col("n") > 1, name(F.col("n") - 1)).alias("parent"), F.lit(0).alias("score"), "role", "text")
    made = stored(format_conversations(messages, keep=["conv_id"]), "conversations").withColumn("turns", read_turns(F.col("formatted")))
    learned = F.array_join(F.transform("loss", lambda x: unescape(F.substring(F.col("formatted"), x["start"] + 1, x["length"]))), "")
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
