"""Conversations from reply trees: root-to-leaf paths, ranked and written in a chat template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.frames import saved

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"
# Where control strings of this and other common templates go on after their first character.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """``text`` with backslashes doubled and one put after the first character of each control string."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])" + CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given (empty for null)."""
    joined = F.regexp_replace(text, r"([<\[])\\" + CONTROL_TAIL, "$1")
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def reply_paths(nodes: DataFrame) -> DataFrame:
    """All root-to-leaf paths of reply trees, one row for each node of a path.

    ``nodes`` has ``tree``, ``node`` (unique in a tree, not null), ``parent`` and maybe more columns.  A
    null or unknown parent makes a root.  Returns ``tree``, ``leaf``, ``node`` and ``up``, the steps
    from the leaf.  Each self-join doubles the length of known paths, so a tree of depth d
    takes about log2(d) joins.  Links that form a cycle raise ``ValueError``.
    """
    links = nodes.select("tree", "node", "parent")
    known = links.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    same_tree = F.col("tree").eqNullSafe(F.col("t"))
    jumps = saved(links.join(known, same_tree & (F.col("parent") == F.col("n"))).select("tree", "node", F.col("n").alias("above")))
    parents = jumps.select(F.col("tree").alias("t"), F.col("above").alias("n"))
    leaves = links.join(parents, same_tree & (F.col("node") == F.col("n")), "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    step, limit = 1, nodes.count()
    while not jumps.isEmpty():
        if step > limit:
            raise ValueError("the reply links form a cycle")
        ahead = jumps.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("above").alias("a"))
        further = paths.join(ahead, same_tree & (F.col("node") == F.col("n"))).select("tree", "leaf", F.col("a").alias("node"), F.col("up") + step)
        paths = saved(paths.union(further))
        jumps = saved(jumps.join(ahead, same_tree & (F.col("above") == F.col("n"))).select("tree", "node", F.col("a").alias("above")))
        step *= 2
    return paths


def format_conversations(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each reply tree, each written as one conversation.

    ``nodes`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.  Paths rank by the sum of their
    nodes' scores (null counts as 0), then by leaf.  A null role or text counts as empty; other columns are not
    used.  Returns ``tree``, ``branch`` (from 1), ``turns`` and ``segments``, an array of ``content`` and
    ``loss``: joined, the contents are the conversation, and ``loss`` marks what the model learns from,
    the assistant's texts.  An empty table gives no conversation.
    """
    paths = reply_paths(nodes)
    value = nodes.select(
        F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text", F.coalesce("score", F.lit(0)).cast("double").alias("score")
    )
    full = paths.join(value, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
    turn = F.struct((-F.col("up")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), escape(F.col("text")).alias("text"))
    branch = full.groupBy("tree", "leaf").agg(F.sum("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("path"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(START), escape(t["role"]), F.lit(BODY))
        def segment(content: Column, loss: Column) -> Column:
            return F.struct(content.alias("content"), loss.alias("loss"))

        return F.array(
            segment(head, F.lit(False)), segment(t["text"], t["role"] == "assistant"), segment(F.lit(END + "\n"), F.lit(False))
        )

    return (
        branch.withColumn("branch", rank)
        .where(F.col("branch") <= branches)
        .select("tree", "branch", F.size("path").alias("turns"), F.flatten(F.transform("path", written)).alias("segments"))
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """``conversations`` with what their written form says: ``formatted``, ``said`` and ``learned``.

    ``formatted`` is the whole string, ``said`` an array of ``role`` and ``text`` parsed from it, and ``learned`` an array
    of the texts under the loss mask, all unescaped.
    """
    said = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda p: p != "")

    def turn(p: Column) -> Column:
        cut = F.split(p, r"<\|body\|>", 2)
        return F.struct(unescape(F.replace(cut[0], F.lit(START), F.lit(""))).alias("role"), unescape(cut[1]).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["content"]))
    whole = conversations.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["content"]), ""))
    return whole.withColumn("said", F.transform(said, turn)).withColumn("learned", learned)


def thread_rows(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees of one branch each.

    Every row replies to the row before it in the order of ``turn``; rows that repeat a turn follow each
    other by role and text, and null turns come first, so no row is lost.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text", F.lit(0).alias("score")).withColumn(
        "parent", F.col("node") - 1
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the written form of each conversation says, as counts and digests, one row for each ``conv_id``."""
    back = read_back(format_conversations(saved(thread_rows(turns))))
    line = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return back.select(
        F.col("tree").alias("conv_id"),
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
