"""Line blocks that a document shares with an earlier one, found by shared lines and aligned by patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.frames import saved, unused

BLANK = 0  # stands for every line without words, so that alignments know them
SPREAD = 64  # tasks over which the texts with one common line are dealt


def patience_matches(old: list, new: list) -> list[int]:
    """Indexes of ``new`` that a patience diff aligns with ``old``.

    Equal beginnings and ends are matched first, then lines that occur once on both sides, as the longest run in the
    same order; the stretches between them are treated alike.
    """
    out, todo = [], [(0, len(old), 0, len(new))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and old[a] == new[b]:
            out.append(b)
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append(b_end)
        if a == a_end or b == b_end:
            continue
        counts, others = Counter(old[a:a_end]), Counter(new[b:b_end])
        place = {line: i for i, line in enumerate(old[a:a_end], a) if counts[line] == 1}
        once = [(place[line], i) for i, line in enumerate(new[b:b_end], b) if others[line] == 1 and line in place]
        tails, ends, back = [], [], [-1] * len(once)
        for k, (i, _) in enumerate(once):
            at = bisect_left(tails, i)
            back[k] = ends[at - 1] if at else -1
            tails[at : at + 1], ends[at : at + 1] = [i], [k]
        k, stop = (ends[-1] if ends else -1), (a_end, b_end)
        while k >= 0:
            i, j = once[k]
            out.append(j)
            todo.append((i + 1, stop[0], j + 1, stop[1]))
            k, stop = back[k], (i, j)
        if ends:
            todo.append((a, stop[0], b, stop[1]))
    return sorted(out)


def common_blocks(old: list, new: list) -> list[int]:
    """Indexes of ``new`` in blocks that it shares with ``old``; blank lines at the edge of a block are not part of it."""
    at = patience_matches(old, new)
    for step in (1, -1):  # forwards, then backwards: a blank line stays where the line before it stays
        kept, last = [], None
        for i in at[::step]:
            if new[i] != BLANK or last == i - step:
                kept.append(i)
                last = i
        at = kept[::step]
    return at


def _aligned(old: pa.Array, new: pa.Array) -> pa.Array:
    pairs = zip(old.to_pylist(), new.to_pylist(), strict=True)
    return pa.array([common_blocks(a, b) for a, b in pairs], pa.list_(pa.int32()))


def _flags(indexes: pa.Array) -> pa.Array:
    """For each list of indexes, whether it has each index up to its last."""
    return pa.array([np.bincount(found.values) > 0 for found in indexes], pa.list_(pa.bool_()))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and more) without the line blocks that an earlier document has too.

    Adds ``n_lines`` and ``removed_lines``.  Earlier means a smaller id.  For each of its lines, a document is aligned with
    the first document that has this line, however many others share it.  Of equal texts, all but the first lose every line.
    Blank lines only go from within a block, so paragraphs around it stay apart.  Null texts and rows without an id stay
    as they are; rows repeated under one id count as one document.  Columns named like an added one are replaced.
    """
    docs = docs.drop("n_lines", "removed_lines")
    hashed = F.xxhash64("text").alias("text_hash")
    texts = docs.where("text is not null and doc_id is not null").select("doc_id", hashed, F.split("text", "\n").alias("lines"))
    line_hash = F.transform("lines", lambda line: F.when(F.trim(F.translate(line, "\t\r\f\v", "")) == "", BLANK).otherwise(F.xxhash64(line)))
    texts = saved(texts.select("doc_id", "text_hash", line_hash.alias("lines")))
    firsts = texts.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
    sequences = saved(texts.join(firsts, "text_hash").where("doc_id = first_id").dropDuplicates(["text_hash"]).drop("doc_id"))

    part = F.pmod("text_hash", F.lit(SPREAD)).alias("part")
    lines = sequences.select("text_hash", "first_id", part, F.explode(F.array_distinct("lines")).alias("line")).where(F.col("line") != BLANK)
    parts = lines.groupBy("line", "part").agg(F.count("*").alias("held"), F.min(F.struct("first_id", "text_hash")).alias("owner"))
    owners = parts.groupBy("line").agg(F.sum("held").alias("held"), F.min("owner").alias("owner")).where("held > 1").drop("held")
    shared = lines.join(parts.select("line", "part").join(owners, "line"), ["line", "part"])
    pairs = shared.select("text_hash", F.col("owner.text_hash").alias("old_hash")).where("text_hash != old_hash").distinct()

    old = sequences.select(F.col("text_hash").alias("old_hash"), F.col("lines").alias("old"))
    aligned = pairs.join(old, "old_hash").join(sequences.select("text_hash", "first_id", "lines"), "text_hash")
    align = F.arrow_udf(_aligned, "array<int>")
    blocks = aligned.select(F.col("first_id").alias("doc_id"), "text_hash", F.explode(align("old", "lines")).alias("at"))
    removed = blocks.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("removed"))
    removed = removed.withColumn("removed", F.arrow_udf(_flags, "array<boolean>")("removed"))
    copies = texts.join(firsts, "text_hash").where("doc_id != first_id").select("doc_id", "text_hash").distinct()
    cuts = saved(removed.unionByName(copies.withColumn("removed", F.array().cast("array<boolean>"))))  # empty: every line

    # One row for each document that loses lines, so no key is common, and texts are shuffled once at any size.
    key, removed, rest = (unused(name, docs.columns) for name in ("text_hash", "removed", "rest"))
    cuts = cuts.withColumnsRenamed({"text_hash": key, "removed": removed}).hint("merge")
    marked = docs.withColumn(key, F.xxhash64("text")).join(cuts, ["doc_id", key], "left")
    parts = F.split("text", "\n")
    stays = F.filter(parts, lambda _, i: ~F.coalesce(F.get(removed, i), F.lit(False)))
    stays = F.when(F.col(removed).isNull(), parts).when(F.size(removed) == 0, F.array().cast("array<string>")).otherwise(stays)
    cut = marked.withColumn(rest, stays).withColumn("n_lines", F.coalesce(F.size(parts), F.lit(0)))
    cut = cut.withColumn("removed_lines", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size(rest)))
    return cut.withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(rest, "\n"))).select(*docs.columns, "n_lines", "removed_lines")
