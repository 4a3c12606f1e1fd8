"""Shards of nearly equal size, by range partitioning at sampled splitters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.frames import saved, unused

TIE_BITS = 20  # low bits of a sort key: they part rows of equal texts
RANGE_ROWS = 200_000  # rows aimed at in a range; each range is ordered by one task
SAMPLES_PER_RANGE = 64


def _range_of(key: Column, splitters: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def find(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return find(key)


def _splitters(rows: DataFrame, key: str, size: str, total: int, ranges: int) -> np.ndarray:
    """Quantiles of keys drawn in proportion to size.

    A row is drawn when its own hash falls below its share, so a rerun draws the same rows.
    A splitter is moved to the start of its text's keys unless that text fills whole
    ranges by itself; such a text is cut at several of its rows.
    """
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit("draw")), 11) / float(1 << 53)
    share = F.col(size) * float(ranges * SAMPLES_PER_RANGE) / float(total)
    drawn = np.sort([r[0] for r in rows.where(draw < share).select(key).collect()]).astype(np.int64)
    if not len(drawn):
        return drawn
    cuts = drawn[np.arange(1, ranges) * len(drawn) // ranges]
    texts, counts = np.unique(cuts >> TIE_BITS, return_counts=True)
    single = np.isin(cuts >> TIE_BITS, texts[counts == 1])
    return np.unique(np.where(single, cuts >> TIE_BITS << TIE_BITS, cuts))


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with a shard from 0 to ``shards`` - 1, so that shards hold nearly equal bytes.

    Adds ``size`` (UTF-8 bytes of the text plus 1; null counts as empty), ``shard`` and ``slot``,
    the row's place in its shard, gapless from 0.  The text is left out, other columns are carried
    along, and those named like an added one are replaced.

    Rows are ordered by a hash of their text and cut into ranges at sampled splitters; a row's
    shard follows from the bytes before it.  Equal texts thus stay together, except in a group
    of more than a hundredth of a shard, which may be cut.  Shards differ by about one
    document or one such small group.  An empty table gives an empty result.
    """
    added = {"size", "shard", "slot"}
    carried = [c for c in docs.columns if c != text_col and c.lower() not in added]
    key, row, part, start, group = (unused(n, docs.columns) for n in ("key", "row", "part", "start", "group"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    tie = F.xxhash64(id_col).bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    hashed = F.xxhash64(text).bitwiseAND(F.lit(-1 << TIE_BITS))
    rows = docs.select(*carried, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), hashed.bitwiseOR(tie).alias(key))
    rows = saved(rows.withColumn(row, F.monotonically_increasing_id()))

    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(4 * shards, -(-count // RANGE_ROWS))
    splitters = _splitters(rows, key, "size", total, ranges)
    rows = rows.withColumn(part, _range_of(F.col(key), splitters))

    sums = rows.groupBy(part).agg(F.sum("size").alias("b"), F.count("*").alias("n")).orderBy(part).collect()
    before, offsets = [0, 0], []
    for r in sums:  # one row for each range
        offsets.append((r[0], before[0], before[1]))
        before = [before[0] + r["b"], before[1] + r["n"]]
    bytes_before, rows_before = unused("bytes_before", docs.columns), unused("rows_before", docs.columns)
    offsets = docs.sparkSession.createDataFrame(offsets, f"`{part}` int, `{bytes_before}` long, `{rows_before}` long")

    ordered = Window.partitionBy(part).orderBy(key, row)
    same_text = Window.partitionBy(part, group)
    middle = F.col(start) + F.col("size") / 2
    group_bytes, group_start = F.sum("size").over(same_text), F.min(start).over(same_text)
    whole = group_bytes * 100 * shards <= total
    place = F.when(whole, group_start + group_bytes / 2).otherwise(middle)
    placed = (
        rows.join(F.broadcast(offsets), part)
        .withColumn(start, F.col(bytes_before) + F.sum("size").over(ordered) - F.col("size"))
        .withColumn(row, F.col(rows_before) + F.row_number().over(ordered) - 1)
        .withColumn(group, F.shiftright(key, TIE_BITS))
        .withColumn("shard", F.least(F.floor(place * shards / total), F.lit(shards - 1)).cast("int"))
        .select(*carried, "size", "shard", row)
    )
    placed = saved(placed)
    first = placed.groupBy("shard").agg(F.min(row).alias(start))
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col(row) - F.col(start)).select(*carried, "size", "shard", "slot")
