"""Exact duplicate texts, found by composable polynomial fingerprints and confirmed chunk by chunk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.frames import one_space, saved, text_slices, unused
from cardiolens.operators.lookup import sized_broadcast

PRIME = 2**31 - 1
BASES = (1_103_515_245, 48_271)  # two evaluation points, for 62 bits together
CHUNK = 4096  # bytes; 255 * PRIME * CHUNK stays below 2**53, so a chunk's sum is exact in float64
COMPARED = 1 << 16  # characters compared at once


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.int64)
    for i in range(1, count):
        out[i] = out[i - 1] * base % PRIME
    return out


_WITHIN = np.stack([_powers(b, CHUNK) for b in BASES], axis=1).astype(np.float64)
_SHIFT = [pow(b, CHUNK, PRIME) for b in BASES]


def combine(head: list[int], tail: list[int], head_bytes: int) -> list[int]:
    """Hashes of a text from those of its two parts: the tail's are shifted by the head's length."""
    return [(h + t * pow(b, head_bytes, PRIME)) % PRIME for h, t, b in zip(head, tail, BASES, strict=True)]


def part_hashes(data: np.ndarray) -> list[int]:
    """Hash per base of some bytes: one matrix product hashes all chunks, each is then shifted into place."""
    chunks = np.zeros((-(-len(data) // CHUNK), CHUNK))
    chunks.reshape(-1)[: len(data)] = data
    hashes = np.fmod(chunks @ _WITHIN, PRIME).astype(np.int64)
    out = []
    for shift, column in zip(_SHIFT, hashes.T.tolist(), strict=True):
        total = 0
        for h in reversed(column):
            total = (total * shift + h) % PRIME
        out.append(total)
    return out


def fingerprint(data: np.ndarray, part_bytes: int = 1 << 20) -> int:
    """62-bit polynomial fingerprint of UTF-8 bytes; any way to cut the text into parts gives the same value."""
    total = [0, 0]
    for start in range(0, len(data), part_bytes):
        total = combine(total, part_hashes(data[start : start + part_bytes]), start)
    return total[0] << 31 | total[1]


def text_fingerprint(text: Column, bits: int = 62) -> Column:
    """Column of fingerprints of ``text`` (null counts as empty), cut to ``bits`` bits."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        out = np.empty(len(texts), np.int64)
        for first, last, data, ends in text_slices(texts):
            for i in range(last - first):
                out[first + i] = fingerprint(data[ends[i] : ends[i + 1]])
        return pa.array(out & ((1 << bits) - 1))

    return prints(text)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 62) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when identical after each run of ASCII white space became one space; a
    null text counts as empty.  Adds ``keep_id`` (smallest id of the group), ``group_size`` and
    ``kept``, true for exactly one row of each group: that with the smallest id, of rows
    repeated under one id any one; null ids come last.  The text column is left out; all
    others are carried along.  Columns of ``docs`` named like an added one are replaced.

    Only fingerprints are grouped.  Texts travel only where a fingerprint repeats, cut
    into chunks that are compared with the same chunk of the group's first text.  Should
    different texts ever share a fingerprint, their rows are grouped by the text itself.
    """
    added = {"keep_id", "group_size", "kept"}
    carried = [c for c in docs.columns if c != text_col and c.lower() not in added]
    taken = docs.columns
    mark, size, row, exact = (unused(n, taken) for n in ("fingerprint", "bytes", "row", "exact"))
    norm = one_space(F.col(text_col))
    marks = [text_fingerprint(norm, bits).alias(mark), F.octet_length(norm).alias(size)]
    light = saved(docs.select(*carried, *marks).withColumn(row, F.monotonically_increasing_id()))

    def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = F.struct(F.col(id_col).isNull().alias("n"), F.col(id_col).alias("i"), F.col(row).alias("r"))
        groups = rows.groupBy(*keys).agg(F.min(order).alias("keep_id"), F.count("*").alias("group_size"))
        return (
            rows.join(groups, keys)
            .withColumn("kept", F.col(row) == F.col("keep_id.r"))
            .withColumn("keep_id", F.col("keep_id.i"))
            .select(*carried, "keep_id", "group_size", "kept")
        )

    mixed = saved(_mixed_fingerprints(docs, light, id_col, norm, marks, mark, size))
    if mixed.isEmpty():
        return grouped(light, [mark, size])
    texts = docs.select(*carried, *marks, norm.alias(exact)).join(mixed, [mark, size], "left_semi")
    texts = texts.withColumn(row, F.monotonically_increasing_id())
    return grouped(light.join(mixed, [mark, size], "left_anti"), [mark, size]).unionByName(
        grouped(saved(texts), [mark, size, exact])
    )


def _mixed_fingerprints(
    docs: DataFrame, light: DataFrame, id_col: str, norm: Column, marks: list[Column], mark: str, size: str
) -> DataFrame:
    """Fingerprints shared by texts that differ in some chunk."""
    repeated = light.groupBy(mark, size).agg(F.count("*").alias("n"), F.min(id_col).alias("first_id"))
    repeated = sized_broadcast(repeated.where("n > 1").drop("n"), 1_000_000)
    members = docs.select(F.col(id_col).alias("member_id"), norm.alias("body"), *marks).join(repeated, [mark, size])
    pieces = members.select(  # read twice below, and only repeated texts
        mark,
        size,
        F.col("member_id").eqNullSafe(F.col("first_id")).alias("first"),
        F.posexplode(F.regexp_extract_all("body", F.lit(f"(?s).{{1,{COMPARED}}}"), F.lit(0))).alias("no", "piece"),
    )
    pieces = saved(pieces)
    model = pieces.where("first").select(mark, size, "no", F.col("piece").alias("model")).dropDuplicates([mark, size, "no"])
    return pieces.join(model, [mark, size, "no"]).where("piece != model").select(mark, size).distinct()
