"""Documents whose word n-grams overlap, found by signatures over parts of the n-gram domain."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.similar_texts import PERCENT, similar_groups
from cardiolens.llm.shingles import STEP, mixed

BAND = 1.5  # largest set of a size band over its smallest; more than 100 / PERCENT
SHARED = 12.0  # signatures that two sets at the very threshold share on average


@lru_cache(maxsize=None)
def partitions(band: int, size: int) -> tuple[int, int]:
    """Parts of the domain for a size band, and the signatures that a set of ``size`` needs there.

    A set and any larger one of the band that is linked to it differ in at most ``apart`` elements.  Each misses a given part with
    probability 1 - 1 / parts, so the signatures needed for ``SHARED`` untouched parts follow.  Larger sets have
    all the parts that smaller ones sign.
    """
    largest = math.ceil(BAND ** (band + 1))
    parts = max(3, -(-(2 * largest * (100 - PERCENT) // (100 + PERCENT)) // 2))
    apart = (size + min(largest, size * 100 // PERCENT)) * (100 - PERCENT) // (100 + PERCENT)
    return parts, math.ceil(SHARED / (1 - 1 / parts) ** apart)


def part_signatures(shingles: np.ndarray) -> np.ndarray:
    """One signature for each part of the domain in which the set has elements: the hash of what it has there.

    A set is signed in its own size band and, where larger sets that may link to it lie in the next, in that too.  Where a
    band has fewer parts than signatures are needed, the domain is cut in several ways.
    """
    size, out = len(shingles), []
    for band in sorted({int(math.log(s) / math.log(BAND) + 1e-9) for s in (size, size * 100 / PERCENT)}):
        parts, needed = partitions(band, size)
        for cut in range(-(-needed // parts)):
            moved = np.sort(mixed(shingles + STEP * np.uint64(cut))) if cut else shingles
            part = ((moved >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            end = int(np.searchsorted(part, needed - cut * parts))
            starts = np.flatnonzero(np.concatenate([[True], part[1:end] != part[: end - 1]])) if end else np.zeros(0, np.int64)
            if len(starts):
                place = part[starts] + np.uint64((band * 1000 + cut) << 32)
                out.append(mixed(np.add.reduceat(mixed(moved[:end]), starts) + mixed(place)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_shingles`` and ``component_id``, the smallest id reachable by links, its own included.

    Two documents are linked when their sets of five-word shingles share at least 75 percent of their union.  Texts without
    words are linked with nothing.  The text is left out, and other columns are carried along.
    """
    grouped = similar_groups(docs.drop("component_id"), part_signatures, text_col)
    least = grouped.where("group != 0").groupBy("group").agg(F.min(id_col).alias("component_id"))
    named = grouped.join(least, "group", "left").withColumn("component_id", F.coalesce("component_id", id_col))
    return named.drop("group")
