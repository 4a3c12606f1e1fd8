"""Documents that hold benchmark items, also edited ones: shared n-gram seeds, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardiolens.llm.shingles import SIGNS, ngrams, text_words

SEED_WORDS = 4
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5
MIN_SCORE = 0.6  # of what the whole item would score
BLOCK_ITEMS = 50_000  # benchmark items searched for in one pass over the documents


@dataclass(frozen=True)
class Items:
    """Word hashes of benchmark items, and where in which item each seed lies, ordered by seed."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(rows: list) -> Items:
        words = [w for _, w in text_words(pa.array([r["text"] or "" for r in rows], pa.large_string()), SIGNS)]
        grams = [ngrams(w, SEED_WORDS) for w in words]
        seeds = np.concatenate([*grams, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(seeds, kind="stable")
        return Items([r["item_id"] for r in rows], words, seeds[order], item[order], place[order])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment (Smith-Waterman, linear gaps): its score, and where in ``passage`` it ends."""
    steps = GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.zeros(len(passage) + 1)
        row[1:] = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        np.maximum(row, above - GAP, out=row)
        np.maximum(row, 0, out=row)
        above = np.maximum.accumulate(row + steps) - steps  # gaps along the passage
        top = int(np.argmax(above))
        if above[top] > best:
            best, end = float(above[top]), top
    return best, end


def item_matches(words: np.ndarray, items: Items, min_score: float) -> Iterator[tuple[int, float, int]]:
    """Index, relative score and last word of every item that a text's words hold, wherever seeds of it lie.

    An alignment scores at most the item's words that its passage has at all, so passages with too few of them,
    as common phrases lead to, are left out before they are aligned.
    """
    grams = ngrams(words, SEED_WORDS)
    low, high = (np.searchsorted(items.seeds, grams, side=side) for side in ("left", "right"))
    found: dict[int, list[int]] = {}
    for at in np.flatnonzero(high > low).tolist():
        for k in range(low[at], high[at]):
            found.setdefault(int(items.item[k]), []).append(at - int(items.place[k]))
    for i, starts in found.items():
        item = items.words[i]
        slack = 2 + len(item) // 3
        best, last, end = 0.0, 0, -1
        windows: list[list[int]] = []
        for start in sorted(starts):
            low_end, high_end = max(start - slack, 0), min(start + len(item) + slack, len(words))
            if windows and low_end <= windows[-1][1]:
                windows[-1][1] = max(high_end, windows[-1][1])
            else:
                windows.append([low_end, high_end])
        for begin, stop in windows:
            if np.isin(item, words[begin:stop]).sum() / len(item) < min_score:
                continue
            score, end = align(item, words[begin:stop])
            if score > best:
                best, last = score, begin + end
        if best / (MATCH * len(item)) >= min_score:
            yield i, best / (MATCH * len(item)), last


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, whole or edited.

    Returns the id column, ``item_id``, ``score`` (the best local alignment over that of an unchanged copy) and ``last_word``, where in
    the document's words the alignment ends.  Words are compared without case (A-Z) and ASCII signs.  An item is aligned
    with every place that has a run of four of its words.  Rows repeated under one id and text match once each; null or
    empty texts and items match nothing, nor do items of fewer than four words.  The benchmark is read in blocks of ``BLOCK_ITEMS`` items, each searched for
    in all documents.
    """
    docs = docs.select(id_col, "text").where("text is not null")
    benchmark = benchmark.where("text is not null").select("item_id", "text").dropDuplicates()
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    schema = StructType([docs.schema[id_col], benchmark.schema["item_id"], *StructType.fromDDL("score double, last_word long").fields])
    out = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        out = out.union(_block_matches(docs, Items.of(rows), id_col, schema, min_score))
    return out


def _block_matches(docs: DataFrame, items: Items, id_col: str, schema: StructType, min_score: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, words in text_words(batch.column(1), SIGNS):
                matches = item_matches(words, shared.value, min_score)
                out.extend((i, shared.value.ids[k], value, last) for k, value, last in matches)
            at, *columns = zip(*out, strict=True) if out else ((), (), (), ())
            kinds = (batch.schema.field(2).type, pa.float64(), pa.int64())
            found = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *found], names=schema.names)

    typed = F.lit(None).cast(schema["item_id"].dataType).alias("item_id")
    return docs.select(id_col, "text", typed).mapInArrow(score, schema)
