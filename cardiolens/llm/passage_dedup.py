"""Passages that repeat across documents, found by MinHash signatures and removed but for their first place.

Repeated passages mostly lie inside longer paragraphs: units of 25 words start and end at words whose shingle has the
smallest hash around, which cuts a passage the same way wherever it stands.  Whole paragraphs are units too, as one changed word
is much in 25 words, but little in a paragraph.  Under each signature, a unit is compared with two others first; then all that still
lie in different components are compared.

Two matching units of 25 words have a run of at least 18 shingles in common, as one word changed inside costs five.  So the
signatures of their runs of that length suffice, and neighbouring runs mostly have the same one.  Paragraphs have one for each band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.components import connected_components
from cardiolens.llm.frames import saved
from cardiolens.llm.shingles import STEP, distinct, mixed, ngrams, text_lines, text_words
from cardiolens.llm.similar_texts import links_apart, open_members
from cardiolens.operators.lookup import sized_broadcast

SHINGLE = 5
UNIT = 25  # words; a repeated run of twice as many holds a whole unit wherever it begins
INNER = UNIT - SHINGLE + 1  # shingles of a unit
BANDS, ROWS = 5, 2  # two paragraphs that share 75 percent meet with a chance of 98 percent: 1 - (1 - 0.75**2)**5
PERCENT = 75
RUN = -(-2 * INNER * PERCENT // (100 + PERCENT))  # shingles that two matching units share at least
SEED = 4  # shingles in a row, the least of a run being its signature


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def unit_starts(grams: np.ndarray) -> np.ndarray:
    """First shingles of a text's units: those that begin and those that end at a local minimum."""
    if len(grams) < INNER:
        return np.zeros(0, np.int64)
    edge = np.zeros(INNER - 1, np.uint64)
    low = np.concatenate([edge, _lowest(grams, INNER), edge])
    anchors = np.flatnonzero(~_lowest(~low, INNER) == grams)  # the least of some INNER shingles in a row
    starts = np.concatenate([anchors, anchors - INNER + 1])
    return np.unique(starts[(starts >= 0) & (starts <= len(grams) - INNER)])


def paragraphs(count: int, feeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First shingle and number of shingles of each line with at least ``UNIT`` of a text's ``count`` words."""
    edges = np.concatenate([[0], feeds, [count]])
    long = np.diff(edges) >= UNIT
    return edges[:-1][long], np.diff(edges)[long] - SHINGLE + 1


def run_signatures(grams: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of a unit and signature, for the different signatures of each unit's runs of ``RUN`` shingles."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _lowest(ngrams(grams, SEED), RUN - SEED + 1)
    runs = sizes - RUN + 1
    unit = np.repeat(np.arange(len(starts)), runs)
    found = least[np.arange(len(unit)) + np.repeat(starts - np.cumsum(runs) + runs, runs)]
    new = np.ones(len(unit), bool)
    new[1:] = (unit[1:] != unit[:-1]) | (found[1:] != found[:-1])
    return unit[new], mixed(found[new])


def band_signatures(grams: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Signatures of whole paragraphs, one row a band: each hashes the minima of the shingles under its own functions."""
    out = np.empty((BANDS, len(starts)), np.uint64)
    spans = np.stack([starts, starts + sizes], axis=1).ravel()
    for band in range(BANDS if len(starts) else 0):
        total = np.full(len(starts), band + 1, np.uint64)
        for row in range(ROWS):
            hashes = mixed(grams ^ np.uint64((band * ROWS + row + 1) * 0x9E3779B9))
            total = total * STEP + np.minimum.reduceat(np.append(hashes, hashes[-1]), spans)[::2]
        out[band] = mixed(total)
    return out


def unit_signatures(grams: np.ndarray, starts: np.ndarray, lines: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and signature of units, then of paragraphs; those short enough to match a unit are signed as both."""
    short = np.flatnonzero(sizes * PERCENT <= INNER * 100)
    among = np.concatenate([np.arange(len(starts)), len(starts) + short])
    unit, found = run_signatures(grams, np.concatenate([starts, lines[short]]), np.concatenate([np.full(len(starts), INNER), sizes[short]]))
    whole = np.tile(len(starts) + np.arange(len(lines)), BANDS)
    return np.concatenate([among[unit], whole]), np.concatenate([found, band_signatures(grams, lines, sizes).ravel()])


def unit_keys(grams: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each unit's shingles, whatever their order."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams))])
    return mixed(sums[starts + sizes] - sums[starts])


def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether each two units share enough of their distinct shingles."""
    out = []
    for x, y in zip(left, right, strict=True):
        x, y = (set(np.frombuffer(v.as_buffer(), np.uint32).tolist()) for v in (x, y))
        out.append(100 * len(x & y) >= PERCENT * len(x | y))
    return pa.array(out, pa.bool_())


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages to remove: ``doc_id``, ``keep_id`` (the document where the passage stays), ``first_word`` and ``words``.

    Units are runs of 25 words, and whole lines of at least as many.  Two units match when their sets of five-word shingles (A-Z as a-z) share at least 75 percent of their union; matching units form
    components, and each component stays in its smallest document.  Overlapping units of a document become one passage.  In
    documents with equal texts, the whole text of all but the first is such a passage.  Texts under 25 words have none, nor do nulls.
    A repeat inside one document counts only where another document has it too.
    """
    schema = "text_hash long, words int, band long, unit long, start int"  # what rows of a text have in common comes first, which compresses well
    hashed = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"))

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            texts, rows = batch.column(0).to_pylist(), []
            for i, words, feeds in text_lines(batch.column(1)):
                if len(words) >= UNIT and texts[i] not in seen:
                    seen.add(texts[i])
                    grams = ngrams(words, SHINGLE)
                    starts = unit_starts(grams)
                    lines, long = paragraphs(len(words), feeds)
                    unit, signed = unit_signatures(grams, starts, lines, long)
                    starts, sizes = np.concatenate([starts, lines]), np.concatenate([np.full(len(starts), INNER), long])
                    keys = unit_keys(grams, starts, sizes)
                    rows.append((signed, *(c[unit] for c in (keys, np.full(len(keys), texts[i]), starts, sizes + SHINGLE - 1))))
            if rows:
                bands, keys, held, starts, sizes = (np.concatenate(c) for c in zip(*rows, strict=True))
                columns = [held, sizes.astype(np.int32), bands.view(np.int64), keys.view(np.int64), starts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_hash", "words", "band", "unit", "start"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if not columns:
            return
        text, words, band, unit, start = (np.concatenate(c) for c in zip(*columns, strict=True))
        order = np.lexsort((start, text, unit, band))
        band, unit, text, start, words = (c[order] for c in (band, unit, text, start, words))
        new = np.concatenate([[True], band[1:] != band[:-1]])
        group = np.cumsum(new) - 1
        first = np.flatnonzero(new)[group]
        shared = np.bincount(group, text != text[first])[group] > 0  # units whose band several texts have
        before = np.maximum(np.arange(len(band)) - 1, 0)
        other = [np.where((band[to] == band) & (unit[to] != unit), unit[to], 0)[shared] for to in (first, before)]
        kinds = np.bincount(group, new | np.concatenate([[True], unit[1:] != unit[:-1]]))[group]
        large = pa.array(band[shared], mask=kinds[shared] <= 3)  # of up to three different units, all pairs are in ``other``
        found = [unit[shared], text[shared], start[shared], words[shared], *other]
        for i in range(0, len(found[0]), 100_000):
            rows = [*(pa.array(c[i : i + 100_000]) for c in found), large[i : i + 100_000]]
            yield pa.RecordBatch.from_arrays(rows, names=["unit", "text_hash", "start", "words", "u1", "u2", "large"])

    units = hashed.select("text_hash", "text").mapInArrow(banded, schema)
    met = saved(units.repartition("band").mapInArrow(linked, "unit long, text_hash long, start int, words int, u1 long, u2 long, large long"))
    pairs = met.select("unit", F.explode(F.array("u1", "u2")).alias("other")).where("other != 0").distinct()
    pairs = saved(pairs.select(F.least("unit", "other").alias("a"), F.greatest("unit", "other").alias("b")).distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, bodies = [], []
            for i, words in text_words(batch.column(0)):
                short = (ngrams(words, SHINGLE) >> np.uint64(32)).astype(np.uint32)
                for place in batch.column(1)[i].as_py():
                    units.append(place["unit"])
                    bodies.append(distinct(short[place["start"] : place["start"] + place["words"] - SHINGLE + 1]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(units, pa.int64()), pa.array(bodies, pa.binary())], names=["unit", "body"])

    asked = pairs.select("a").union(pairs.select("b")).distinct().toDF("unit")
    places = met.join(asked, "unit").groupBy("unit").agg(F.min(F.struct("text_hash", "start", "words")).alias("at")).select("unit", "at.*")
    wanted = saved(places.groupBy("text_hash").agg(F.collect_list(F.struct("unit", "start", "words")).alias("places")))
    holders = hashed.join(sized_broadcast(wanted.select("text_hash"), 1_000_000), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    bodies = saved(holders.join(wanted, "text_hash").select("text", "places").mapInArrow(cut, "unit long, body binary"))
    same = F.arrow_udf(_jaccard, "boolean")

    def matching(pairs: DataFrame) -> DataFrame:
        return pairs.join(bodies.toDF("a", "x"), "a").join(bodies.toDF("b", "y"), "b").where(same("x", "y")).select("a", "b")

    groups = connected_components(matching(pairs))
    members = met.where("large is not null").select(F.col("large").alias("signature"), F.col("unit").alias("node")).distinct()
    members = members.join(bodies.select(F.col("unit").alias("node"), (F.octet_length("body") / 4).cast("int").alias("size")), "node")
    placed = open_members(members, groups)
    rest = saved(links_apart(placed, bodies.toDF("node", "body")))
    if not rest.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(rest))

    owners = saved(hashed.select("text_hash", "doc_id", F.size(F.split("text", r"[\x20\x09-\x0D]+")).alias("words")))
    firsts = owners.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = met.select("unit", "text_hash", "start", "words").distinct().join(firsts, "text_hash")
    nodes = nodes.join(groups.withColumnRenamed("node", "unit"), "unit", "left")
    nodes = saved(nodes.select(F.coalesce("root", "unit").alias("root"), "first_id", "start", "words"))
    keeps = nodes.groupBy("root").agg(F.min("first_id").alias("keep_id"))
    repeats = nodes.join(keeps, "root").where("first_id != keep_id").select("first_id", "keep_id", "start", "words")
    copies = owners.join(firsts.where("copies > 1"), "text_hash").where(f"doc_id != first_id and words >= {UNIT}")
    copies = copies.select("doc_id", F.col("first_id").alias("keep_id"), F.lit(0).alias("first_word"), "words")
    return _merged(repeats).unionByName(copies)


def _merged(units: DataFrame) -> DataFrame:
    """Overlapping or touching units of a document as one passage, which stays in the smallest of their documents."""
    order = Window.partitionBy("first_id").orderBy("start", "words")
    end = F.col("start") + F.col("words")
    begins = F.col("start") > F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    passages = units.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(order))
    found = passages.groupBy(F.col("first_id").alias("doc_id"), "passage").agg(
        F.min("keep_id").alias("keep_id"), F.min("start").alias("first_word"), (F.max(end) - F.min("start")).alias("words")
    )
    return found.drop("passage")
