"""Links between texts whose word shingles overlap, whatever signatures propose the candidates.

Equal sets are joined to one node first.  Each node's signatures are shuffled; texts that share one are
compared exactly, and linked texts end in one component.  Where many texts share a signature, each is compared with
one of them first, which joins near copies; then all texts that still lie in different components are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.components import connected_components
from cardiolens.llm.frames import saved, unused
from cardiolens.llm.shingles import STEP, distinct, mixed, ngrams, text_words
from cardiolens.operators.lookup import sized_broadcast

WORDS = 5
PERCENT = 75
SKETCH = 192  # smallest shingle hashes that a first estimate compares
FULL_GROUP = 8  # up to so many texts under one signature, all are compared with each other at once
BITS = 2048  # of the odd sketch by which texts of a large group are compared
BLOCK = 1000  # texts of a large group that one task holds against as many others
ELEMENTS = 1_000_000  # of all sets in such a block, about

Signatures = Callable[[np.ndarray], np.ndarray]


def set_key(shingles: np.ndarray) -> int:
    """One hash of a whole set of distinct shingle hashes, never 0 for a set that has any."""
    if not len(shingles):
        return 0
    return int(mixed(np.array([mixed(shingles).sum() + STEP * np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) or 1


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    with np.errstate(over="ignore"):
        for i, words in text_words(texts):
            yield i, distinct(ngrams(words, WORDS))


def candidate_pairs(items: DataFrame, text_col: str, signatures: Signatures) -> DataFrame:
    """``a`` and ``b``, set keys of texts that share a signature and may overlap enough; each pair once.

    ``shared`` and ``size`` are null in these rows.  For every text of a group too large to pair at once, a row has its key as ``a``,
    the group's smallest key as ``b``, the signature as ``shared`` and its set's size.
    """
    kinds = "signature long, node long, size int"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of copies that one task meets, one is signed
        for batch in batches:
            out, nodes, sizes = [], [], []
            for _, shingles in _sets(batch.column(0)):
                key = set_key(shingles)
                if key and key not in seen:
                    seen.add(key)
                    out.append(signatures(shingles))
                    nodes.append(np.full(len(out[-1]), key))
                    sizes.append(np.full(len(out[-1]), len(shingles), np.int32))
                if out and (len(out) == 5000):
                    yield _batch(np.concatenate(out).view(np.int64), np.concatenate(nodes), np.concatenate(sizes))
                    out, nodes, sizes = [], [], []
            if out:
                yield _batch(np.concatenate(out).view(np.int64), np.concatenate(nodes), np.concatenate(sizes))

    def _batch(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["signature", "node", "size"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if not columns:
            return
        signature, node, size = (np.concatenate(c) for c in zip(*columns, strict=True))
        order = np.lexsort((node, signature))
        signature, node, size = signature[order], node[order], size[order]
        new = np.concatenate([[True], (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])])
        signature, node, size = signature[new], node[new], size[new]
        starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
        counts = np.diff(np.append(starts, len(signature)))
        large = np.flatnonzero(np.repeat(counts > FULL_GROUP, counts))
        first = np.repeat(node[starts], counts)
        for at in range(0, len(large), 100_000):
            rows = large[at : at + 100_000]
            yield _pairs(node[rows], first[rows], pa.array(signature[rows]), pa.array(size[rows]))
        for count in range(2, FULL_GROUP + 1):
            left, right = np.triu_indices(count, 1)
            groups = starts[counts == count]
            for at in range(0, len(groups), 10_000):
                a, b = ((groups[at : at + 10_000, None] + side).ravel() for side in (left, right))
                near = np.minimum(size[a], size[b]) * 100 >= PERCENT * np.maximum(size[a], size[b])
                pairs = np.unique(np.stack([node[a[near]], node[b[near]]], axis=1).view([("a", np.int64), ("b", np.int64)]))
                yield _pairs(pairs["a"], pairs["b"], pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.int32()))

    def _pairs(a: np.ndarray, b: np.ndarray, shared: pa.Array, size: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), shared, size], names=["a", "b", "shared", "size"])

    signed = items.select(text_col).where(F.col(text_col).isNotNull()).mapInArrow(sign, kinds)
    return signed.repartition("signature").mapInArrow(pair, "a long, b long, shared long, size int").distinct()


def odd_sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of the set's elements falls on each of ``BITS`` places.

    Elements of both sets cancel out, so two sketches differ in at most as many bits as the sets differ in elements.
    """
    places = np.bincount(shingles % BITS, minlength=BITS)
    return np.packbits((places & 1).astype(np.uint8)).tobytes()


def _texts_of(items: DataFrame, light: DataFrame, nodes: DataFrame, text_col: str) -> DataFrame:
    """The texts of ``nodes``, of which equal sets may have a few."""
    wanted = light.join(nodes, "node").groupBy("node").agg(F.min("text_hash").alias("text_hash")).select("text_hash")
    texts = items.select(text_col, F.xxhash64(text_col).alias("text_hash"))
    return texts.join(sized_broadcast(saved(wanted), 1_000_000), "text_hash").select(text_col)


def open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``members`` (``signature``, ``node``, ``size``) whose group lies in several components of ``groups`` (``node``, ``root``).

    Near copies share many signatures.  So groups that have a text in common become one where that takes fewer comparisons than
    each for itself.  The result has ``group``, ``blocks``, the number of parts to cut it into, ``node`` and ``root``.
    """
    placed = saved(members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    split = placed.groupBy("signature").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    placed = saved(placed.join(split.where("low != high").select("signature", "n"), "signature"))
    held = placed.groupBy("node").agg(F.count("*").alias("held"))
    hubs = placed.join(held, "node").groupBy("signature").agg(F.max(F.struct("held", "node")).alias("hub"))
    placed = saved(placed.join(hubs.select("signature", F.col("hub.node").alias("hub")), "signature"))
    texts = placed.groupBy("hub", "node", "root", "size").agg(F.sum("n").alias("n"))
    merged = saved(texts.groupBy("hub").agg(F.count("*").alias("texts"), F.sum("n").alias("n")).where("texts * texts <= n").select("hub"))
    alone = placed.join(merged, "hub", "left_anti").select(F.col("signature").alias("group"), "node", "root", "size")
    found = saved(texts.join(merged, "hub").select(F.col("hub").alias("group"), "node", "root", "size").union(alone))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / ELEMENTS)).cast("int")
    return found.join(found.groupBy("group").agg(blocks.alias("blocks")), "group").select("group", "blocks", "node", "root")


def links_apart(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """``a`` and ``b``, linked nodes of one group; together they join all components of the group that any link joins.

    ``placed`` comes from ``open_members``, and ``sets`` has ``node`` and ``body``, its set as sorted 32-bit hashes.  Groups are cut into
    blocks, and tasks hold two blocks against each other.  Pairs whose odd sketches differ in more bits than linked sets can differ
    in elements stay behind, and the others are compared exactly until their components are one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        group, i, j, block, node, root = (table[c].to_numpy() for c in ("group", "i", "j", "block", "node", "root"))
        order = np.lexsort((node, j, i, group))
        cell = np.stack([group[order], i[order], j[order]])
        starts = np.flatnonzero(np.concatenate([[True], (cell[:, 1:] != cell[:, :-1]).any(axis=0)]))
        for rows in np.split(order, starts[1:]):
            sets = [np.frombuffer(v.as_buffer(), np.uint32) for v in table["body"].take(pa.array(rows))]
            sides = [np.flatnonzero(block[rows] == side[rows[0]]) for side in (i, j)]
            found = node[rows][_links(sets, root[rows], *sides)]
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found.min(axis=1)), pa.array(found.max(axis=1))], names=["a", "b"])

    cells = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = cells.select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "root")
    return cells.join(sets, "node").repartition("group", "i", "j").mapInArrow(compare, "a long, b long").distinct()


def _links(sets: list[np.ndarray], root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs of places in ``sets``, one of each side, whose links join what lies apart by ``root``."""
    size, root, found = np.array([len(s) for s in sets]), root.copy(), []
    bits = np.frombuffer(b"".join(map(odd_sketch, sets)), np.uint64).reshape(-1, BITS // 64)
    for at in range(0, len(left), 32):
        x, y = left[at : at + 32, None], right[None]
        p, q = np.nonzero((root[x] != root[y]) & (np.minimum(size[x], size[y]) * 100 >= PERCENT * np.maximum(size[x], size[y])))
        p, q = left[at + p], right[q]
        apart = np.bitwise_count(bits[p] ^ bits[q]).sum(axis=1, dtype=np.int64)
        alike = apart * (100 + PERCENT) <= (size[p] + size[q]) * (100 - PERCENT)
        for a, b in zip(p[alike].tolist(), q[alike].tolist(), strict=True):
            if root[a] != root[b] and _may_overlap(sets[a][:SKETCH], sets[b][:SKETCH]) and _overlap(sets[a], sets[b]):
                root[root == root[b]] = root[a]
                found.append((a, b))
    return np.array(found, np.int64).reshape(-1, 2)


def _may_overlap(x: np.ndarray, y: np.ndarray) -> bool:
    """False where the smallest hashes of both sets show that they overlap too little; exact for small sets.

    For larger ones the bound lies five standard deviations under the sought overlap.
    """
    both = distinct(np.concatenate([x, y]))[:SKETCH]
    common = np.isin(both, x, assume_unique=True) & np.isin(both, y, assume_unique=True)
    return bool(100 * common.sum() >= (PERCENT if len(both) < SKETCH else PERCENT - 15) * len(both))


def _overlap(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets of sorted hashes share at least 75 percent of their union."""
    merged = np.sort(np.concatenate([x, y]))
    common = int((merged[1:] == merged[:-1]).sum())
    return 100 * common >= PERCENT * (len(merged) - common)


def _each(test: Callable[[np.ndarray, np.ndarray], bool]) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def tested(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        return pa.array([test(*(np.frombuffer(v.as_buffer(), np.uint32) for v in pair)) for pair in pairs], pa.bool_())

    return tested


def text_sets(items: DataFrame, light: DataFrame, nodes: DataFrame, text_col: str) -> DataFrame:
    """``node``, ``body``, its set as sorted 32-bit hashes, and ``sketch``, the smallest of them, for all of ``nodes``."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                keys, sketches, sets = [], [], []
                for _, shingles in _sets(batch.column(0).slice(at, 500)):
                    short = distinct((shingles >> np.uint64(32)).astype(np.uint32))
                    keys.append(set_key(shingles))
                    sketches.append(short[:SKETCH].tobytes())
                    sets.append(short.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(sketches, pa.binary()), pa.array(sets, pa.binary())], names=["node", "sketch", "body"]
                )

    # Equal sets may have a few texts, of which one is enough.
    wanted = light.join(nodes, "node").groupBy("node").agg(F.min("text_hash").alias("text_hash")).select("text_hash")
    texts = items.select(text_col, F.xxhash64(text_col).alias("text_hash"))
    texts = texts.join(sized_broadcast(saved(wanted), 1_000_000), "text_hash").select(text_col)
    return saved(texts.mapInArrow(shingled, "node long, sketch binary, body binary").dropDuplicates(["node"]))


def similar_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose sets overlap by at least 75 percent of their union."""
    for column, test in (("sketch", _may_overlap), ("body", _overlap)):
        left = sets.select(F.col("node").alias("a"), F.col(column).alias("x"))
        right = sets.select(F.col("node").alias("b"), F.col(column).alias("y"))
        holds = F.arrow_udf(_each(test), "boolean")
        pairs = saved(pairs.join(left, "a").join(right, "b").where(holds("x", "y")).select("a", "b"))
    return pairs


def similar_groups(items: DataFrame, signatures: Signatures, text_col: str = "text") -> DataFrame:
    """Every row of ``items`` with ``n_shingles``, the size of its text's shingle set, and ``group``.

    A set holds the distinct runs of five words of a text, with A-Z as a-z and ASCII white space between words; a
    shorter text is one shingle, and one without words (or null) has none.  Texts are linked when their sets share at
    least 75 percent of their union, and rows reachable by links have the same ``group``; it is 0 for texts without words.
    The text is left out, other columns are carried along, and those named like an added one are replaced.
    """
    carried = [c for c in items.columns if c != text_col and c.lower() not in ("n_shingles", "group", "node", "text_hash", "root")]

    @F.arrow_udf("struct<n_shingles: long, node: long>")
    def measure(texts: pa.Array) -> pa.Array:
        sizes, keys = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i, shingles in _sets(texts):
            sizes[i], keys[i] = len(shingles), set_key(shingles)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(keys)], names=["n_shingles", "node"])

    found = unused("found", items.columns)
    light = items.select(*carried, F.xxhash64(text_col).alias("text_hash"), measure(F.col(text_col)).alias(found))
    light = saved(light.select(*carried, "text_hash", f"{found}.*"))
    candidates = saved(candidate_pairs(items, text_col, signatures))
    sets = text_sets(items, light, candidates.select("a").union(candidates.select("b")).distinct().toDF("node"), text_col)
    groups = connected_components(similar_links(candidates.where("a != b").select("a", "b").distinct(), sets))
    members = candidates.where("shared is not null").select(F.col("shared").alias("signature"), F.col("a").alias("node"), "size")
    rest = saved(links_apart(open_members(members, groups), sets.select("node", "body")))
    if not rest.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(rest))
    joined = light.join(groups, "node", "left")
    return joined.select(*carried, "n_shingles", F.coalesce("root", "node").alias("group"))
