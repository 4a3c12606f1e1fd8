"""Near copies by SimHash fingerprints, joined through codewords of the binary Golay code.

The 23-bit Golay code has 4096 codewords, and every 23-bit word has one within three bits and, if that one is exactly
three away, five more within four.  Two words that differ in at most two bits always have such a codeword
in common, so its number serves as a join key that forgives errors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardiolens.llm.components import connected_components
from cardiolens.llm.frames import saved
from cardiolens.llm.shingles import STEP, mixed

WORDS = 3
DISTANCE = 3  # differing bits up to which fingerprints are linked
SEED = 42
PART = 1 << 20  # bytes of a text that lie in memory as words at a time
GROUP = 2048  # fingerprints under one key that are compared at once
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code
SEGMENT, WORD, CHECK = 16, 23, 11  # bits: of a segment, of a word of the code, of its check part

ROWS = "key long, fp long, free long"


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all runs of three words, in parts; of fewer words, the whole sequence as one; of none, none."""
    words: list[bytes] = []
    at, hashed = 0, False
    while at < len(text):
        gap = re.compile(rb"[\x20\x09-\x0D]").search(text, at + PART)
        end = gap.start() if gap else len(text)
        words += text[at:end].lower().split()
        if len(words) >= WORDS:
            hashed = True
            runs = zip(*(words[i:] for i in range(WORDS)), strict=False)
            yield np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
            words = words[1 - WORDS :]
        at = end
    if words and not hashed:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def simhash(text: str | None) -> int:
    """64 bits, each set where more than half of the text's shingle hashes have it set; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes((text or "").encode()):
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


@cache
def _error_patterns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Errors of up to four bits by their syndrome (2048 x 6, the only one repeated), and syndromes of a word's low 12 and high 11 bits."""
    single = []
    for bit in range(WORD):
        rest = 1 << bit
        for top in range(WORD - 1, CHECK - 1, -1):
            if rest >> top & 1:
                rest ^= GENERATOR << (top - CHECK)
        single.append(rest)
    found: list[list[int]] = [[] for _ in range(1 << CHECK)]
    for size in range(5):
        for bits in combinations(range(WORD), size):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            found[syndrome].append(sum(1 << bit for bit in bits))
    patterns = np.array([(errors * 6)[:6] for errors in found], np.uint64)

    def of_part(bits: list[int]) -> np.ndarray:
        value = np.arange(1 << len(bits))
        return np.bitwise_xor.reduce([np.where(value >> i & 1, s, 0) for i, s in enumerate(bits)])

    return patterns, of_part(single[:12]), of_part(single[12:])


def codewords(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each 23-bit word: six columns, in which a single one is repeated."""
    patterns, low, high = _error_patterns()
    syndromes = low[words & np.uint64(0xFFF)] ^ high[words >> np.uint64(12)]
    return (words[:, None] ^ patterns[syndromes]) >> np.uint64(CHECK)


def golay_keys(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key``, ``fp`` and ``free`` rows such that any two fingerprints at most three bits apart share a key.

    Three errors leave one of four 16-bit segments whole.  Of the 48 other bits, 23 form a word of the code.  If it has at most two
    errors, both fingerprints have a codeword in common; if it has all three, the other 25 bits are equal.
    ``free`` marks the bits in which fingerprints under the key may still differ.
    """
    keys, fps, free = [], [], []
    for i in range(0, 64, SEGMENT):
        turned = fp >> np.uint64(i) | (fp << np.uint64(64 - i) if i else np.uint64(0))
        whole, word, tail = turned & np.uint64(0xFFFF), turned >> np.uint64(16) & np.uint64(0x7FFFFF), turned >> np.uint64(39)
        near = codewords(word)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :1]
        place = np.uint64(i // SEGMENT) << np.uint64(60)
        keys += [(place | whole[:, None] << np.uint64(12) | near)[new], place | np.uint64(1 << 59) | whole << np.uint64(25) | tail]
        fps += [np.repeat(fp, new.sum(axis=1)), fp]
        for count, bits in ((int(new.sum()), ((1 << 48) - 1) << 16), (len(fp), ((1 << 23) - 1) << 16)):
            free.append(np.full(count, (bits << i | bits >> (64 - i)) & (1 << 64) - 1, np.uint64))
    return np.concatenate(keys), np.concatenate(fps), np.concatenate(free)


def narrower_keys(key: np.ndarray, fp: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's fingerprint under four keys that also hold a quarter of its free bits; three errors leave one quarter whole."""
    out = []
    for mask in np.unique(free):
        rows = free == mask
        bits = [b for b in range(64) if int(mask) >> b & 1]
        for part in range(DISTANCE + 1):
            held = np.uint64(sum(1 << b for b in bits[part :: DISTANCE + 1]))
            moved = mixed(mixed(key[rows] * STEP + np.uint64(part)) + (fp[rows] & held))
            out.append((moved, fp[rows], np.full(len(moved), mask & ~held)))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def _mapped(function, *columns: str):
    """``function`` of uint64 arrays as a map over Arrow batches of the long columns named."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                if batch.num_rows:
                    rows = function(*(batch[c].to_numpy().view(np.uint64) for c in columns))
                    yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in rows], names=["key", "fp", "free"])

    return run


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, a smaller or equal member for each row, after the rows ``a`` and ``b`` were linked."""
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from fingerprints to the first of those they are joined to, for rows sorted by key.

    All fingerprints of a key are compared, but a set of linked ones gives one link for each member and not one for each pair.
    """
    key, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        root, rows, step = np.arange(len(key)), np.arange(len(key)), 1
        while len(rows := rows[rows + step < len(key)]) and len(rows := rows[key[rows] == key[rows + step]]):
            near = rows[np.bitwise_count(fp[rows].view(np.uint64) ^ fp[rows + step].view(np.uint64)) <= DISTANCE]
            root = _join_roots(root, near, near + step) if len(near) else root
            step += 1
        linked = np.flatnonzero(root != np.arange(len(key)))
        return pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[root[linked]])], names=["a", "b"])

    for batch in batches:
        key, fp = np.concatenate([key, batch["key"].to_numpy()]), np.concatenate([fp, batch["fp"].to_numpy()])
        last = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on in the next batch
        if last:
            yield links(key[:last], fp[:last])
            key, fp = key[last:], fp[last:]
    yield links(key, fp)


def close_fingerprints(fingerprints: DataFrame, group: int = GROUP) -> DataFrame:
    """``node`` and ``root``, the smallest fingerprint reachable by links, for all that have any.

    ``fingerprints`` has ``fp``.  Two are linked when they differ in three bits or fewer.  Keys that more than ``group`` fingerprints share are
    replaced by narrower ones, again and again; as each holds more bits, no group stays large.
    """
    rows = saved(fingerprints.select("fp").distinct().mapInArrow(_mapped(golay_keys, "fp"), ROWS))
    links = None
    while True:
        split = (F.col("n") > group) & (F.bit_count("free") > 11)  # eleven free bits leave at most 2048 fingerprints
        sizes = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("free").alias("free"))
        large = saved(sizes.where(split).select("key"))
        done = large.isEmpty()
        small = rows if done else rows.join(large, "key", "left_anti")
        found = small.select("key", "fp").repartition("key").sortWithinPartitions("key").mapInArrow(_links_in_groups, "a long, b long")
        found = saved(found.distinct())
        links = found if links is None else links.union(found)
        if done:
            return connected_components(links)
        rows = saved(rows.join(large, "key").mapInArrow(_mapped(narrower_keys, "key", "fp", "free"), ROWS))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``fingerprint`` and ``component_id``, the smallest id reachable by links, its own included.

    A fingerprint is 16 hexadecimal digits over the text's runs of three words, with A-Z as a-z.  Rows are linked when theirs differ in three
    bits or fewer.  Null and empty texts have the fingerprint zero and are linked like any other.  Null ids count
    only where a group has no other.  The text is left out; other columns are carried along, and those named like an added one are replaced.
    """
    carried = [c for c in docs.columns if c != text_col and c.lower() not in ("fingerprint", "component_id", "fp", "node", "root")]

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(text.as_py()) for text in texts], np.uint64).view(np.int64))

    marked = saved(docs.select(*carried, fingerprint(F.col(text_col)).alias("fp")))
    groups = close_fingerprints(marked)
    least = marked.groupBy("fp").agg(F.min(id_col).alias("component_id"))
    rooted = saved(least.join(groups, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("root"), "component_id"))
    ids = rooted.select("fp", "root").join(rooted.groupBy("root").agg(F.min("component_id").alias("component_id")), "root")
    named = marked.join(ids.drop("root"), "fp")
    return named.select(*carried, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
