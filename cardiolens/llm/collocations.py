"""Phrases whose words occur together far more often than alone, from exact counts of all phrases of two to five words.

Phrases are counted in quotient filters.  The numbers of a phrase's words, set side by side, are permuted invertibly; the first bits of the
outcome (the quotient) name a bucket, and the bucket keeps all other bits (the remainder) with a count.  So no two phrases are ever mixed up, an
entry takes few bytes, and filters of different tasks merge bucket by bucket, in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.frames import saved
from cardiolens.llm.shingles import mixed

LONGEST = 5
LEAST = 100  # occurrences of a candidate
TOP = 2_000  # phrases returned for each language
SHARE = 100  # percent of a phrase's occurrences that lie in one longer phrase: then only that one counts
DICTIONARY = 200_000  # most frequent words that have numbers; phrases with other frequent words are counted as texts
ID_BITS = 21
FLUSH = 2_000_000  # words whose phrases a task counts before it hands its filter on
BUCKET = 1_000_000  # phrases to expect in a merged bucket
SLOTS = 24  # bits: of a pair's place in the bitmap of frequent pairs

# A dot stands for every sign that ends a piece, so it is a word of its own and never part of another.
PIECES = bytes(ord(".") if chr(i) in ".,;:!?\n\v\f\r" else i for i in range(256))
Numbers = dict[str, dict[bytes, int]]
Lanes = tuple[np.ndarray, np.ndarray]


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z as a-z, with a dot between pieces."""
    return (text or "").encode().lower().translate(PIECES).replace(b".", b" . ").split()


def widths(length: int) -> tuple[int, int]:
    """Bits of the two lanes that hold a phrase of ``length`` words."""
    return length // 2 * ID_BITS, (length - length // 2) * ID_BITS


def permuted(left: np.ndarray, right: np.ndarray, length: int, back: bool = False) -> Lanes:
    """Both lanes stirred into each other; each step is undone by itself, so the steps in reverse lead ``back``."""
    ends = [np.uint64((1 << bits) - 1) for bits in widths(length)]
    for step in (2, 1, 0) if back else (0, 1, 2):
        if step % 2:
            right = right ^ (mixed(left + np.uint64(step)) & ends[1])
        else:
            left = left ^ (mixed(right + np.uint64(step)) & ends[0])
    return left, right


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first << np.uint64(ID_BITS) | second) >> np.uint64(64 - SLOTS)


def counted(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their counts (or of their rows)."""
    if not len(left):
        return left, right, np.zeros(0, np.int64)
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    sums = np.diff(np.append(starts, len(left))) if counts is None else np.add.reduceat(counts[order], starts)
    return left[starts], right[starts], sums


def _bytes(numbers: np.ndarray, bits: int) -> bytes:
    """``numbers`` in as few whole bytes each as ``bits`` need."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _numbers(data: bytes, bits: int) -> np.ndarray:
    size = -(-bits // 8)
    wide = np.zeros((len(data) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return wide.view("<u8").ravel().astype(np.uint64)


def filter_rows(ids: np.ndarray, lengths: range, quotient_bits: int, pairs: np.ndarray | None) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
    """The filter of all phrases in ``ids`` as rows: length, quotient, remainders of both lanes, and counts.

    A zero in ``ids`` is in no phrase.  ``pairs``, if given, is a bitmap; phrases with a pair outside it are left out.
    """
    linked = (ids[:-1] > 0) & (ids[1:] > 0)
    if pairs is not None:
        slots = pair_slots(ids[:-1], ids[1:])
        linked &= (pairs[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
    for length in lengths:
        count = max(len(ids) - length + 1, 0)
        whole = np.ones(count, bool)
        for i in range(length - 1):
            whole &= linked[i : i + count]
        at, lanes = np.flatnonzero(whole), []
        for words in (range(length // 2), range(length // 2, length)):
            lane = np.zeros(len(at), np.uint64)
            for i in words:
                lane = lane << np.uint64(ID_BITS) | ids[at + i]
            lanes.append(lane)
        left, right, counts = counted(*permuted(*lanes, length))
        rest, right_bits = widths(length)[0] - quotient_bits, widths(length)[1]
        quotients = left >> np.uint64(rest)
        left &= np.uint64((1 << rest) - 1)
        starts = np.flatnonzero(np.concatenate([[True], quotients[1:] != quotients[:-1]])) if len(left) else []
        for s, e in zip(starts, [*starts[1:], len(left)], strict=False):
            yield length, int(quotients[s]), _bytes(left[s:e], rest), _bytes(right[s:e], right_bits), counts[s:e].astype("<u4").tobytes()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` for all words of ``docs`` (``lang``, ``text``)."""

    def rows(counts: Counter[tuple[str, bytes]]) -> pa.RecordBatch:
        langs, words = [lang for lang, _ in counts], [word for _, word in counts]
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bytes]] = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                lang = lang.as_py()
                for word, n in Counter(tokens(text.as_py())).items():
                    counts[lang, word] += n
                if len(counts) > 200_000:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    partial = docs.mapInArrow(count, "lang string, word string, n long").where("word != '.'")
    return partial.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered_phrases(docs: DataFrame, numbers: Broadcast, lengths: range, quotient_bits: int, least: int, pairs: Broadcast | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``a`` and ``slot`` (that of its first pair) for phrases of numbered words with ``least`` occurrences or more."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Numbers = numbers.value
        ids: list[int] = []

        def flushed() -> pa.RecordBatch:
            rows = filter_rows(np.array(ids, np.uint64), lengths, quotient_bits, pairs and pairs.value)
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["length", "quotient", "l", "r", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                number = known.get(lang.as_py(), {}).get
                ids += [number(word, 0) for word in tokens(text.as_py())]
                ids.append(0)
                if len(ids) >= FLUSH:
                    yield flushed()
                    ids.clear()
        yield flushed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {number: (lang, word.decode()) for lang, known in numbers.value.items() for word, number in known.items()}

        def merged(bucket: tuple[int, int], parts: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
            length, quotient = bucket
            rest, right_bits = widths(length)[0] - quotient_bits, widths(length)[1]
            lefts, rights, counts = (b"".join(column) for column in zip(*parts, strict=True))
            left, right, sums = counted(_numbers(lefts, rest), _numbers(rights, right_bits), np.frombuffer(counts, "<u4").astype(np.int64))
            often = sums >= least
            lanes = permuted(left[often] | np.uint64(quotient << rest), right[often], length, back=True)
            ids = []
            for lane, size in zip(lanes, (length // 2, length - length // 2), strict=True):
                ids += [lane >> np.uint64(ID_BITS * i) & np.uint64((1 << ID_BITS) - 1) for i in reversed(range(size))]
            spelled = [[words[i] for i in phrase] for phrase in np.stack(ids, axis=1).tolist()]
            columns = [[p[0][0] for p in spelled], [" ".join(w for _, w in p) for p in spelled], sums[often], pair_slots(*ids[:2]).astype(np.int64)]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "phrase", "a", "slot"])

        bucket, parts = None, []
        for batch in batches:
            for length, quotient, *part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (length, quotient) != bucket:
                    if parts:
                        yield merged(bucket, parts)
                    bucket, parts = (length, quotient), []
                parts.append(part)
        if parts:
            yield merged(bucket, parts)

    filters = docs.mapInArrow(build, "length int, quotient int, l binary, r binary, n binary")
    buckets = filters.repartition("length", "quotient").sortWithinPartitions("length", "quotient")
    return buckets.mapInArrow(merge, "lang string, phrase string, a long, slot long")


def spelled_phrases(docs: DataFrame, numbers: Broadcast, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` for phrases with a word that has no number and ``least`` occurrences or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                known, words, counts = numbers.value.get(lang, {}), tokens(text), Counter()
                for length in range(2, LONGEST + 1):
                    for phrase in zip(*(words[i:] for i in range(length)), strict=False):
                        if b"." not in phrase and not all(word in known for word in phrase):
                            counts[b" ".join(phrase)] += 1
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    partial = docs.mapInArrow(count, "lang string, phrase string, n long")
    return partial.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int, dictionary: int) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` for all phrases of two to five words with ``least`` occurrences or more.

    ``words`` comes from ``word_counts``.  Pairs are counted first.  Longer phrases consist of frequent pairs, so a bitmap of
    fixed size keeps most others from being counted; places that pairs share only let some more through.
    """
    spark = docs.sparkSession
    often = words.where(F.col("n") >= least)
    first = often.orderBy(F.desc("n"), "lang", "word").limit(dictionary).select("lang", "word").collect()
    known: Numbers = {}
    for number, (lang, word) in enumerate(first, 1):
        known.setdefault(lang, {})[word.encode()] = number
    numbers = spark.sparkContext.broadcast(known)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    quotient_bits = min(max(total // BUCKET, 1).bit_length(), ID_BITS - 1)
    pairs = saved(numbered_phrases(docs, numbers, range(2, 3), quotient_bits, least))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    bitmap = np.zeros(1 << (SLOTS - 6), np.uint64)
    for place, bits in pairs.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit)).collect():
        bitmap[place] = bits & (1 << 64) - 1
    longer = numbered_phrases(docs, numbers, range(3, LONGEST + 1), quotient_bits, least, spark.sparkContext.broadcast(bitmap))
    found = pairs.union(longer).drop("slot")
    return found.union(spelled_phrases(docs, numbers, least)) if often.count() > len(first) else found


def _exact(*factors: Column) -> Column:
    """The product of whole numbers in a decimal, as it may pass 64 bits."""
    product = F.lit(1).cast("decimal(1,0)")
    for factor in factors:
        product = (product * factor.cast("decimal(19,0)")).cast("decimal(38,0)")
    return product


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, dictionary: int = DICTIONARY) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  Texts fall into pieces at line ends and at ``.,;:!?``, and these into words at blanks and
    tabs, A-Z as a-z.  A phrase of two to five words occurs ``a`` times, ``least`` or more; cut in two, its parts occur ``l`` and ``r`` times, among
    ``n`` words.  Its score is ``1000 * a * n / (l * r)``, rounded down, at the cut where that is lowest (of equal ones the first).  Phrases that
    occur only within one longer candidate are left out.  Ranks go by score, count and phrase.  Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = saved(word_counts(texts))
    phrases = saved(frequent_phrases(texts, words, least, dictionary))
    parts = phrases.union(words.where(F.col("n") >= least)).toDF("lang", "part", "count")
    split = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))

    def joined(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    k = F.col("k")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), k).alias("first"), joined(k + 1, F.col("size") - k).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.toDF("lang", part, count), ["lang", part])
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    cuts = cuts.join(totals, "lang").withColumn("above", _exact(F.lit(1000), F.col("a"), F.col("n"))).withColumn("below", _exact(F.col("l"), F.col("r")))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    longer = split.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = lowest.join(longer, ["lang", "phrase"], "left").where(f"within is null or 100 * within < {SHARE} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
