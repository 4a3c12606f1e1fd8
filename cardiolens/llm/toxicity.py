"""Toxicity scores from a weighted lexicon, matched over folded text by an Aho-Corasick automaton."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.frames import saved
TRAINING_ROWS = 2_000  # labelled documents taken of each class at most
STEM_LENGTHS = range(3, 11)
REJECT_SCORE = 0.7

# Insults that are looked for even where the labelled sample is too small to teach them.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "pathetic", "worthless", "disgusting", "trash", "clown")
# Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "stupid question")

# Letters of other alphabets, digits and signs written for Latin letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v",
    "τ": "t", "υ": "u", "ı": "i", "ɡ": "g", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
INVISIBLE = "­​‌‍⁠﻿"


def _folded_char(c: str) -> str:
    """One small letter, or a blank for what ends a word.  ``l`` becomes ``i``, as ``1`` is written for both."""
    c = unicodedata.normalize("NFKC", LOOKALIKES.get(c, c))[:1].lower()[:1]
    c = LOOKALIKES.get(c, c)
    return "i" if c == "l" else c if c.isalnum() else " "


LATIN = bytes(ord(c) if (c := _folded_char(chr(i))) <= "\xff" else i for i in range(256))


class _Folding(dict):
    def __missing__(self, code: int) -> str | None:
        self[code] = None if chr(code) in INVISIBLE else _folded_char(chr(code))
        return self[code]


_FOLDING = _Folding({0xAD: None})


def fold(text: str) -> str:
    """``text`` in small letters: look-alike letters, digits and signs as Latin letters, other signs blank.

    Accents stay, as they tell words of many languages apart.
    """
    try:
        return text.encode("latin-1").replace(b"\xad", b"").translate(LATIN).decode("latin-1")
    except UnicodeEncodeError:
        return text.translate(_FOLDING)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word stems, and the logistic curve from a text's weight per length to its score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 2.0
    offset: float = -3.0

    def automaton(self):
        import ahocorasick

        auto = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            auto.add_word(" " + stem, weight)
        for phrase in self.exceptions:
            words = " " + fold(phrase)
            cancelled = sum(w for stem, w in self.weights.items() if words.startswith(" " + stem))
            auto.add_word(words, -cancelled)
        auto.make_automaton()
        return auto


def weight_per_length(auto, text: str | None) -> float:
    """Logarithm of the matched weight per thousand words; texts under 50 words count as 50."""
    folded = " " + fold(text or "")
    total = sum(weight for _, weight in auto.iter(folded)) if len(auto) else 0.0
    return math.log1p(1000 * max(total, 0.0) / max(folded.count(" "), 50))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for each text; null counts as empty."""

    @F.arrow_udf("double")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        auto = model.automaton()
        for texts in batches:
            yield pa.array([weight_per_length(auto, t.as_py()) for t in texts], pa.float64())

    return 1 / (1 + F.exp(-(F.lit(model.slope) * measured(text) + F.lit(model.offset))))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` (0 or 1) of at most ``max_rows`` labelled documents of each class, chosen by a hash of the id.

    Null ids, null labels and null texts are left out; a document with several labels counts as toxic if one says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(max_rows).union(known.where("toxic = 0").orderBy(order).limit(max_rows))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def train(sample: DataFrame, min_contexts: int = 6, min_log_odds: float = 4.0) -> ToxicityModel:
    """Learn stem weights and the score's curve from ``text`` and ``toxic`` of a bounded sample.

    A stem is a word's beginning.  Its contexts are the different words before it, so copies of a text
    count once.  A stem is taken where toxic texts have it in at least ``min_contexts`` contexts, and more
    than a thousandth of those of the commonest such stem, and its log-odds against clean texts reach ``min_log_odds``.
    """

    def rows(seen: set[tuple[str, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*seen, strict=True)] if seen else [pa.array([], k.type) for k in kinds], schema=kinds)

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[tuple[str, int, int]] = set()
            for text, toxic in zip(*batch.columns, strict=True):
                words, toxic = fold(text.as_py()).split(), toxic.as_py()
                seen.update((w[:n], toxic, crc32(v.encode())) for v, w in zip(["", *words], words, strict=False) for n in STEM_LENGTHS if n <= len(w))
                if len(seen) > 50_000:
                    yield rows(seen)
                    seen.clear()
            yield rows(seen)

    kinds = pa.schema([("stem", pa.string()), ("toxic", pa.int64()), ("context", pa.int64())])
    sample = sample.select("text", F.col("toxic").cast("long").alias("toxic")).repartition(sample.sparkSession.sparkContext.defaultParallelism)
    contexts = sample.mapInArrow(stems, "stem string, toxic long, context long").distinct()
    found = saved(contexts.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    bad, good = found.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    telling = found.withColumn("odds", odds).where((F.col("bad") >= min_contexts) & (F.col("odds") >= min_log_odds))
    most = telling.agg(F.max("bad")).first()[0] or 0
    weights = _widest({r["stem"]: (r["bad"], r["odds"]) for r in telling.where(F.col("bad") * 1000 >= most).collect()})
    for word in map(fold, INSULTS):
        if not any(word.startswith(s) for s in weights):
            weights[word] = min_log_odds
    return _fitted(ToxicityModel(weights), sample)


def _widest(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Shortest stems, each lengthened as long as nearly the same documents have it."""
    out: dict[str, float] = {}
    for stem in sorted(found, key=len):
        if any(stem[:n] in found for n in range(STEM_LENGTHS[0], len(stem))):
            continue
        while longer := [s for s in found if len(s) == len(stem) + 1 and s.startswith(stem) and found[s][0] >= 0.95 * found[stem][0]]:
            stem = longer[0]
        out[stem] = found[stem][1]
    return out


def _fitted(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """The logistic curve that fits the sample's labels, by gradient steps over one number for each document."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        auto = model.automaton()
        for batch in batches:
            values = [weight_per_length(auto, t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column(1)], names=["x", "toxic"])

    rows = sample.mapInArrow(measured, "x double, toxic long").toPandas()
    x, y = rows["x"].to_numpy(), rows["toxic"].to_numpy()
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    slope, offset = 2.0, -3.0
    for _ in range(2000):
        error = share * (1 / (1 + np.exp(-(slope * x + offset))) - y)
        slope, offset = slope - 0.5 * (error * x).sum() - 0.0005 * slope, offset - 0.5 * error.sum()
    return ToxicityModel(model.weights, model.exceptions, float(slope), float(offset))


def score_documents(docs: DataFrame, labels: DataFrame, fold_of: Column | None = None) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``held_out``, ``score`` and ``predicted``.

    ``held_out`` marks documents whose labels the model doesn't see: by default a third, by the CRC-32 of the id as text.
    ``predicted`` is 1 from a score of 0.7.  A null text scores as an empty one.  Other columns
    are carried along, and those named like an added one are replaced.
    """
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    held_out = fold_of if fold_of is not None else remainder == 1
    model = train(labelled_sample(docs, labels.where(~held_out)))
    scored = docs.withColumn("held_out", held_out).withColumn("score", toxicity_score(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_SCORE).cast("int"))
