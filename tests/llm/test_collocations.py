"""Phrase scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cardiolens.llm.collocations import collocations, permuted, widths


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n = sum(a for phrase, a in found.items() if len(phrase) == 1)
        candidates = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if max(longer, default=0) < a:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(7)
    words = ["red", "Blue", "été", "green", "x y", "sky", "sea"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice("    \t\t.,;\n\r!") for _ in range(80))) for _ in range(40)]
    return rows + [("en", None), ("en", ""), ("de", " .,! "), ("en", "deep red sea " * 3000), *rows[:3] * 2]


@pytest.mark.parametrize("dictionary", [200_000, 3])
def test_equals_a_plain_count(spark, rows, dictionary):
    """With a dictionary of three words, most phrases are counted as texts."""
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int")
    got = sorted(tuple(r) for r in collocations(docs, 10, 40, dictionary).collect())
    assert got == plain_collocations(rows, 10, 40) and got


def test_flushed_filters_merge(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    whole = sorted(collocations(docs, 10).collect())
    monkeypatch.setattr("cardiolens.llm.collocations.FLUSH", 100)
    monkeypatch.setattr("cardiolens.llm.collocations.BUCKET", 50)
    assert sorted(collocations(docs, 10).collect()) == whole


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations(docs).count() == collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", range(2, 6))
def test_permutation_is_lossless(length):
    draw = np.random.default_rng(length)
    lanes = [draw.integers(0, 1 << bits, 1000, dtype=np.uint64) for bits in widths(length)]
    back = permuted(*permuted(*lanes, length), length, back=True)
    assert all((a == b).all() for a, b in zip(lanes, back, strict=True))
