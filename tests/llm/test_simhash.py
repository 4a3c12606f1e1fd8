"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardiolens.llm.simhash import close_fingerprints, codewords, golay_keys, simhash, simhash_groups


def flipped(value: int, count: int, draw: random.Random) -> int:
    for bit in draw.sample(range(64), count):
        value ^= 1 << bit
    return value


def groups_by_all_pairs(values: list[int]) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_every_word_has_one_or_six_near_codewords():
    words = np.arange(1 << 12, dtype=np.uint64) * np.uint64(2003)
    near = codewords(words)
    assert {len(set(row)) for row in near.tolist()} == {1, 6} and near.max() < 4096


def test_keys_of_close_fingerprints_meet():
    draw = random.Random(1)
    for errors in range(4):
        a = [draw.getrandbits(64) for _ in range(500)]
        b = [flipped(v, errors, draw) for v in a]
        sides = []
        for values in (a, b):
            key, fp, _ = golay_keys(np.array(values, np.uint64))
            sides.append([set(key[fp == v].tolist()) for v in np.array(values, np.uint64)])
        assert all(x & y for x, y in zip(*sides, strict=True))


def test_groups_equal_those_of_all_pairs_also_where_keys_are_crowded(spark):
    draw = random.Random(2)
    centre = draw.getrandbits(64)
    values = [flipped(centre, draw.randint(0, 4), draw) for _ in range(120)]
    for _ in range(30):
        values.append(flipped(values[-1], draw.choice((2, 3, 20)), draw))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    want = groups_by_all_pairs(values)
    rows = spark.createDataFrame([(v,) for v in values for _ in range(2)], "fp long")
    for group in (2048, 3):
        found = {r["node"]: r["root"] for r in close_fingerprints(rows, group).collect()}
        assert {v: found.get(v, v) for v in values} == want


def test_fingerprint_bits_follow_the_majority():
    text = "One two\tTHREE four  five"
    hashes = [xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four", b"three four five")]
    assert simhash(text) == sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 3)
    assert simhash("Two words") == xxh64_intdigest(b"two words", 42) and simhash(None) == simhash(" \n") == 0


def test_long_texts_do_not_depend_on_parts(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000))
    whole = simhash(text)
    monkeypatch.setattr("cardiolens.llm.simhash.PART", 100)
    assert simhash(text) == whole


def test_odd_rows(spark):
    rows = [(4, "a b c d", 1), (2, "A b\nc d", 2), (2, "a b c d", 2), (None, "a b c d", 3), (9, None, 4), (8, "", 5), (None, "alone here now", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Fingerprint int").withColumn("node", F.lit("x"))
    got = [(r["doc_id"], r["component_id"]) for r in simhash_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(4, 2), (2, 2), (2, 2), (None, 2), (9, 8), (8, 8), (None, None)], key=str)
    assert simhash_groups(docs.limit(0)).count() == 0
