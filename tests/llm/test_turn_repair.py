"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache
from itertools import groupby

from cardiolens.llm.turn_repair import cheapest_edits, repair_digests, repair_turns


def searched(symbols: tuple[str, ...]) -> tuple[int, str]:
    """Least cost, then least letters, over all edits with up to four inserted turns in a row."""

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        turn = "a" if last == "u" else "u"

        def add(cost: int, letter: str, after: tuple[int, str]) -> None:
            ways.append((cost + after[0], letter + after[1]))

        if inserted < 4:
            add(5, "I", rest(i, turn, inserted + 1))
        if i < len(symbols):
            role, fault = symbols[i]
            add(2, "D", rest(i + 1, last, 0))
            if fault not in "bd":
                extra = 5 * (fault == "t")
                add(1 + extra, "R", rest(i + 1, turn, 0))
                if role == turn or (role, last) == ("s", ""):
                    add(extra, "K", rest(i + 1, role, 0))
        return min(ways, default=(10**6, ""))

    return rest(0, "", 0)


def runs(symbols: list[str]) -> list[tuple[str, int]]:
    return [(symbol, len(list(rows))) for symbol, rows in groupby(symbols)]


def test_edits_equal_those_of_a_search():
    draw = random.Random(5)
    for _ in range(1500):
        symbols = [s for _ in range(draw.randint(0, 4)) for s in [draw.choice("suax") + draw.choice("bdt--")] * draw.randint(1, 6)]
        assert cheapest_edits(runs(symbols)) == searched(tuple(symbols)), symbols


def test_a_run_of_millions_is_cheap():
    cost, audit = cheapest_edits([("u-", 3_000_000), ("a-", 1)])
    assert cost == 1_500_001 and len(audit) == 3_000_001


def test_repaired_conversations(spark):
    # made-up turns: 1 is whole, 2 has every fault, 3 has only a blank turn, 4 repeats a turn number and has null turns
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! "),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 5, "user", " \n"), (2, 6, "user", "Two."), (2, 7, "assistant", "cut off"),
        (3, 4, "user", None),
        (4, None, "user", "First."), (4, 2, "user", "Third."), (4, 2, "assistant", "Second."), (4, 3, None, "Fourth."),
        (None, 0, "user", "No number."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair_turns(turns)
    got = {r[0]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 3, 7, "KDDRD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 1, 1, "KKKR"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    said = [tuple(r)[1:] for r in repaired.where("conv_id = 2").orderBy("at").collect()]
    assert said == [(1, "user", "One."), (2, "assistant", "Two.")]
    empty = hashlib.sha256(b"").hexdigest()
    digests = {r["conv_id"]: r for r in repair_digests(turns.where("conv_id = 1"), turns).collect()}
    assert set(digests) == {1, 2, 3, 4, None} and tuple(digests[4])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert digests[1]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi! ").hexdigest()
    assert repair_turns(turns.limit(0))[0].count() == 0
