"""Shared line blocks on small made-up texts, against a plain loop over all documents."""

from __future__ import annotations

import random

from cardiolens.llm.line_dedup import BLANK, common_blocks, without_shared_lines

ROWS = "doc_id long, text string, removed string"  # ``removed`` clashes with a column used inside


def plain(rows: list[tuple]) -> dict:
    """Texts that stay, by aligning each document with the first owner of each of its lines."""
    first, texts = {}, {}
    for doc, text, _ in sorted(row for row in rows if None not in row[:2]):
        texts.setdefault(text, doc)
        for line in text.split("\n"):
            if line.strip():
                first.setdefault(line, text)
    out = {}
    for doc, text, _ in rows:
        if doc is None or text is None or texts[text] != doc:
            out[doc, text] = text if doc is None or text is None else ""
            continue
        lines = [line if line.strip() else BLANK for line in text.split("\n")]
        gone = set()
        for old in {first[line] for line in lines if line != BLANK} - {text}:
            gone |= set(common_blocks([line if line.strip() else BLANK for line in old.split("\n")], lines))
        out[doc, text] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return out


def test_equals_a_plain_loop(spark):
    draw = random.Random(4)
    blocks = [[f"block {b} line {i}" for i in range(4)] for b in range(6)]
    rows = []
    for doc in range(120):
        lines = []
        for part in range(draw.randint(0, 4)):
            lines += [*draw.choice(blocks)[: draw.randint(1, 4)], *[""] * draw.randint(0, 2), f"own {doc} {part}"]
        rows.append((doc, "\n".join(lines), "x"))
    rows += [(200, rows[5][1], None), (200, rows[5][1], None), (None, rows[7][1], "y"), (201, None, "y"), (202, " \n\t", "z"), (203, "a\n" * 30_000 + "b", "z")]
    got = without_shared_lines(spark.createDataFrame(rows, ROWS)).collect()
    want = plain(rows)
    assert sorted(((r["doc_id"] or -1), r["text"] or "") for r in got) == sorted(((d or -1), want[d, t] or "") for d, t, _ in rows)
    assert all(r["removed_lines"] == r["n_lines"] - (len(r["text"].split("\n")) if r["text"] else 0) for r in got if r["removed_lines"] and r["text"])


def test_paragraphs_stay_apart(spark):
    rows = [(1, "one\n\ntwo", ""), (2, "three\n\nfour", ""), (3, "menu\n\nlogin", ""), (4, "five\n\nmenu\n\nlogin\n\nsix", "")]
    got = {r["doc_id"]: r["text"] for r in without_shared_lines(spark.createDataFrame(rows, ROWS)).collect()}
    assert got == {1: "one\n\ntwo", 2: "three\n\nfour", 3: "menu\n\nlogin", 4: "five\n\n\nsix"}
    assert common_blocks(["a", BLANK, "b", BLANK], [BLANK, "a", BLANK, "b", BLANK]) == [1, 2, 3]
