"""Repairs conversations whose turns are blank, repeated, cut off or out of order, at the least cost.

A repaired conversation is empty, or has pairs of a user's and an assistant's turn after at most one system turn.  Rows with
the same role and fault act alike, so a run of them is one step: its min-plus transition between the states below, raised
to the run's length through cached powers of two.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.frames import saved

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; that of keeping or reroling a truncated turn comes on top
NEVER = 1 << 40
START, SYSTEM, USER, ASSISTANT = range(4)  # states, by what the repaired conversation ends with so far
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = (0, 2 * INSERT, INSERT, 0)  # cost of completing the conversation from each state

Costs = tuple[int, int, int, int]


def expected(state: int) -> int:
    """The state after the turn that an inserted or reroled row takes."""
    return ASSISTANT if state == USER else USER


@cache
def row_edits(symbol: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits of a row, in the order of their letters: letter, cost and next state.

    ``symbol`` is the first letter of the role (or ``x``) and of the fault: ``b`` blank, ``d`` duplicate, ``t`` truncated or ``-``.
    """
    role, fault = symbol
    edits = [("D", DELETE, state)]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if role in AFTER and (AFTER[role] == expected(state) or (role, state) == ("s", START)):
            edits.append(("K", extra, AFTER[role]))
        edits.append(("R", extra + REROLE, expected(state)))
    return tuple(edits)


@cache
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least cost from each state to each, over ``2 ** exponent`` rows of one symbol with any inserted turns before them."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(half[s][m] + half[m][e] for m in range(4)) for e in range(4)) for s in range(4))
    costs = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(4):  # more inserted turns only repeat states
            for _, cost, end in row_edits(symbol, state):
                costs[start][end] = min(costs[start][end], inserted * INSERT + cost)
            state = expected(state)
    return tuple(tuple(row) for row in costs)


def before(symbol: str, exponent: int, after: Costs) -> Costs:
    """Costs to the end from before ``2 ** exponent`` rows, given those from after them."""
    return tuple(min(step + rest for step, rest in zip(row, after, strict=True)) for row in power(symbol, exponent))


@cache
def unrolled(symbol: str, exponent: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of ``2 ** exponent`` rows, of equal ones the first by letters, and the state they end in.

    Only differences between the costs ``after`` the rows matter, so callers pass them with a least value of 0, and long runs repeat cached halves.
    """
    if exponent:
        first, middle = unrolled(symbol, exponent - 1, state, level(before(symbol, exponent - 1, after)))
        last, end = unrolled(symbol, exponent - 1, middle, after)
        return first + last, end
    inserted, left = "", before(symbol, 0, after)[state]
    while True:
        edits = row_edits(symbol, state)
        best = [(letter, end) for letter, cost, end in edits if cost + after[end] == left]
        onward = before(symbol, 0, after)[expected(state)] + INSERT == left
        if best and not (onward and best[0][0] > "I"):
            return inserted + best[0][0], best[0][1]
        inserted, left, state = inserted + "I", left - INSERT, expected(state)


def level(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: Delete, Insert, Keep and Rerole; ``runs`` has a symbol and its number of rows each."""
    steps = [(symbol, bit) for symbol, length in runs for bit in range(length.bit_length()) if length >> bit & 1]
    ahead = [CLOSING]
    for symbol, exponent in reversed(steps):
        ahead.append(before(symbol, exponent, ahead[-1]))
    audit, state = [], START
    for (symbol, exponent), after in zip(steps, reversed(ahead[:-1]), strict=True):
        edits, state = unrolled(symbol, exponent, state, level(after))
        audit.append(edits)
    return ahead[-1][START], "".join(audit) + "I" * (CLOSING[state] // INSERT)


def repaired_turns(runs: list[tuple[str, int]], audit: str) -> list[tuple[int | None, str | None]]:
    """Number of the row that each repaired turn comes from (none if inserted), and its new role (none if kept)."""
    roles = (symbol[0] for symbol, length in runs for _ in range(length))
    turns, row, state = [], 0, START
    for edit in audit:
        role = next(roles) if edit != "I" else ""
        row += edit != "I"
        if edit != "D":
            state = AFTER[role] if edit == "K" else expected(state)
            turns.append((None if edit == "I" else row, None if edit == "K" else ROLES[state]))
    return turns


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``at``, the row's number in its conversation from 1, and ``symbol``, its role and first fault.

    Rows go by turn, nulls first, and those that repeat a turn by role and text.  Null roles and texts count as empty.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b")
        .when(seen, "d")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )
    role = F.substring("role", 1, 1)
    return rows.withColumn("symbol", F.concat(F.when(role.isin(*AFTER), role).otherwise("x"), fault))


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def repair_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and the repaired conversations.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated``, rows by their first fault; ``illegal``, neighbours whose roles may not follow each other; ``cost``, the least that makes
    the conversation whole; and ``audit``, the letters of these edits.  Repaired conversations have ``conv_id``, ``at`` from 1, ``role`` and ``text``.
    Blank and duplicate rows are deleted; inserted turns have empty texts.  An empty table gives two.
    """
    marked = saved(marked_turns(turns))
    in_order = Window.partitionBy("conv_id").orderBy("at")
    linked = marked.select("conv_id", "turn", "at", "symbol", F.substring("role", 1, 1).alias("initial"))
    linked = linked.withColumn("last_initial", F.lag("initial").over(in_order)).withColumn("last_symbol", F.lag("symbol").over(in_order))
    first = ~F.col("symbol").eqNullSafe(F.col("last_symbol"))
    pair = F.concat("last_initial", "initial")
    counts = linked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.substring("symbol", 2, 1) == fault[0]).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(F.col("last_initial").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.count("*").alias("n"),
    )
    starts = linked.where(first).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "symbol"))).alias("starts"))

    @F.arrow_udf("struct<cost: long, audit: string, kept: array<struct<row: int, role: string>>>")
    def repaired(starts: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        for begun, n in zip(starts.to_pylist(), rows.to_pylist(), strict=True):
            ends = [run["at"] for run in begun[1:]] + [n + 1]
            runs = [(run["symbol"], end - run["at"]) for run, end in zip(begun, ends, strict=True)]
            cost, audit = cheapest_edits(runs)
            kept = [{"row": row, "role": role} for row, role in repaired_turns(runs, audit)]
            out.append({"cost": cost, "audit": audit, "kept": kept})
        return pa.array(out, pa.struct({"cost": pa.int64(), "audit": pa.string(), "kept": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))}))

    starts = starts.withColumnRenamed("conv_id", "c")
    found = counts.join(starts, _same("conv_id", "c")).withColumn("repair", repaired("starts", "n"))
    found = saved(found.select(*[c for c in counts.columns if c != "n"], "repair"))
    kept = found.select(F.col("conv_id").alias("c"), F.posexplode("repair.kept").alias("place", "turn"))
    texts = marked.select("conv_id", F.col("at").alias("row"), F.col("role").alias("old_role"), "text")
    whole = kept.join(texts, _same("c", "conv_id") & (F.col("turn.row") == F.col("row")), "left")
    role, text = F.coalesce("turn.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    report = found.select(*[c for c in counts.columns if c != "n"], "repair.cost", "repair.audit")
    return report, whole.select(F.col("c").alias("conv_id"), (F.col("place") + 1).alias("at"), role, text)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair_turns`` with ``repaired_sha256``, a digest of each repaired conversation as lines ``role:text``.

    Every ``conv_id`` of ``conversations`` has one row; without turns, its numbers are 0 and its audit is empty.
    """
    report, repaired = repair_turns(turns)
    line = F.struct("at", F.concat("role", F.lit(":"), "text").alias("line"))
    said = repaired.groupBy(F.col("conv_id").alias("s")).agg(F.array_sort(F.collect_list(line)).alias("said"))
    digest = F.sha2(F.coalesce(F.array_join("said.line", "\n"), F.lit("")).cast("binary"), 256).alias("repaired_sha256")
    every = conversations.select(F.col("conv_id").alias("c")).distinct()
    whole = every.join(report, _same("c", "conv_id"), "left").join(said, _same("c", "s"), "left")
    numbers = [F.coalesce(n, F.lit(0)).alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return whole.select(F.col("c").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"), digest)
