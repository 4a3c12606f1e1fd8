"""Token sequences of fixed length, packed from documents by the sum-of-squares rule."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardiolens.llm.frames import saved, unused

CAPACITY = 1024
END_ID = 2
GROUP_PIECES = 50_000  # pieces packed together; a larger group wastes less and takes longer
CACHED_WORDS = 600_000

# How the vocabulary's own pre-tokenizer splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank inside or at the end of a longer run of white space: words can't be told apart by it.
RUN = re.compile(r"\s (?:\s|\Z)")


class WordIds(dict):
    """Token ids of words as they follow a blank, as little-endian unsigned 32-bit integers.

    Text splits before each blank that starts a word, so a text's ids are those of its words in turn.  ``added`` are control
    strings with ids of their own, which are found before anything else.
    """

    def __init__(self, ranks_file: bytes, added: dict[str, int] | None = None):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.added = {token: array("I", [number]).tobytes() for token, number in (added or {}).items()}
        self.control = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def of_text(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            parts = self.control.split(text)
            return b"".join(self.added[part] if i % 2 else self.of_text(part) for i, part in enumerate(parts))
        if RUN.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def read_vocabulary(tokenizer_dir: str) -> tuple[bytes, dict[str, int]]:
    """The token ranks, and the control strings that the tokenizer's description adds to them, with their ids."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return ranks, {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text", capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """The pieces of ``docs`` to be packed: each text's token ids and an end id, cut where longer than ``capacity``.

    Of a longer text every piece is full but the first.  Adds ``piece`` (from 0), ``start`` (the text's ids before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit integers).  The text is left out, other
    columns are carried along, and those named like an added one are replaced.  A null text counts as empty: only its end id.
    ``tokenizer_dir`` holds the vocabulary files and defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    added = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    carried = [c for c in docs.columns if c != text_col and c.lower() not in added]
    new = StructType.fromDDL("piece int, start long, length long, ids_crc32 long, ids binary")
    fields = StructType(docs.select(*carried).schema.fields + new.fields[: len(added)])
    end = array("I", [END_ID]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(*vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, out = [], []
                for i, text in enumerate(part.column(0).to_pylist()):
                    ids = words.of_text(text or "") + end
                    total = len(ids) // 4
                    start, stop = 0, (total - 1) % capacity + 1
                    for piece in range(-(-total // capacity)):
                        own = ids[start * 4 : stop * 4]
                        rows.append(i)
                        out.append((piece, start, stop - start, zlib.crc32(own), own)[: len(added)])
                        start, stop = stop, stop + capacity
                kept = part.select(range(1, part.num_columns)).take(pa.array(rows, pa.int64()))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                new = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *new], names=fields.names)

    return docs.select(text_col, *carried).mapInArrow(cut, fields)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset for each length: where the squared counts of open bins per gap sum to the least.

    With N[g] open bins of gap g, a piece of length l that goes into gap g changes half the sum by
    N[g - l] - N[g] + 1, and a new bin changes it by N[capacity - l] + 1/2; filled bins don't count.
    Of equal changes the smallest gap wins.
    """
    grows = np.zeros(capacity + 1)  # N[g]; one half less than nothing for a filled bin
    grows[0] = -0.5
    shrinks = np.full(capacity + 1, -np.inf)  # N[g] - 1 where there is an open bin
    shrinks[capacity] = -0.5
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        left = int(np.argmin(grows[: capacity + 1 - length] - shrinks[length:]))
        gap = left + length
        if gap == capacity:
            chosen, made = made, made + 1
        else:
            chosen = open_bins[gap].pop()
            grows[gap] -= 1
            shrinks[gap] = grows[gap] - 1 if grows[gap] else -np.inf
        if left:
            open_bins[left].append(chosen)
            grows[left] += 1
            shrinks[left] = grows[left] - 1
        bins[i], offsets[i] = chosen, capacity - gap
    return bins, offsets


def repacked(lengths: np.ndarray, capacity: int, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """``sum_of_squares``, after which the contents of bins that are not full are packed anew as long as bins can be saved.

    Turns in random order, always the same one, alternate with turns from long to short.
    """
    bins, offsets = sum_of_squares(lengths, capacity)
    draw = np.random.default_rng(0)
    for turn in range(rounds):
        used, bins = np.unique(bins, return_inverse=True)
        if len(used) * capacity < lengths.sum() + capacity:
            break
        loose = np.flatnonzero(np.bincount(bins, weights=lengths)[bins] < capacity)
        loose = draw.permutation(loose) if turn % 2 else loose[np.argsort(-lengths[loose], kind="stable")]
        again, places = sum_of_squares(lengths[loose], capacity)
        if again.max() < len(np.unique(bins[loose])):
            bins[loose], offsets[loose] = again + len(used), places
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``capacity`` tokens.

    ``length`` is a piece's number of tokens, 1 to ``capacity``.  Full pieces are sequences of their own.  The others
    are dealt evenly into groups of about ``group_pieces``, each packed by the sum-of-squares rule, longest first; only their
    lengths are gathered for it.
    Columns named like an added one are replaced.  An empty table gives an empty result.
    """
    row, group = unused("row", pieces.columns), unused("group", pieces.columns)
    pieces = pieces.select(*[c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")])
    pieces = saved(pieces.withColumn(row, F.monotonically_increasing_id()))
    full = F.col("length") >= capacity
    groups = max(1, round(pieces.where(~full).count() / group_pieces))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", row], ascending=[False, True], ignore_index=True)
        bins, offsets = repacked(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({row: rows[row], "sequence_id": (rows[group].to_numpy() << 32) | bins, "offset": offsets})

    dealt = pieces.where(~full).select(row, "length", F.pmod(F.xxhash64(row), F.lit(groups)).alias(group))
    places = dealt.groupBy(group).applyInPandas(place, f"`{row}` long, sequence_id long, offset long")
    alone = pieces.where(full).withColumn("sequence_id", -F.col(row) - 1).withColumn("offset", F.lit(0).cast("long"))
    return pieces.join(places, row).drop(row).unionByName(alone.drop(row))
