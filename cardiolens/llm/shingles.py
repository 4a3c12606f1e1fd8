"""Hashes of words, word n-grams and lines, computed over whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cardiolens.llm.frames import text_slices

SLICE_BYTES = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64

_random = np.random.default_rng(20_240_229)
LETTERS = _random.integers(1, 2**63, 256, dtype=np.uint64)
LETTERS[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1]
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Also breaks words at ASCII signs, so that changed punctuation leaves words alike.
SIGNS = SPACES | np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(STEP), -1, 2**64))
    up, down = np.full(length, STEP), np.full(length, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``data[start:end]``, equal for equal bytes; A-Z count as a-z."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, texts: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts that lie one after the other; ``texts`` has their offsets."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter = ~breaks[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    inner = texts[(texts > 0) & (texts < len(data))]
    first[inner] = letter[inner]
    last = letter.copy()
    last[:-1] &= ~letter[1:]
    last[inner - 1] = letter[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def text_words(texts: pa.Array, breaks: np.ndarray = SPACES) -> Iterator[tuple[int, np.ndarray]]:
    """Index of each text in turn, with the hashes of its words."""
    for first, last, data, offsets in text_slices(texts, SLICE_BYTES):
        starts, ends = word_spans(data, offsets, breaks)
        hashes = span_hashes(data, starts, ends)
        cuts = np.searchsorted(starts, offsets)
        for i in range(last - first):
            yield first + i, hashes[cuts[i] : cuts[i + 1]]


def text_lines(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``text_words``, with the index of the word that follows each line feed."""
    for first, last, data, offsets in text_slices(texts, SLICE_BYTES):
        starts, ends = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        feeds = np.flatnonzero(data == ord("\n"))
        after, cuts, lines = np.searchsorted(starts, feeds), np.searchsorted(starts, offsets), np.searchsorted(feeds, offsets)
        for i in range(last - first):
            yield first + i, hashes[cuts[i] : cuts[i + 1]], after[lines[i] : lines[i + 1]] - cuts[i]


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; of fewer words, the whole sequence as one; of none, none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * STEP + words[i : len(words) - size + 1 + i]
    return mixed(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted different values of ``hashes``."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes
