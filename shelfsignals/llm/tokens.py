"""Vectorised word splitting and hashing of Arrow string columns inside a task.

Works on the UTF-8 bytes of a whole batch at once. A word is a maximal run of bytes of the
given class, so multi-byte characters stay inside words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Words are runs of ASCII letters, digits and every non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: Bytes of text hashed at a time; a power of two.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(_BASE)
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of a batch: ``hashes`` in text order, ``bounds[i]:bounds[i+1]`` those of row i."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split_words(column: pa.Array, members: np.ndarray) -> Words:
    """Lower-case A-Z, split every text into words of ``members`` and hash each word.

    Null texts have no words. Equal words have equal hashes in every batch and task.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    text = _LOWER[data]
    inside = members[text]
    before = np.empty(len(inside), dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(text)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(inside), dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(_hash_runs(text, starts, ends), np.searchsorted(starts, offsets))


def _hash_runs(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of all runs, taken in pieces of the text that are cut between runs.

    A piece bounds the memory for its sums and powers, whatever the length of the text.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + PIECE, "right")))
        hashes[at:to] = _hash_piece(text[first:ends[to - 1]], starts[at:to] - first, ends[at:to] - first)
        at = to
    return hashes


def _hash_piece(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the runs of one piece from one running sum.

    The sum up to a run's end less that up to its start is the run's polynomial times a power
    of the odd base, which its inverse modulo 2**64 takes out again.
    """
    n = max(PIECE, 1 << int(len(text)).bit_length())
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[text] * _powers(_BASE, n)[:len(text)], out=sums[1:])
    runs = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), n)[starts]
    return mix(runs + (ends - starts).astype(np.uint64))


def shingles(words: Words, size: int) -> Words:
    """Sorted distinct hashes of ``size`` consecutive words of each row.

    A row with fewer words, but not none, has one shingle: its whole sequence.
    """
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    rows = np.repeat(np.arange(len(n)), n)
    at = bounds[:-1][rows] + (np.arange(out_bounds[-1]) - out_bounds[:-1][rows])
    last = bounds[1:][rows]
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = at + k < last
        word = np.where(there, h[np.minimum(at + k, len(h) - 1)], np.uint64(0)) if len(h) else value
        value = mix(value * _ODD + word + np.uint64(k + 1))
    new = np.ones(len(value), dtype=bool)
    for a, b in zip(out_bounds[:-1], out_bounds[1:]):
        if b - a > 1:
            one = value[a:b]
            one.sort()
            np.not_equal(one[1:], one[:-1], out=new[a + 1:b])
    kept = np.concatenate([[0], np.cumsum(new)])
    return Words(value[new], kept[out_bounds])


def slices(batches, column: str = "text", limit: int = 4 << 20):
    """The batches cut so that each holds about ``limit`` bytes of ``column`` or a single row."""
    for batch in batches:
        size = batch.column(column).nbytes
        step = max(1, int(len(batch) * limit / max(size, 1)))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            if len(part) > 1 and part.column(column).nbytes > 2 * limit:
                yield from slices([part.slice(0, len(part) // 2), part.slice(len(part) // 2)],
                                  column, limit)
            else:
                yield part
