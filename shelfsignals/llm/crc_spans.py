"""CRC-32 of many spans of one buffer at once.

For messages of one length, CRC-32 is an exclusive or of one contribution per byte, which depends only
on the byte and its distance from the end, and of a constant for the length. So a table by distance and
byte, one gather and one ``bitwise_xor.reduceat`` give the checksums of all spans together. Spans longer
than the table are folded block by block.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Bytes covered by the position table; longer spans are folded in blocks of as many.
BLOCK = 64
POLYNOMIAL = 0xEDB88320


def _position_table() -> np.ndarray:
    """``[d, b]``: what byte ``b`` adds to the checksum when ``d`` bytes follow it."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, (last >> 1) ^ np.uint32(POLYNOMIAL), last >> 1)
    table = np.empty((BLOCK, 256), dtype=np.uint32)
    table[0] = last
    for d in range(1, BLOCK):
        table[d] = (table[d - 1] >> 8) ^ last[table[d - 1] & 255]
    return table


TABLE = _position_table()
#: Checksums of zero bytes, by how many there are.
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32)


def _contributions(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exclusive or of the table entries of every span; all lengths are from 1 to ``BLOCK``."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1])
    after = np.repeat(ends, lengths) - 1 - at
    at += np.repeat(starts - ends + lengths, lengths)
    return np.bitwise_xor.reduceat(TABLE.ravel()[(after << 8) + data[at]], ends - lengths)


def _advance(state: np.ndarray) -> np.ndarray:
    """The contributions in ``state`` after another ``BLOCK`` bytes follow."""
    out = TABLE[BLOCK - 1][state & 255]
    for k in range(1, 4):
        out = out ^ TABLE[BLOCK - 1 - k][(state >> np.uint32(8 * k)) & 255]
    return out


def crc32_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every ``data[start:start + length]``; an empty span has 0."""
    out = np.zeros(len(starts), dtype=np.uint32)
    short = np.flatnonzero((lengths > 0) & (lengths <= BLOCK))
    if len(short):
        out[short] = _contributions(data, starts[short], lengths[short]) ^ ZEROS[lengths[short]]
    long = np.flatnonzero(lengths > BLOCK)
    if len(long):
        # Longest first, so that the spans with a further block are always the leading ones.
        long = long[np.argsort(-lengths[long], kind="stable")]
        head = (lengths[long] - 1) % BLOCK + 1
        state = _contributions(data, starts[long], head)
        at, blocks = starts[long] + head, (lengths[long] - head) // BLOCK
        for done in range(int(blocks[0])):
            n = np.searchsorted(-blocks, -done)
            full = np.full(n, BLOCK)
            state[:n] = _advance(state[:n]) ^ _contributions(data, at[:n] + done * BLOCK, full)
        sizes, which = np.unique(lengths[long], return_inverse=True)
        out[long] = state ^ np.array([_zeros(int(n)) for n in sizes], dtype=np.uint32)[which]
    return out


def _zeros(n: int) -> int:
    """Checksum of ``n`` zero bytes."""
    crc, block = 0, bytes(1 << 16)
    for _ in range(n >> 16):
        crc = zlib.crc32(block, crc)
    return zlib.crc32(block[:n & 0xFFFF], crc)
