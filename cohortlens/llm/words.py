"""Words of many texts at once, as NumPy arrays, for use inside Spark tasks.

Texts are UTF-8 bytes. A translation table turns every separator byte into a
space, so splitting, hashing and locating words needs no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))

#: Bytes of text handled at once; bounds the memory of the arrays below.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    data: bytes  # all texts after translation, a space behind each
    start: np.ndarray  # first byte of each word in data
    end: np.ndarray  # byte after each word
    code: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # for each text, its first word; one more entry closes the last text


def separator_table(keep: bytes | None = None, lower: bool = True) -> bytes:
    """A table for ``bytes.translate``: separators become spaces, A-Z optionally a-z.

    ``keep`` lists the bytes that make words; without it, all but white space do.
    """
    table = bytearray(range(256))
    if lower:
        for a, b in zip(UPPER, LOWER, strict=True):
            table[a] = b
    for b in range(256):
        if (b in SPACES) if keep is None else (table[b] not in keep):
            table[b] = 32
    return bytes(table)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept up to a block's length."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class SpanHash:
    """Hashes of arbitrary spans of a sequence of bytes or 64-bit codes, in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
        self._sum = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, n), out=self._sum[1:])
        self._inverse = _power(_BASE_INVERSE, n + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every span of ``length`` bytes, by start."""
        last = len(self._sum) - length
        return mix((self._sum[length:] - self._sum[:last]) * self._inverse[:last])


def split_words(texts: list[bytes], table: bytes) -> Words:
    """All words of ``texts``, which a word never crosses."""
    data = (b" ".join(texts) + b" ").translate(table)
    x = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], x != 32))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    begin = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return Words(data, start, end, SpanHash(x).spans(start, end), np.searchsorted(start, begin))


def blocks(texts: list[bytes | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``size`` bytes with the index of their first; null is empty."""
    at, run, held = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if run and held + len(text) > size:
            yield at, run
            at, run, held = i, [], 0
        run.append(text)
        held += len(text)
    if run:
        yield at, run
