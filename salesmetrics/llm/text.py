"""Vectorised word hashing over Arrow string columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  All functions work on
whole texts and process a column in chunks of about a megabyte, so memory
stays near that size plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20
# Words longer than this are hashed with a random factor per position.
POWER_BYTES = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``size`` bytes together; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


@cache
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to a word, and a random value (the same for A-Z and a-z)."""
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return inside, values


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def _long_words(part: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``starts``; the factors depend on the position within the word alone.

    Powers modulo 2^64 don't tell long words of a regular pattern apart
    (a Thue-Morse sequence of two letters and the one with these swapped).
    """
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    letters = _byte_tables()[1][part[np.repeat(starts, sizes) + place]]
    factors = mix((np.arange(sizes.max(), dtype=np.uint64) + np.uint64(1)) * _BASE) | np.uint64(1)
    return mix(np.add.reduceat(letters * factors[place], first))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of consecutive texts: their hashes, first bytes, end bytes, and each text's first word.

    ``offsets`` bounds the texts within ``data``.  Byte positions count from
    ``offsets[0]``; the last array has one entry more than there are texts.
    """
    inside, values = _byte_tables()
    part = data[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    if not len(part):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    member = inside[part]
    opens = member.copy()
    opens[1:] &= ~member[:-1]
    closes = member.copy()
    closes[:-1] &= ~member[1:]
    edges = bounds[(bounds > 0) & (bounds < len(part))]
    opens[edges] = member[edges]
    closes[edges - 1] = member[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _power_tables(len(part) + 1)
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(values[part] * power[:len(part)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    long = np.flatnonzero(ends - starts > POWER_BYTES)
    if len(long):
        hashes[long] = _long_words(part, starts[long], (ends - starts)[long])
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words (in order), by position of its first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    odd = np.random.default_rng(11).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += hashes[k:k + count] * odd[k]
    return mix(total)
