"""Whole-batch text work on Arrow string columns with numpy.

Words are maximal runs of bytes other than space and tab to carriage return,
so they can be found on the UTF-8 bytes of a whole column at once, without a
Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; 64-bit work arrays take eight times this.
BLOCK = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, all other bytes unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.frombuffer(LOWER, dtype=np.uint8).astype(np.uint64) + np.uint64(1))
_tables: dict[str, np.ndarray] = {}


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    return _tables["up"], _tables["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and row offsets into them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _blocks(data: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK`` bytes that cut no word."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not (SPACE[data[end]] or first[end]):
            end += 1
        yield at, end
        at = end


def words(data: np.ndarray, offsets: np.ndarray, hashed: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded 64-bit hashes of all words in order, and word offsets by row.

    With ``hashed`` false the first array holds only the words' byte positions.
    """
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts, hashes = [], []
    for at, end in _blocks(data, first):
        block = data[at:end]
        word = ~SPACE[block]
        edge = np.empty(len(block) + 1, dtype=bool)
        edge[0] = edge[-1] = True
        edge[1:-1] = first[at + 1 : end]
        begin = np.flatnonzero(word & (edge[:-1] | np.concatenate(([True], ~word[:-1]))))
        starts.append(begin + at)
        if hashed:
            stop = np.flatnonzero(word & (edge[1:] | np.concatenate((~word[1:], [True])))) + 1
            up, down = _tables_for(len(block) + 1)
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[block] * up[: len(block)], out=sums[1:])
            hashes.append(mix((sums[stop] - sums[begin]) * down[begin]))
    where = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    counts = np.searchsorted(where, offsets)
    if not hashed:
        return where, counts
    return (np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)), counts


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for the ``width`` words from each position of one text.

    A text with fewer words is one shingle; a text without words has none.
    """
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)
