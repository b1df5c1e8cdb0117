"""Vectorised work on the UTF-8 bytes of Arrow text columns.

A text column of an Arrow batch is one long byte buffer with an offset per
row. The functions here tokenise and hash that buffer with numpy, so no
Python string is made per row or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; numpy temporaries take about 40 times this.
CHUNK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows of a string column, and each row's start in them.

    Returns ``(data, offsets)``; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    A null row is empty.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into row ranges with about ``max_bytes`` of ``column``.

    A longer text comes alone in its range; no text is cut.
    """
    _, offsets = byte_view(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``.

    Equal strings have equal hashes wherever they lie; a span costs the same
    whatever its length, because the hash is a difference of running sums.
    """
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _power_table(_BASE, n), out=total[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), n + 1)
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@cache
def _tables(kind: str) -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    inside = np.ones(256, bool)
    if kind == "alnum":  # digits, ASCII letters and everything beyond ASCII
        inside[:128] = False
        inside[48:58] = inside[65:91] = inside[97:123] = True
    else:  # all but space, tab, line ends, vertical tab and form feed
        inside[[32, 9, 10, 11, 12, 13]] = False
    return lower, inside


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of every row, and the rows' offsets among them.

    ``kind`` is ``"alnum"`` (runs of ASCII letters, digits and non-ASCII
    characters) or ``"space"`` (runs of anything but ASCII white space).
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    mask = _tables(kind)[1][data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], mask[:-1]))
    starts = np.flatnonzero(mask & (~before | first[:-1]))
    after = np.concatenate((mask[1:], [False]))
    ends = np.flatnonzero(mask & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every row, ASCII letters folded to lower case.

    Words are those of :func:`word_spans`. Returns ``(hashes, word_offsets)``:
    the words of row ``i`` are ``hashes[word_offsets[i]:word_offsets[i + 1]]``.
    """
    starts, ends, rows = word_spans(data, offsets, kind)
    return span_hashes(_tables(kind)[0][data], starts, ends), rows


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` consecutive words of every row.

    A row with fewer words, but not none, has one window of all its words.
    Returns ``(window_hashes, window_offsets)`` as :func:`words` does.
    """
    counts = np.diff(offsets)
    per_row = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_offsets = np.concatenate(([0], np.cumsum(per_row)))
    if not len(hashes):
        return np.empty(0, np.uint64), out_offsets
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    out = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        out += padded[k : k + len(hashes)] * np.uint64((_BASE * (2 * k + 1) ** 3) & _MASK)
    keep = np.repeat(offsets[:-1] - out_offsets[:-1], per_row) + np.arange(out_offsets[-1])
    result = mix(out[keep])
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[offsets[row] : offsets[row + 1]]
        with np.errstate(over="ignore"):
            value = np.uint64(len(own))
            for k, h in enumerate(own):
                value = value + h * np.uint64((_BASE * (2 * k + 1) ** 3) & _MASK)
        result[out_offsets[row]] = mix(np.array([value]))[0]
    return result, out_offsets


class Sequences:
    """Hashes of any stretch of a long list of word hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self._total = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * _power_table(_BASE, n), out=self._total[1:])
        self._back = _power_table(pow(_BASE, -1, 1 << 64), n + 1)

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to before ``end``."""
        return mix((self._total[end] - self._total[start]) * self._back[start] + (end - start).astype(np.uint64))

    def without(self, word: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The same, as if ``word`` were not there."""
        after = (self._total[end] - self._total[word + 1]) * self._back[1]
        before = self._total[word] - self._total[start]
        return mix((before + after) * self._back[start] + (end - start - 1).astype(np.uint64))
