"""Find the long strings that repeat within a few million bytes of text.

A suffix order gives the Burrows-Wheeler transform of the text. Intervals of
that order hold the suffixes that begin with one string; extending a string
backwards by one byte maps its interval to another. Doing so breadth first
visits strings by increasing length, and the first time an interval ends at a
place, the suffixes on both sides of it are known to agree in exactly that
many bytes. The search stops at the length that is asked for: places not
reached by then separate suffixes that agree in at least as many bytes.
"""

from __future__ import annotations

import numpy as np

#: Never part of UTF-8 text; ends every piece.
_STOP = 0xFF

_FIRST = 16  # agreement up to this length is read off the packed bytes


def _packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    out = np.zeros(len(text), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(text)]
    return out


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by at least their next ``depth`` bytes."""
    key, known = _packed(text), 8
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ordered = key[order]
        rank = np.zeros(len(text), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        after = np.zeros(len(text), np.uint64)
        after[: max(len(text) - known, 0)] = rank[known:]
        key, known = (rank << np.uint64(32)) | after, 2 * known


def agreement(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` agrees with the one before in ``length`` bytes."""
    n = len(text)
    packed = np.concatenate((_packed(text), np.zeros(8, np.uint64)))
    near, far = packed[order], packed[order + 8]
    same = near[1:] == near[:-1]
    apart = far[1:] ^ far[:-1]
    open_ = np.concatenate(([False], same & (apart == 0), [False]))  # not yet known to differ
    last = np.concatenate(([False], same & (apart > 0) & (apart < 256), [False]))  # differ in the sixteenth byte

    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)  # where the suffix that is one byte longer stands
    step[by_byte] = np.arange(n)
    equal = before[by_byte[1:]] == before[by_byte[:-1]]
    earlier, later = np.full(n, -1), np.full(n, n)
    earlier[by_byte[1:][equal]] = by_byte[:-1][equal]
    later[by_byte[:-1][equal]] = by_byte[1:][equal]

    edges = np.flatnonzero(~open_)
    chosen = np.flatnonzero(last[edges[1:]])
    start, end = edges[chosen], edges[chosen + 1]
    for _ in range(_FIRST, length):
        if not len(start):
            break
        size = end - start
        owner = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + start[owner]
        extends = before[place] != _STOP
        is_first = extends & (earlier[place] < start[owner])
        is_last = extends & (later[place] >= end[owner])
        lone = is_first & is_last
        low, high = place[is_first & ~lone], place[is_last & ~lone]
        # The first and last place of each (interval, byte) correspond in that order.
        low = low[np.lexsort((before[low], owner[is_first & ~lone]))]
        high = high[np.lexsort((before[high], owner[is_last & ~lone]))]
        start = np.concatenate((step[place[lone]], step[low]))
        end = np.concatenate((step[place[lone]], step[high])) + 1
        new = open_[end]
        start, end = start[new], end[new]
        open_[end] = False
    return open_[:-1]


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the offsets of its ``length``-byte strings found elsewhere too.

    Elsewhere is any other offset of any piece. A string never reaches from
    one piece into the next.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    text = np.frombuffer(bytes([_STOP]).join(pieces) + bytes([_STOP]), np.uint8)
    first = np.cumsum(sizes + 1) - sizes - 1
    whole = np.zeros(len(text) + 1, np.int64)
    long_enough = sizes >= length
    np.add.at(whole, first[long_enough], 1)
    np.add.at(whole, (first + sizes - length + 1)[long_enough], -1)
    whole = np.cumsum(whole)[:-1] > 0
    if not whole.any():
        return [np.empty(0, np.int64) for _ in pieces]
    order = suffix_order(text, length)
    run = np.cumsum(~agreement(text, order, length)) - 1
    counted = np.bincount(run, weights=whole[order])
    found = np.sort(order[whole[order] & (counted[run] > 1)])
    cuts = np.searchsorted(found, np.append(first, len(text)))
    return [found[a:b] - f for a, b, f in zip(cuts[:-1], cuts[1:], first)]
