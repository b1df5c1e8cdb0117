"""Byte-level BPE: encode texts to token ids and back, as a tree reduction.

Encoding is a monoid: the ids of two neighbouring stretches determine those of
both together. A stretch is halved until it is short, and short ones are merged
by rank. Two neighbours are joined by merging a window around their border
anew. A list of tokens is the encoding of its text exactly if every two
adjacent tokens are the encoding of theirs, so once the window's outermost
tokens come out as they were, all tokens beyond them stand. Until then the
window grows.

Texts are first cut by the tokenizer's split pattern, whose matches are never
merged with each other; there, joining is concatenation. So is all of decoding.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import chunks

#: The split pattern published with the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Where any text can be cut: no match of the split pattern goes on into white
#: space that follows something else, or looks back over it.
_BORDER = regex.compile(r"\S(?=\s)")

#: Bytes that are merged at once, and characters that are split at once.
_LEAF = 32
_SLICE = 1 << 18

#: Rows that are decoded before their bytes are sent on.
_ROWS = 256

#: Matches whose ids a Python worker remembers.
_REMEMBERED = 200_000


class BytePairs:
    """A vocabulary of byte strings with their merge ranks, which are also their ids.

    Every single byte must be in it, and a token must rank after the merges it
    is made of, as it does in any vocabulary found by merging.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks, self._pattern = ranks, pattern
        self._prepare()

    def __getstate__(self) -> tuple:
        return self._ranks, self._pattern

    def __setstate__(self, state: tuple) -> None:
        self._ranks, self._pattern = state
        self._prepare()

    def _prepare(self) -> None:
        self._split = regex.compile(self._pattern).findall
        self._known: dict[str, bytes] = {}

    @cached_property
    def _bytes(self) -> dict[int, bytes]:
        return {i: token for token, i in self._ranks.items()}

    @cached_property
    def _singles(self) -> np.ndarray:
        return np.array([self._ranks[bytes([k])] for k in range(256)], np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every two ids that make a token together, as one sorted number, and that token's id."""
        rank = self._ranks.get
        splits = ((rank(token[:k]), rank(token[k:]), i) for token, i in self._ranks.items() for k in range(1, len(token)))
        flat = (x for a, b, i in splits if a is not None and b is not None for x in (a << 32 | b, i))
        pairs = np.fromiter(chain((-2, 0), flat), np.int64).reshape(-1, 2)
        return tuple(pairs[np.argsort(pairs[:, 0])].T.copy())

    def merge(self, data: bytes) -> list[int]:
        """Ids of a short stretch: the lowest ranking pair is merged until none is left."""
        rank, none = self._ranks.get, len(self._ranks)
        if data in self._ranks:
            return [self._ranks[data]]
        parts = [data[i : i + 1] for i in range(len(data))]
        found = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while found and (lowest := min(found)) < none:
            at = found.index(lowest)
            pair = parts[at] + parts[at + 1]
            if found.count(lowest) == 1:
                parts[at : at + 2] = [pair]
                del found[at]
                if at:
                    found[at - 1] = rank(parts[at - 1] + pair, none)
                if at < len(found):
                    found[at] = rank(pair + parts[at + 1], none)
                continue
            merged = parts[:at]
            while at < len(parts):  # all places of this pair, from the left
                here = at < len(found) and found[at] == lowest
                merged.append(pair if here else parts[at])
                at += 2 if here else 1
            parts = merged
            found = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        return [self._ranks[p] for p in parts]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two neighbouring stretches together."""
        width = 1
        while True:
            near, far = left[-width:], right[:width]
            window = self.merge(self.decode(near + far))
            left_stands = width >= len(left) or window[0] == near[0]
            right_stands = width >= len(right) or window[-1] == far[-1]
            if left_stands and right_stands:
                return left[:-width] + window + right[width:]
            width *= 2

    def merge_all(self, stretches: list[bytes]) -> list[bytes]:
        """The same as :meth:`merge` for each of many short stretches, side by side.

        Ids come as bytes, four for each, which take a fraction of a list's memory.
        """
        ends = np.cumsum([len(x) for x in stretches])
        ids = self._singles[np.frombuffer(b"".join(stretches), np.uint8)]
        inner = np.ones(len(ids), bool)  # whether the next part belongs to the same stretch
        inner[ends - 1] = False
        none = len(self._ranks)
        together, merged = self._pairs
        done, place = [], np.arange(len(ids))
        while len(ids):
            pairs = np.where(inner, ids << 32 | np.append(ids[1:], 0), -1)
            at = np.minimum(np.searchsorted(together, pairs), len(together) - 1)
            rank = np.where(together[at] == pairs, merged[at], none)
            starts = np.flatnonzero(np.append(True, ~inner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(ids)))
            active = np.repeat(lowest < none, sizes)
            done.append((place[~active], ids[~active]))
            merges = active & (rank == np.repeat(lowest, sizes))
            # Of overlapping places, as in a run of one letter, every other one from the left.
            first = np.flatnonzero(merges & ~np.append(False, merges[:-1]))
            at = np.flatnonzero(merges)
            at = at[(at - first[np.searchsorted(first, at, "right") - 1]) % 2 == 0]
            ids[at] = rank[at]
            inner[at] = inner[at + 1]
            active[at + 1] = False
            ids, inner, place = ids[active], inner[active], place[active]
        place, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        cuts = np.searchsorted(place[order], ends)
        flat = ids[order].astype(np.int32).tobytes()
        return [flat[4 * a : 4 * b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

    def encode_matches(self, matches: list[bytes]) -> Iterator[bytes]:
        """Ids, four bytes each, of non-empty matches of the split pattern, however long."""

        def leaves(data: bytes) -> Iterator[bytes]:
            if len(data) <= _LEAF:
                yield data
            else:
                yield from leaves(data[: len(data) // 2])
                yield from leaves(data[len(data) // 2 :])

        def joined(size: int) -> list[int]:
            if size <= _LEAF:
                return np.frombuffer(next(merged), np.int32).tolist()
            return self.join(joined(size // 2), joined(size - size // 2))

        merged = iter(self.merge_all([leaf for data in matches for leaf in leaves(data)]) if matches else [])
        return (next(merged) if len(data) <= _LEAF else np.array(joined(len(data)), np.int32).tobytes() for data in matches)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. A long text is halved while it can be cut."""
        long = {i: border.end() for i, t in enumerate(texts) if len(t) > _SLICE and (border := _BORDER.search(t, len(t) // 2))}
        if long:
            halves = {i: np.concatenate([self.encode([half])[0] for half in (texts[i][:end], texts[i][end:])]) for i, end in long.items()}
            others = iter(self.encode([t for i, t in enumerate(texts) if i not in long]))
            return [halves[i] if i in long else next(others) for i in range(len(texts))]
        matches, known = [self._split(t) for t in texts], self._known
        if len(known) > _REMEMBERED:
            known.clear()
        new = list(set().union(*matches).difference(known))
        known.update(zip(new, self.encode_matches([m.encode("utf-8", "surrogatepass") for m in new])))
        return [np.frombuffer(b"".join(map(known.__getitem__, m)), np.int32) for m in matches]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))


def load_ranks(path: str) -> BytePairs:
    """The vocabulary in a file of lines ``<token in base64> <rank>``."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode(spark: SparkSession, text: Column, vocabulary: BytePairs) -> Column:
    """Column ``array<int>`` with the token ids of a text column.

    A null or empty text has none. The vocabulary is broadcast; it has some
    ten thousand tokens, whatever the corpus. A long text is worked on in
    slices, so that only its ids are held whole.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 4 * _SLICE):
                ids = shared.value.encode([t or "" for t in part.column(0).to_pylist()])
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    # Marked so that what is made of the ids does not encode the text once more.
    return ids_of.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, vocabulary: BytePairs) -> Column:
    """Column ``binary`` with the bytes that an ``array<int>`` column of token ids stands for.

    Null is empty. Bytes rather than text: a token can end inside a character.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for start in range(0, len(lists), _ROWS):
                part = lists.slice(start, _ROWS)
                yield pa.array([shared.value.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part], pa.binary())

    return bytes_of(ids)
