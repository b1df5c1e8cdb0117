"""A positional inverted index over documents, and phrase search in it.

The index is split by document: each row covers a few thousand texts and
holds, for every term in them, the sorted list of its positions. A phrase is
found by taking the position list of its rarest term and intersecting it with
the lists of its other terms, rarest first, each shifted by the term's offset
in the phrase. Because a row holds all terms of its documents, lists never
move between executors, and a term as frequent as "the" is spread over as
many rows as there are documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import byte_view, chunks, words
from ledgerlens.session import new_run_dir

_INDEX_SCHEMA = (
    "doc_ids array<bigint>, n_words array<bigint>, terms binary, counts binary, gaps binary"
)

#: Bytes of test texts that are broadcast at once; more are searched in turns.
SLICE_BYTES = 32 << 20


def build_index(docs: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Index the words of ``docs`` (``doc_id, text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, letters
    folded to lower case. Every row of ``docs`` is indexed, a null text as one
    without words. ``gaps`` has the differences between the positions of each
    term; positions count words through the block, skipping one after every
    document, so that no phrase reaches from one text into the next.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", block_bytes):
                hashes, ends = words(*byte_view(part.column("text")), "alnum")
                n_words = np.diff(ends)
                place = np.arange(len(hashes)) + np.repeat(np.arange(len(n_words)), n_words)
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes, return_counts=True)
                gaps = np.diff(place[order], prepend=0).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("doc_id").cast(pa.int64()).to_pylist()], pa.list_(pa.int64())), pa.array([n_words], pa.list_(pa.int64()))]
                    + [pa.array([x.tobytes()], pa.binary()) for x in (terms, counts.astype(np.uint32), gaps)],
                    ["doc_ids", "n_words", "terms", "counts", "gaps"],
                )

    return docs.select("doc_id", "text").mapInArrow(build, _INDEX_SCHEMA)


def store_index(spark: SparkSession, index: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``index`` to ``path`` (a new shared folder by default) and read it back."""
    path = path or new_run_dir(spark, "positional-index")
    index.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@dataclass
class Phrases:
    """Distinct runs of words to look for, each belonging to an item."""

    items: list[str | None]
    hashes: np.ndarray  # words of all items
    item: np.ndarray  # of each phrase
    start: np.ndarray  # first word of each phrase
    length: np.ndarray

    @staticmethod
    def of(table: pa.Table, window: int) -> Phrases:
        """The windows of ``window`` words of each item (``item_id, text``).

        An item of fewer words, but not none, is one phrase.
        """
        text = table["text"].combine_chunks()
        text = pa.concat_arrays(text.chunks) if isinstance(text, pa.ChunkedArray) else text
        hashes, ends = words(*byte_view(text), "alnum")
        n = np.diff(ends)
        per_item = np.where(n >= window, n - window + 1, (n > 0).astype(np.int64))
        item = np.repeat(np.arange(len(n)), per_item)
        first = np.concatenate(([0], np.cumsum(per_item)))[:-1]
        start = ends[:-1][item] + np.arange(len(item)) - first[item]
        ids = [None if x is None else str(x) for x in table["item_id"].to_pylist()]
        return Phrases(ids, hashes, item, start, np.minimum(n, window)[item])


class Postings:
    """Position lists of one row of the index."""

    def __init__(self, terms: bytes, counts: bytes, gaps: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.places = np.cumsum(np.frombuffer(gaps, np.int32), dtype=np.int64)
        self.keys = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) | self.places

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word's term, -1 if the block has no such word."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def has(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether ``term[i]`` stands at ``place[i]``."""
        key = (term << 32) | np.maximum(place, 0)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return (self.keys[at] == key) & (place >= 0)

    def occurrences(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """All places where a phrase occurs: (phrase number, first position)."""
        width = int(phrases.length.max(initial=0))
        term = self.rows_of(phrases.hashes)
        missing = np.concatenate(([0], np.cumsum(term < 0)))
        live = np.flatnonzero(missing[phrases.start + phrases.length] == missing[phrases.start])
        if not len(live):
            return live, live
        offset = np.arange(width)
        inside = offset < phrases.length[live, None]
        terms = term[np.where(inside, phrases.start[live, None] + offset, phrases.start[live, None])]
        rarity = np.where(inside, self.counts[terms], np.iinfo(np.int64).max)
        order = np.argsort(rarity, axis=1, kind="stable")
        row = np.arange(len(live))
        rarest = terms[row, order[:, 0]]
        n = self.counts[rarest]
        which = np.repeat(row, n)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        start = self.places[self.first[rarest][which] + nth] - order[which, 0]
        for k in range(1, width):
            at = order[which, k]
            keep = ~inside[which, at] | self.has(terms[which, at], start + at)
            which, start = which[keep], start[keep]
        return live[which], start


def find_phrases(index: DataFrame, test: DataFrame, window: int = 13) -> DataFrame:
    """Where the texts of ``test`` (``item_id, text``) recur in the indexed documents.

    Returns one row per indexed document: ``doc_id``, ``n_words``, ``hits``
    (numbers of the words that lie in an occurrence of any window of
    ``window`` item words, ascending) and ``item_ids`` (of the items with
    such a window, as strings, distinct and sorted; a null id is left out).
    Test texts are broadcast in slices of about ``SLICE_BYTES``, so that a
    test collection of any size works.
    """
    spark = index.sparkSession
    total = test.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // SLICE_BYTES + 1
    index = index.withColumn("block", F.monotonically_increasing_id()) if slices > 1 else index.withColumn("block", F.lit(0).cast("long"))
    parts = []
    for k in range(slices):
        table = test.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).select("item_id", "text").toArrow()
        parts.append(_search(index, spark.sparkContext.broadcast(Phrases.of(table, window))))
    if slices == 1:
        return parts[0].drop("block", "place")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return found.groupBy("block", "place", "doc_id", "n_words").agg(merged("hits"), merged("item_ids")).drop("block", "place")


def _search(index: DataFrame, shared) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                n_words = np.array(row["n_words"], np.int64)
                first = np.cumsum(n_words + 1) - n_words - 1  # position of each document's first word
                which, start = Postings(row["terms"], row["counts"], row["gaps"]).occurrences(phrases)
                change = np.zeros(int((n_words + 1).sum()) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + phrases.length[which], -1)
                hit = np.flatnonzero(np.cumsum(change) > 0)
                ends = np.searchsorted(hit, np.append(first, len(change)))
                doc = np.searchsorted(first, hit, "right") - 1
                found: dict[int, set[str]] = {}
                pairs = np.unique(np.stack((np.searchsorted(first, start, "right") - 1, phrases.item[which])), axis=1)
                for d, i in pairs.T.tolist():
                    if phrases.items[i] is not None:
                        found.setdefault(d, set()).add(phrases.items[i])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(n_words), row["block"])),
                        pa.array(np.arange(len(n_words))),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(n_words),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hit - first[doc])),
                        pa.array([sorted(found.get(d, ())) for d in range(len(n_words))], pa.list_(pa.string())),
                    ],
                    ["block", "place", "doc_id", "n_words", "hits", "item_ids"],
                )

    return index.mapInArrow(search, "block long, place long, doc_id long, n_words long, hits array<bigint>, item_ids array<string>")


def find_near(index: DataFrame, words_wanted: list[str], within: int) -> DataFrame:
    """Documents where all ``words_wanted`` stand within ``within`` consecutive words.

    Order does not matter. Returns ``doc_id`` and ``place``, the number of an
    occurrence of the rarest word that has all the others close enough: all
    of them lie in one window of ``within`` words that holds it.
    """
    wanted, _ = words(*byte_view(pa.array([" ".join(words_wanted)])), "alnum")
    wanted = np.unique(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lists = Postings(row["terms"], row["counts"], row["gaps"])
                terms = lists.rows_of(wanted)
                if not len(terms) or (terms < 0).any():
                    continue
                terms = terms[np.argsort(lists.counts[terms], kind="stable")]
                n_words = np.array(row["n_words"], np.int64)
                first = np.cumsum(n_words + 1) - n_words - 1
                places = [lists.places[lists.first[t] : lists.first[t] + lists.counts[t]] for t in terms]
                near = np.zeros(len(places[0]), bool)
                doc = np.searchsorted(first, places[0], "right") - 1
                for back in range(within):  # windows that start `back` words before the rarest word
                    start = np.maximum(places[0] - back, first[doc])
                    end = np.minimum(start + within, first[doc] + n_words[doc])
                    near |= np.logical_and.reduce([np.searchsorted(p, end) > np.searchsorted(p, start) for p in places])
                ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc[near]))
                yield pa.RecordBatch.from_arrays([ids, pa.array((places[0] - first[doc])[near])], ["doc_id", "place"])

    return index.mapInArrow(search, "doc_id long, place long")


def contamination(docs: DataFrame, test: DataFrame, window: int = 13, words_per_hit: int = 20) -> DataFrame:
    """Judge every document of ``docs`` against the texts of ``test``.

    Adds ``contaminated`` to the result of :func:`find_phrases`: true if any
    word is hit, and there are at most ``words_per_hit`` words for each hit word.
    """
    found = find_phrases(store_index(docs.sparkSession, build_index(docs)), test, window)
    n_hit = F.size("hits")
    return found.withColumn("contaminated", (n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words")))
