"""Near-duplicate documents by MinHash bands, odd sketches and full-set checks.

1. Every text becomes its set of word shingles, and that a MinHash signature.
   Documents with equal sets are one class from here on.
2. Classes that share a band of the signature are candidates. In each band's
   bucket all members are compared with one of them, the pivot, instead of
   with each other.
3. The signature is folded into an odd sketch: each sample flips one bit of a
   bitmap. Equal samples cancel out, so the number of differing bits of two
   sketches estimates how many samples differ, most precisely where few do.
   Pairs whose estimate is clearly too low are not looked at further.
4. The other pairs are checked on their full shingle sets.
5. Where a bucket still holds several components, the members outside the
   largest one stream past all members, a block at a time, on their full sets.
   Only links that join two components come out. So no pair that shares a band
   is missed, although no bucket emits more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import byte_view, chunks, mix, windows, words
from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize

#: 32 bands of 4 samples: a pair of similarity 0.8 shares no band once in 20 million times.
_BANDS, _ROWS = 32, 4
_SAMPLES = _BANDS * _ROWS
_SKETCH_WORDS = 8

#: Shingles of the documents that one task compares with others.
_BLOCK = 1 << 19
_SKETCH_BITS = 64 * _SKETCH_WORDS

_SEEDS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS | np.uint64(1))[:, None]
_BAND_SEEDS = mix(np.arange(1000, 1000 + _BANDS, dtype=np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text."""
    hashes, ends = windows(*words(*byte_view(texts), "space"), size)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield np.unique(hashes[start:end])


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a non-empty shingle set."""
    least = np.full(_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096] * _FACTORS
        np.minimum(least, part.min(axis=1), out=least)
    return mix(least ^ _SEEDS)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as signed 64-bit words."""
    flips = np.bincount((samples % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def largest_distance(similarity: float, spread: float = 4.5) -> int:
    """Differing sketch bits beyond which a pair is less similar than ``similarity``.

    ``spread`` standard deviations of the number of differing samples are
    allowed for.
    """
    differing = _SAMPLES * (1 - similarity) + spread * (_SAMPLES * similarity * (1 - similarity)) ** 0.5
    bits = _SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / _SKETCH_BITS))
    return int(np.ceil(bits + spread * np.sqrt(bits / 8)))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, digest, band keys and odd sketch of every row of ``docs``."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                n = part.num_rows
                sizes, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.int64)
                bands, sketches = np.zeros((n, _BANDS), np.int64), np.zeros((n, _SKETCH_WORDS), np.int64)
                for i, shingles in enumerate(shingle_sets(part.column("text"), shingle_words)):
                    if len(shingles):
                        samples = signature(shingles)
                        sizes[i] = len(shingles)
                        digests[i] = np.array([shingles.sum(), mix(shingles).sum()]).view(np.int64)
                        rows = mix(samples.reshape(_BANDS, _ROWS) * np.array([1, 3, 5, 7], np.uint64)).sum(axis=1)
                        bands[i] = mix(rows ^ _BAND_SEEDS).view(np.int64)
                        sketches[i] = odd_sketch(samples)
                keys = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * _BANDS, pa.int32()), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes), *map(pa.array, digests.T.copy()), keys, *map(pa.array, sketches.T.copy())],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", *_SKETCH],
                )

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<bigint>, " + ", ".join(f"{c} long" for c in _SKETCH)
    return docs.select("doc_id", "text").mapInArrow(fingerprint, schema)


_SKETCH = [f"odd_{k}" for k in range(_SKETCH_WORDS)]


def _distance(a: str, b: str) -> Column:
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _SKETCH))


def _shingles_of(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle set of each document in ``ids``: ``id, shingles``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                each = list(shingle_sets(part.column("text"), shingle_words))
                ends = np.concatenate(([0], np.cumsum([len(x) for x in each])))
                values = np.concatenate(each).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    ["id", "shingles"],
                )

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.mapInArrow(sets, "id long, shingles array<bigint>")


def _confirmed(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets are similar enough."""
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(known.toDF("b", "y"), "b").join(known.toDF("a", "x"), "a")
        .where(100 * both >= percent * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


def _undecided(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the bands that still hold several components.

    Returns ``main`` (the largest component of a band they are in), ``id``,
    ``component`` and ``outside``: whether that is another than ``main``.
    """
    members = members.join(found.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", -F.col("component"), "component"))
    mixed = sizes.groupBy("band").agg(largest["component"].alias("main"), F.count("*").alias("components")).where("components > 1")
    return members.join(mixed, "band").select("main", "id", "component", (F.col("component") != F.col("main")).alias("outside")).distinct()


class Linked:
    """Documents that are compared with others, one by one, to find links between components."""

    def __init__(self, ids: list[int], components: list[int], sets: list[np.ndarray], percent: int):
        self._ids, self._components, self._percent = ids, np.array(components), percent
        self._sizes = np.array([len(x) for x in sets])
        owners = np.repeat(np.arange(len(sets)), self._sizes)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self._owners = owners[order]
        self._shingles, self._starts = np.unique(shingles[order], return_index=True)
        self._ends = np.append(self._starts[1:], len(order))
        self._joined: dict[int, int] = {}

    def _now(self, component: int) -> int:
        while component in self._joined:
            component = self._joined[component]
        return component

    def links(self, other: int, component: int, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """A link from document ``other`` to each component it joins to its own."""
        own = self._now(component)
        apart = self._components != own
        if not apart.any():
            return
        at = np.minimum(np.searchsorted(self._shingles, shingles), len(self._shingles) - 1)
        at = at[self._shingles[at] == shingles]
        counts = self._ends[at] - self._starts[at]
        places = np.repeat(self._starts[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(self._owners[places], minlength=len(self._ids))
        for near in np.flatnonzero(apart & (100 * both >= self._percent * (self._sizes + len(shingles) - both))).tolist():
            joined = int(self._components[near])
            if joined != own:
                self._joined[joined] = own
                self._components[self._components == joined] = own
                yield self._ids[near], other


def _missing_links(rest: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Links between the members outside a band's largest component and all its members."""
    members = rest.join(known, "id")
    counts = rest.where("outside").join(known.select("id", F.size("shingles").alias("size")), "id")
    counts = materialize(rest.sparkSession, counts.groupBy("main").agg(F.ceil(F.sum("size") / _BLOCK).cast("int").alias("blocks")))
    members = members.join(counts, "main")
    own = members.where("outside").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("passes", F.lit(False))
    others = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("passes", F.lit(True))
    columns = ["main", "block", "passes", "id", "component", "shingles"]
    order = ["main", "block", "passes"]
    streamed = own.select(columns).union(others.select(columns)).repartition("main", "block").sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, block, gathered = None, None, []
        for batch in batches:
            found = []
            sets = batch.column("shingles")
            for i, (main, number, passes, name, component) in enumerate(zip(*(batch.column(c).to_pylist() for c in columns[:-1]))):
                if (main, number) != now:
                    now, block, gathered = (main, number), None, []
                shingles = sets[i].values.to_numpy()
                if not passes:
                    gathered.append((name, component, shingles))
                    continue
                if not gathered:  # the hash dealt nothing to this block
                    continue
                if block is None:
                    block = Linked(*map(list, zip(*gathered)), percent)
                found.extend(block.links(name, component, shingles))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return streamed.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id, text``) that are near copies.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (letters A-Z folded, words split at ASCII white space; a shorter text is
    one shingle) have a Jaccard similarity of at least ``percent`` / 100.
    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the row's
    own id). A null or blank text is linked with nothing. Rows that share an
    id are one document. A row with a null id takes part in nothing: its
    component is null and it is kept.
    """
    spark = docs.sparkSession
    rows = materialize(spark, fingerprints(docs, shingle_words))
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = materialize(
        spark,
        rows.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*digest)
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first(F.struct(*_SKETCH)).alias("odd")),
    )
    limit = largest_distance(percent / 100)
    sketches = classes.select("id", "odd")

    members = classes.select("id", F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("_last")).where("pivot < _last")
    members = materialize(spark, members.join(pivots.drop("_last"), "band"))
    known = materialize(spark, _shingles_of(docs, members.select("id").distinct(), shingle_words))

    def confirm(pairs: DataFrame) -> DataFrame:
        """Links among ``pairs`` (``a, b``), by their sketches and then their sets."""
        likely = (
            pairs.distinct().join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
            .where(_distance("x", "y") <= limit).select("a", "b")
        )
        return materialize(spark, _confirmed(likely, known, percent))

    links = confirm(members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    rest = materialize(spark, _undecided(members.drop("pivot"), connected_components(links)))
    if not rest.isEmpty():
        links = links.union(_missing_links(rest, known, percent))
    same_id = rows.join(classes.select(*digest, "id"), digest).where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = connected_components(links.union(same_id))
    component = F.coalesce("component", "doc_id")
    return rows.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
