"""Approximate nearest neighbours by inner product over a whole vector table.

Equal vectors are searched once: each distinct vector carries its smallest
ids, which are all that can be among a query's nearest. The distinct vectors
are stored by leaf of a k-means tree, many neighbouring leaves to a shelf. A
query is sent once to every shelf with a leaf that it visits, and brings back
one short list, so what is shuffled does not grow with the leaves visited. How
many those are is calibrated: some queries are answered exactly, and the visits
widened until enough of their true neighbours lie in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vector_tree import VectorTree
from ledgerlens.session import materialize

#: Queries that are compared at once.
_BLOCK = 512

#: Numbers of the vectors that one task holds.
_HELD = 1 << 26

_FOUND = "query long, near array<struct<away: double, id: bigint>>"


def usable(vector: Column) -> Column:
    """Whether ``vector`` has a direction: finite components, not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(vectors), -1)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of each leaf, if sorted by it: leaf, vectors, and their ids with offsets."""
    leaf = batch.column("leaf").to_numpy()
    ends = [0, *(np.flatnonzero(np.diff(leaf)) + 1), len(leaf)]
    for start, end in zip(ends, ends[1:]):
        part = batch.slice(start, end - start)
        ids = part.column("ids")
        offsets = ids.offsets.to_numpy()
        yield int(leaf[start]), _matrix(part.column("vector"), None), ids.flatten().to_numpy(), offsets - offsets[0]


class _Nearest:
    """The ``k`` best ids of each query among the blocks shown so far.

    Products are first taken in single precision of vectors scaled to length 1
    at most. Those that may count, by the bound of its error, are taken again in
    double precision.
    """

    def __init__(self, queries: np.ndarray, largest_norm: float, k: int) -> None:
        self.queries, self.k, self.largest = queries, k, largest_norm
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        self.unit, self.scale = (queries / norms[:, None]).astype(np.float32), norms * largest_norm
        self.margin = 2e-7 * (queries.shape[1] + 8)
        self.least = np.full(len(queries), -np.inf)
        self.found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        self.waiting = 0

    def show(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Compare the queries ``rows`` with a block."""
        score = self.unit[rows] @ (vectors / self.largest).astype(np.float32).T
        bar = self.least[rows] / self.scale[rows] - self.margin
        new = np.flatnonzero(np.isinf(bar))
        if len(new) and len(vectors) > self.k:  # this block alone has k vectors at least as near as
            bar[new] = np.partition(score[new], -self.k, axis=1)[:, -self.k] - 2 * self.margin
            self.least[rows[new]] = (bar[new] + self.margin) * self.scale[rows[new]]
        row, column = np.nonzero(score >= bar[:, None])
        if not len(row):
            return
        row = rows[row]
        exact = np.einsum("ij,ij->i", self.queries[row], vectors[column].astype(np.float64, copy=False))
        n = np.diff(offsets)[column]
        hit = np.repeat(np.arange(len(row)), n)
        place = np.arange(len(hit)) - np.repeat(np.cumsum(n) - n, n) + offsets[column][hit]
        self.found.append((row[hit], exact[hit], ids[place]))
        self.waiting += len(hit)
        if self.waiting > 4 * self.k * len(self.queries):
            self._settle()

    def _settle(self) -> None:
        row, score, ids = map(np.concatenate, zip(*self.found))
        order = np.lexsort((ids, -score, row))
        row = row[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        order, row, nth = order[nth < self.k], row[nth < self.k], nth[nth < self.k]
        self.found, self.waiting = [(row, score[order], ids[order])], 0
        last = nth == self.k - 1
        self.least[row[last]] = score[order][last]

    def lists(self) -> pa.Array:
        """Per query its nearest as structs (minus the score, id), nearest first."""
        self._settle()
        row, score, ids = self.found[0]
        ends = np.searchsorted(row, np.arange(len(self.queries) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(-score), pa.array(ids)], ["away", "id"]))


def _merge(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's partial results, one per shelf."""
    return found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))


def _answer_exactly(distinct: DataFrame, queries: pa.Table, largest_norm: float, k: int) -> DataFrame:
    """Compare a bounded set of queries with every stored vector."""
    shared = distinct.sparkSession.sparkContext.broadcast((queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted = shared.value
        best = _Nearest(wanted, largest_norm, k)
        for batch in batches:
            for _, *block in _blocks(batch) if batch.num_rows else ():
                best.show(np.arange(len(wanted)), *block)
        yield pa.RecordBatch.from_arrays([pa.array(names), best.lists()], ["query", "near"])

    return _merge(distinct.select(F.lit(0).alias("leaf"), "vector", "ids").mapInArrow(compare, _FOUND), k)


def _visits_needed(index: DataFrame, exact: DataFrame, tree: VectorTree, queries: pa.Table, recall: float) -> int:
    """Fewest leaves per query that hold ``recall`` of the true neighbours."""
    near = exact.select("query", F.explode("near.id").alias("id"))
    truth = index.select("leaf", F.explode("ids").alias("id")).join(F.broadcast(near), "id").select("query", "leaf").toArrow()
    far = tree.distances(_matrix(queries["vector"].combine_chunks()))
    row = {query: i for i, query in enumerate(queries["id"].to_pylist())}
    needed = np.sort([(far[row[q]] <= far[row[q], leaf]).sum() for q, leaf in zip(truth["query"].to_pylist(), truth["leaf"].to_pylist())])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def _shelves(index: DataFrame, tree: VectorTree, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First shelf of each leaf, and over how many its vectors are dealt."""
    rows = np.zeros(tree.n_leaves)
    for leaf, n in index.groupBy("leaf").count().collect():  # one row per leaf of the tree
        rows[leaf] = n
    shelf = max(min(_HELD / length, rows.sum() / index.sparkSession.sparkContext.defaultParallelism), 1)
    return ((np.cumsum(rows) - rows) // shelf).astype(np.int64), np.maximum(np.ceil(rows / shelf), 1).astype(np.int64)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.97,
    leaf_rows: int = 400,
    sample: int = 50_000,
    calibration: int = 200,
) -> DataFrame:
    """The ``k`` nearest other rows of every query row.

    ``vectors`` has ``id`` (unique) and ``vector``, an array of numbers;
    ``is_query`` chooses the rows to search for. Nearness is the inner
    product. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``,
    ties going to the smaller id. Rows whose vector is null, zero, or holds a
    null or non-finite number take no part, nor do rows of another length
    than most. The tree is fitted on about ``sample`` vectors and has leaves
    of about ``leaf_rows`` (more if the table is so large that the sample
    cannot tell them apart); every row is stored in it. ``calibration``
    queries set the number of leaves to visit for the wanted ``recall``.
    """
    spark = vectors.sparkSession
    number = vectors.schema["vector"].dataType.elementType.simpleString()
    exact_type = "array<float>" if number == "float" else "array<double>"
    rows = vectors.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(
        "id", F.col("vector").cast(exact_type).alias("vector"), is_query.alias("is_query")
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, id long, score double"
    if length is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == length["n"])
    first = Window.partitionBy("vector").orderBy("id")
    distinct = materialize(
        spark,
        rows.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")),
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, largest = distinct.agg(F.count("*"), F.max(norm)).first()
    draw = F.pmod(F.xxhash64(F.col("ids")[0], F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    chosen = distinct.where(draw < sample / n).orderBy(F.col("ids")[0]).select("vector").toArrow()
    chosen = _matrix(chosen["vector"].combine_chunks()) if len(chosen) else np.ones((1, length["n"]))
    tree = VectorTree.fit(chosen, largest, leaf_rows * len(chosen) / n)
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("long")
    def leaf_of(batch: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf_of(_matrix(batch)) if len(batch) else [], pa.int64())

    # Names of equal queries: the smallest id. Two hashes stand for the vector, which need not be moved again.
    same = [F.xxhash64("vector", F.lit(seed)).alias(f"_same{seed}") for seed in range(2)]
    wanted = rows.where("is_query")
    queries = materialize(spark, wanted.groupBy("vector").agg(F.min("id").alias("id")))
    classes = wanted.select("id", *same).join(queries.select(F.col("id").alias("query"), *same), ["_same0", "_same1"]).select("id", "query")
    some = queries.orderBy(F.xxhash64("id"), "id").limit(calibration).toArrow()
    if not len(some):
        return spark.createDataFrame([], result)
    index = distinct.withColumn("leaf", leaf_of("vector"))
    exact = materialize(spark, _answer_exactly(distinct, some, largest, k + 1))
    most = _visits_needed(index, exact, tree, some, recall)
    first, dealt = _shelves(index, tree, length["n"])
    places = spark.sparkContext.broadcast((first, dealt))
    n_shelves = int((first + dealt).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, dealt = places.value
        for batch in batches:
            leaf = shared.value.leaf_of(_matrix(batch.column("vector"))) if batch.num_rows else np.empty(0, np.int64)
            shelf = first[leaf] + batch.column("deal").to_numpy() % dealt[leaf]
            yield pa.RecordBatch.from_arrays([pa.array(shelf), pa.array(leaf), pa.nulls(len(leaf), pa.float64()), *batch.select(["ids", "vector"]).columns], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, dealt = places.value
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                far = shared.value.distances(_matrix(part.column("vector")))
                reach = np.partition(far, most - 1, axis=1)[:, most - 1]
                reach += 1e-9 * shared.value.largest_norm**2  # sums taken in another order may differ
                seen = np.zeros((part.num_rows, n_shelves), bool)
                row, leaf = np.nonzero(far <= reach[:, None])
                for more in range(dealt.max()):
                    some = dealt[leaf] > more
                    seen[row[some], first[leaf[some]] + more] = True
                row, shelf = np.nonzero(seen)
                own = part.take(pa.array(row))
                last = pa.array(np.full(len(row), len(first)))  # queries come after all leaves
                yield pa.RecordBatch.from_arrays([pa.array(shelf), last, pa.array(reach[row]), *own.select(["ids", "vector"]).columns], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        shelf = None
        for batch in batches:
            shelves = batch.column("shelf").to_numpy()
            asking = batch.column("reach").is_valid().to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((np.diff(shelves) != 0) | (np.diff(asking.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *turns], [*turns, len(shelves)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if shelves[start] != shelf:
                    held, shelf = [], shelves[start]
                if not asking[start]:
                    held.extend(_blocks(part))
                    continue
                for at in range(0, part.num_rows, _BLOCK):
                    own = part.slice(at, _BLOCK)
                    wanted = _matrix(own.column("vector"))
                    visited = shared.value.distances(wanted) <= own.column("reach").to_numpy()[:, None]
                    best = _Nearest(wanted, shared.value.largest_norm, k + 1)
                    for leaf, *block in held:
                        rows = np.flatnonzero(visited[:, leaf])
                        if len(rows):
                            best.show(rows, *block)
                    yield pa.RecordBatch.from_arrays([own.column("ids").flatten(), best.lists()], ["query", "near"])

    names = ["shelf", "leaf", "reach", "ids", "vector"]
    row_type = f"shelf long, leaf long, reach double, ids array<bigint>, vector {exact_type}"
    stored = distinct.withColumn("deal", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(1 << 30))).mapInArrow(place, row_type)
    asked = queries.select(F.array("id").alias("ids"), "vector").mapInArrow(send, row_type)
    together = stored.union(asked).repartition(n_shelves, "shelf").sortWithinPartitions("shelf", "leaf")
    found = _merge(together.mapInArrow(compare, _FOUND), k + 1)
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return (
        classes.join(found, "query")
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("_at", "_near"))
        .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_near.id").alias("id"), (-F.col("_near.away")).alias("score"))
    )
