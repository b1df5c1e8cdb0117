"""Whiten embeddings: project them on the leading components, each at unit variance.

Vectors are put on a grid of whole numbers, so that equal ones are found, and
counts, sums and distances from the mean are exact. Each distinct vector counts
once in the covariance. Tasks add up products of centred vectors; the driver
gets one number per pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.leading_components import leading_components
from ledgerlens.llm.tables import stored

#: Vectors that are held as a matrix at once.
_ROWS = 4096


def on_grid(vector: Column, steps: int) -> Column:
    """``vector`` in whole steps of 1 / ``steps``, rounded down; null unless all entries are finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)


def _added_up(vectors: DataFrame, shape: tuple[int, ...], kind: str, summand: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows' ``grid`` of ``summand``, which gets a matrix and returns an array of ``shape``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((summand(matrix) for _, matrix in _matrices(batches, "grid")), np.zeros(shape, np.dtype(kind)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    spark_type = {"int64": "long", "float64": "double"}[kind]
    cells = vectors.select("grid").mapInArrow(add, f"cell long, value {spark_type}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(int(np.prod(shape)), np.dtype(kind))
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total.reshape(shape)


def _squared_lengths(rows: np.ndarray) -> list[Decimal]:
    """Exact sums of squares of whole numbers, also where they exceed 64 bits."""
    largest = max(-int(rows.min(initial=0)), int(rows.max(initial=0)))
    if largest**2 * rows.shape[1] >= 1 << 63:
        rows = rows.astype(object)
    return [Decimal(int(x)) for x in (rows**2).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Whitened coordinates of every vector along its table's leading components.

    ``vectors`` has ``id`` and ``vector``; other columns are ignored. Vectors
    that are null or hold a null or non-finite entry are left out, as are
    those not of the most common length (of equally common ones, the longest).
    The mean and covariance are taken over the distinct vectors in whole steps
    of 1 / ``steps``, with their number as divisor.

    Returns a row per vector and component with ``id``, ``component`` (from 1,
    by falling variance), ``whitened``, ``explained`` (the component's share of
    all variance), ``n`` (distinct vectors), ``deviation`` (exact squared
    distance from the mean, times ``n`` squared) and ``identity_error``: how
    far the covariance of the whitened vectors, measured over all distinct
    ones, is from the identity at most. Directions without variance have no
    component, so a table of equal vectors, or none, gives no rows. Rows that
    share an id, or have none, are whitened each on their own.
    """
    spark = vectors.sparkSession
    grid = vectors.select("id", on_grid(F.col("vector"), steps).alias("grid")).where("grid is not null")
    lengths = grid.groupBy(F.size("grid").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    length = common["length"] if common else 0
    grid = grid.where(F.size("grid") == length)
    distinct = stored(grid.select("grid").distinct(), "distinct-vectors")
    n = distinct.count()

    sums = _added_up(distinct, (length,), "int64", lambda x: x.sum(axis=0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    covariance = _added_up(distinct, (length, length), "float64", lambda x: centred(x).T @ centred(x)) / max(n, 1)
    values, directions = leading_components(covariance, components)
    found = len(values)
    projection = directions.T / np.sqrt(values)

    def whitened(x: np.ndarray) -> np.ndarray:
        return centred(x) @ projection

    mean = _added_up(distinct, (found,), "float64", lambda x: whitened(x).sum(axis=0)) / max(n, 1)
    spread = _added_up(distinct, (found, found), "float64", lambda x: (whitened(x) - mean).T @ (whitened(x) - mean)) / max(n, 1)
    error = float(np.abs(spread - np.eye(found)).max(initial=0))
    explained = values / max(covariance.trace(), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, "grid"):
            deviation = pa.array(_squared_lengths(x * n - sums), pa.decimal128(38, 0))
            row = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(row)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(whitened(x).ravel()), pa.array(np.tile(explained, len(x))), deviation.take(pa.array(row)),
                ],
                ["id", "component", "whitened", "explained", "deviation"],
            )

    kind = vectors.schema["id"].dataType.simpleString()
    rows = grid if found else grid.limit(0)
    return rows.mapInArrow(project, f"id {kind}, component int, whitened double, explained double, deviation decimal(38,0)").select(
        "*", F.lit(n).cast("long").alias("n"), F.lit(error).alias("identity_error")
    )
