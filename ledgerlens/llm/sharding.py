"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Rows are numbered 0 to n - 1 from counts per hash range. A keyed Feistel
network permutes a power-of-four domain that holds n; values beyond n - 1 are
permuted again until they fall inside (cycle walking), which makes a
permutation of exactly 0 to n - 1. Position p goes to shard ``p % shards``,
slot ``p // shards``: where a row lands can be computed from its number alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import mix
from ledgerlens.session import materialize

_ROUNDS = 4

#: Hash ranges that rows are numbered in; their counts are all that is broadcast.
_RANGES = 4096


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Image of ``numbers`` (each from 0 to ``n - 1``) under the seed's permutation."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(_ROUNDS))
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, key: str) -> DataFrame:
    """Number ``rows`` from 0 without gaps.

    Returns each row as a struct ``row``, with its ``number`` and the number of
    all rows, ``n``. The numbers follow a hash of all sortable columns, then
    ``key`` and the others, so they do not depend on partitioning, and rows
    that share a key, or have none, are spread as well. Fully equal rows are
    interchangeable.
    """
    order = [key] + [c for c, kind in rows.dtypes if c != key and not kind.startswith(("map", "variant"))]
    columns = [F.col(f"row.`{c}`") for c in order]
    dealt = rows.select(F.struct("*").alias("row")).withColumn("spot", F.pmod(F.xxhash64(*columns), F.lit(_RANGES)))
    counts = materialize(rows.sparkSession, dealt.groupBy("spot").agg(F.count("*").alias("here")))
    earlier = Window.orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "spot",
        F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"),
        F.sum("here").over(Window.partitionBy()).alias("n"),
    )
    within = F.row_number().over(Window.partitionBy("spot").orderBy(*columns)) - 1
    return dealt.withColumn("within", within).join(F.broadcast(counts), "spot").select("row", (F.col("before") + F.col("within")).alias("number"), "n")


def assign_shards(rows: DataFrame, shards: int = 8, key: str = "doc_id", seed: int = 29) -> DataFrame:
    """Deal ``rows`` in random order into ``shards`` shards.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within
    each shard); shard sizes differ by one row at most. Existing columns of
    these names are replaced, all others come back unchanged. The same rows
    and seed give the same places on every run. An empty table gives an empty
    result.
    """

    @F.pandas_udf("long")
    def position(number: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(n.iloc[0]), seed) if len(n) else number)

    placed = number_rows(rows.drop("shard", "slot"), key).select("row", position("number", "n").alias("position"))
    return placed.select("row.*", (F.col("position") % shards).cast("int").alias("shard"), F.floor(F.col("position") / shards).alias("slot"))
