"""Dropping returned orders: the first step of nearly every report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def returned_order_ids(returns: DataFrame) -> DataFrame:
    """Distinct order ids named by the returns log (one column ``order_id``)."""
    return returns.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def exclude_returns(lines: DataFrame, returns: DataFrame, null_aware: bool = False) -> DataFrame:
    """Keep the lines of orders that were never returned.

    A returned order loses every line; repeated lines stay repeated and
    repeated return rows are harmless. Written as a left anti join on
    ``order_id``: Spark shuffles both sides by order id, or, when adaptive
    execution measures the returns side below the broadcast threshold,
    broadcasts it (a runtime, size-checked decision). The anti join output
    stays hash-partitioned by ``order_id``, which later per-order
    aggregations reuse without another exchange.

    ``null_aware=True`` gives SQL ``NOT IN`` semantics for NULL keys: a
    NULL id in ``returns`` empties the result, and a NULL order id in
    ``lines`` survives only when ``returns`` is empty.
    """
    ids = returns.select("order_id")
    kept = lines.join(ids.where(F.col("order_id").isNotNull()), "order_id", "left_anti")
    kept = kept.select(*lines.columns)
    if not null_aware:
        return kept
    guard = ids.agg(
        F.count(F.lit(1)).alias("_n_returns"),
        F.count("order_id").alias("_n_ids"),
    ).withColumn("_k", F.lit(1))
    flagged = kept.withColumn("_k", F.lit(1)).join(F.broadcast(guard), "_k")
    return flagged.where(
        (F.col("_n_returns") == 0)
        | ((F.col("_n_returns") == F.col("_n_ids")) & F.col("order_id").isNotNull())
    ).select(*lines.columns)
