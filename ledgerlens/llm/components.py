"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node."""
    smallest = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = links.join(smallest, "u").where(F.col("v") > F.col("u") if only_larger else F.col("v") != F.col("m"))
    moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not only_larger:
        moved = moved.union(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of every node's component.

    ``links`` has two columns of ids; direction, repeats and self-links do
    not matter, and rows with a null are left out. Returns ``(node,
    component)`` for every linked node but the smallest of each component,
    so a table without links gives an empty one. The number of passes grows
    with the logarithm of the longest chain; each pass is written to the
    shared folder.
    """
    spark = links.sparkSession
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` != `{b}`").distinct()
    stars = materialize(spark, stars)
    before = _checksum(stars)
    while before[0]:
        both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(stars.select("b", "a"))
        large = _to_smallest(both, only_larger=True)
        stars = materialize(spark, _to_smallest(large.select(F.col("a").alias("u"), F.col("b").alias("v")), only_larger=False))
        after = _checksum(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
