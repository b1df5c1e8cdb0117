"""Exact global ranks without a single-partition window.

``percent_rank`` and ``cume_dist`` over all customers would, as plain
window functions without a partition, pull every customer into one task.
Instead:

1. count entities per distinct value (a shuffle with map-side combine);
2. give each value an order-preserving bucket that is a pure function of
   the value: ``sign(x) * floor(log1p(|x|) * K)``. The bucket table has at
   most a few thousand rows whatever the data size (it depends only on
   the value range), so its running totals are computed in one small task
   and broadcast with a proven size bound;
3. inside each bucket a partitioned window ranks the distinct values;
4. ``below`` = entities with a strictly smaller value = bucket offset +
   running count inside the bucket;
5. a rank rounded to hundredths has at most 101 levels, so entities look
   theirs up among the lowest values of the levels: nothing is joined back
   by value.

Because the bucket is a function of the value alone, a lost executor
recomputes exactly the same buckets (no sampled range boundaries).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Buckets per e-fold of |value|: 128 gives buckets under 1% wide, so the
# densest bucket (one window task) holds well under 1% of the distinct
# values of a smooth distribution; at most 2 * 128 * 710 + 1 buckets for
# any double, in practice a few thousand.
BUCKETS_PER_EFOLD = 128


def value_bucket(value: Column, per_efold: int = BUCKETS_PER_EFOLD) -> Column:
    """Order-preserving bucket id of a numeric value (non-decreasing in it)."""
    x = value.cast("double")
    return (F.signum(x) * F.floor(F.log1p(F.abs(x)) * float(per_efold))).cast("long")


def value_ranks(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct non-null ``value`` (within each combination of
    ``keys``): the keys, the value, ``below`` (rows with a strictly smaller
    value), ``ties`` (rows with this value) and ``n`` (all rows with a
    non-null value).

    ``keys`` lets several independent rankings share one pass, e.g. the
    three RFM dimensions unpivoted into (dimension, value) rows. The result
    has one row per distinct value, so reports that need only order
    statistics (quartiles) read it without touching the rows again.
    """
    keys = list(keys)
    hist = df.groupBy(*keys, F.col(value).alias(value)).agg(F.count(F.lit(1)).alias("ties"))
    hist = hist.where(F.col(value).isNotNull()).withColumn("_b", value_bucket(F.col(value)))

    # Bucket totals: bounded by the value range, never by the row count.
    buckets = hist.groupBy(*keys, "_b").agg(F.sum("ties").alias("_bc"))
    prior = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bc").over(prior), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*keys)).alias("n"),
    )

    within = (
        Window.partitionBy(*keys, "_b").orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hist.withColumn("_in", F.coalesce(F.sum("ties").over(within), F.lit(0)))
        .join(F.broadcast(offsets), [*keys, "_b"])
        .select(
            *keys,
            F.col(value),
            (F.col("_off") + F.col("_in")).cast("long").alias("below"),
            F.col("ties").cast("long").alias("ties"),
            F.col("n").cast("long").alias("n"),
        )
    )


def step_table(levels: DataFrame, value: str, level: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Lowest value of each level, as one sorted array ``steps`` per ``keys``.

    ``level`` is a whole number that never falls as ``value`` grows, such as
    a percent rank in hundredths. It takes at most 101 values then, so the
    arrays stay small however many distinct values ``levels`` holds.
    """
    lowest = levels.groupBy(*keys, level.cast("int").alias("_level")).agg(F.min(value).alias("_v"))
    return lowest.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_v").alias("v"), F.col("_level").alias("level")))).alias("steps")
    )


def coarse_step_table(df: DataFrame, value: str, level: Callable[[Column, Column], Column], keys: Sequence[str]) -> DataFrame:
    """The :func:`step_table` of a few levels, such as scores from 1 to 4.

    ``level`` makes a level of the number of rows with a smaller value and of
    the number of all rows. Most buckets of values lie in one level as a whole.
    Only the few that a level begins in are ranked value by value, so neither
    shuffle nor memory grows with the number of distinct values.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, value, value_bucket(F.col(value)).alias("_b"))
    buckets = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bc"), F.min(value).alias("_low"))
    so_far = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = buckets.select("*", (F.sum("_bc").over(so_far) - F.col("_bc")).alias("_off"), F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"))
    ends = [level(F.col("_off") + more, F.col("_n")).cast("int") for more in (F.lit(0), F.col("_bc") - 1)]
    placed = materialize(df.sparkSession, placed.select("*", ends[0].alias("_level"), ends[1].alias("_to")))
    mixed = F.broadcast(placed.where("_level < _to").select(*keys, "_b", "_off", "_n"))  # at most one per level and key
    ties = rows.join(mixed, [*keys, "_b"]).groupBy(*keys, "_b", "_off", "_n", value).agg(F.count(F.lit(1)).alias("_ties"))
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.col("_off") + F.sum("_ties").over(within) - F.col("_ties")
    single = ties.select(*keys, value, level(below, F.col("_n")).cast("int").alias("_level"))
    whole = placed.where("_level = _to").select(*keys, F.col("_low").alias(value), "_level")
    return step_table(whole.unionByName(single), value, F.col("_level"), keys)


def level_of(value: Column, steps: Column) -> Column:
    """Level of ``value`` in a ``steps`` array: that of the highest step it
    reaches; NULL for a NULL value."""
    return F.array_max(F.filter(steps, lambda step: step["v"] <= value))["level"]


def rank_hundredths(below: Column, n: Column) -> Column:
    """Percent rank ``below / (n - 1)`` in hundredths, rounded half away from zero.

    Exact in integers: ``(200 * below + n - 1) div (2 * (n - 1))``; 0 when
    n = 1.
    """
    m = n - 1
    num = below * 200 + m
    den = m * 2
    exact_multiple = (num - F.pmod(num, F.greatest(den, F.lit(1)))).cast("decimal(38,0)")
    q = (exact_multiple / F.greatest(den, F.lit(1)).cast("decimal(38,0)")).cast("long")
    return F.when(n <= 1, F.lit(0).cast("long")).otherwise(q)


def score_from_hundredths(h: Column) -> Column:
    """Score 1 to 4 from a rank in hundredths.

    Below 0.25 gives 1; 0.25 to 0.50 gives 2; above 0.50 up to 0.75 gives
    3; otherwise 4.
    """
    return (
        F.when(h < 25, 1).when(h <= 50, 2).when(h <= 75, 3).otherwise(4).cast("int")
    )
