"""Approximate reports for very large inputs.

Exact distinct counts and order statistics need a shuffle of every
distinct key; these variants keep fixed-size sketches per group instead
(HyperLogLog sketches for distinct counts, Greenwald-Khanna summaries for
quantiles), merged map-side, so their cost stays flat as the data grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's size: 14 gives a standard error below 1%,
# and counts of small groups are exact or nearly so.
DEFAULT_LOG_SIZE = 14

# Quantile summary accuracy: rank error at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def approx_orders_per_region(net: DataFrame, log_size: int = DEFAULT_LOG_SIZE) -> DataFrame:
    """Per region as stored: estimated distinct net orders."""
    return net.groupBy("region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log_size)).cast("double").alias("n_orders_est")
    )


def approx_monthly_active_customers(net: DataFrame, log_size: int = DEFAULT_LOG_SIZE) -> DataFrame:
    """Per 'yyyy-MM' month: estimated distinct customers with a net line."""
    return net.groupBy(F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).cast("double").alias("n_customers_est")
    )


def approx_monetary_quartiles(metrics: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75),
                              accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: exact min and max, and approximate quartiles of monetary that
    are actual customer values within a rank error of n / ``accuracy``."""
    q = F.percentile_approx("monetary", list(probs), accuracy)
    row = metrics.agg(F.min("monetary").alias("min"), q.alias("_q"), F.max("monetary").alias("max"))
    return row.select(
        "min", *[F.col("_q")[i].cast("decimal(38,2)").alias(f"q{i + 1}") for i in range(len(probs))], "max"
    )
