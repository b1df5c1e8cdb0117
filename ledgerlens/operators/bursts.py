"""Spells in which a customer buys again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_HOURS = 168


def _micros(ts: Column) -> Column:
    """Microseconds from 1970 of a clock time without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def is_too_late(hours: int = 720) -> Column:
    """Whether an order line was loaded more than ``hours`` after it was
    ordered, both read as clock times in UTC."""
    delay = F.unix_micros("loaded_at") - _micros(F.col("order_ts"))
    return F.coalesce(delay > hours * 3_600_000_000, F.lit(False))


def purchase_facts(lines: DataFrame) -> DataFrame:
    """Lines added up per customer, order and order time."""
    return lines.groupBy("order_id", "customer_id", "order_ts").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("sales").alias("sales"))


def purchase_bursts(facts: DataFrame, gap_hours: int = DEFAULT_GAP_HOURS) -> DataFrame:
    """Longest runs of a customer's purchases without a longer gap than ``gap_hours``.

    ``facts`` is the union of any number of :func:`purchase_facts`. Columns:
    customer_id, burst_start, burst_end, n_orders, n_lines, sales.

    Time is cut into spans as long as the gap. Purchases within a span belong
    together, so only the first and last of each are put in order: a few dozen
    rows a year for even the largest customer, whose purchases stay spread.
    """
    facts = facts.withColumn("span", F.floor(_micros(F.col("order_ts")) / (gap_hours * 3_600_000_000)))
    spans = facts.groupBy("customer_id", "span").agg(F.min("order_ts").alias("first"), F.max("order_ts").alias("last"))
    in_order = Window.partitionBy("customer_id").orderBy("span")
    gap = _micros(F.col("first")) - _micros(F.lag("last").over(in_order))
    starts = spans.withColumn("start", F.when(F.coalesce(gap > gap_hours * 3_600_000_000, F.lit(True)), F.col("first")))
    bursts = starts.select("customer_id", "span", F.max("start").over(in_order).alias("burst_start"))
    return facts.join(bursts, ["customer_id", "span"]).groupBy("customer_id", "burst_start").agg(
        F.max("order_ts").alias("burst_end"), F.count_distinct("order_id").alias("n_orders"),
        F.sum("n_lines").cast("long").alias("n_lines"), F.sum("sales").cast("decimal(38,4)").alias("sales"))
