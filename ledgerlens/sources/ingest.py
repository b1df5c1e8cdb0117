"""Ingest jobs: raw delivered tables to clean tables plus quarantine.

Validation is a set of column rules evaluated JVM-side; each invalid row
keeps all its columns and gains a ``reason``. Writes overwrite their
target, so running again on the same input gives the same table, and a
run stopped midway is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Callable[[], Column]]

# Order-line rules, in the order they are reported: (reason, failing test).
# Tests are built when a job runs, since a Column needs an active session.
ORDER_LINE_RULES: tuple[Rule, ...] = (
    ("missing order_id", lambda: F.col("order_id").isNull()),
    ("missing customer_id", lambda: F.col("customer_id").isNull()),
    ("missing order_ts", lambda: F.col("order_ts").isNull()),
    ("missing product_id", lambda: F.col("product_id").isNull()),
    ("missing sales", lambda: F.col("sales").isNull()),
    ("missing quantity", lambda: F.col("quantity").isNull()),
    ("negative quantity", lambda: F.col("quantity") < 0),
    ("discount out of range", lambda: (F.col("discount") < 0) | (F.col("discount") > 1)),
)

MANAGER_RULES: tuple[Rule, ...] = (
    ("missing area", lambda: F.col("area").isNull()),
    ("missing branch", lambda: F.col("branch").isNull()),
)


def _reason(rules: tuple[Rule, ...]) -> Column:
    expr = None
    for reason, failing in rules:
        cond = F.coalesce(failing(), F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_valid(df: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", _reason(rules))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    invalid = tagged.where(F.col("reason").isNotNull())
    return valid, invalid


def clean_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per distinct row_id among valid lines, quarantined lines).

    Copies share their row_id and are identical, so keeping any one is
    exact. The de-duplication shuffles by row_id, a uniformly spread key.
    """
    valid, invalid = split_valid(lines, ORDER_LINE_RULES)
    return valid.dropDuplicates(["row_id"]), invalid


def returned_orders(returns: DataFrame) -> DataFrame:
    """One row per returned order: first_logged_at and n_logs (all log rows)."""
    return returns.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("logged_at").alias("first_logged_at"),
        F.count(F.lit(1)).alias("n_logs"),
    )


def clean_managers(managers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct usable (area, branch, sales_rep) rows, quarantined rows)."""
    valid, invalid = split_valid(managers, MANAGER_RULES)
    return valid.select("area", "branch", "sales_rep").distinct(), invalid
