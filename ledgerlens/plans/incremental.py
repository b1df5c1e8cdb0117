"""Keeping aggregate tables current as lines and returns arrive in batches.

A late return removes an order that may have been counted long ago, and a
late line changes a month or a customer far in the past, so the tables
cannot be maintained by adding deltas alone (a latest order time, or a
distinct order count, cannot be "subtracted"). Instead each rollup keeps two
logs, written per batch: its lines reduced to one row per order and output
key, and its returned order ids. A batch recomputes from the logs exactly the
keys that it touches: those of its own lines, and of earlier orders that it
returns. The result after any batch equals a full recomputation.

The result is written to a new folder named by the batch, together with the
untouched rows of the last one, and the batch is then noted as applied.
Readers take the result of the batch that was noted last, so a stop at any
point leaves them a whole table, and the batch is run again from its start.
Earlier results stay where they are; remove them by age as the storage allows.

A table partitioned by its keys is kept in one place instead, and only the
partitions that a batch touches are overwritten. After a stop in between, the
next run of the batch overwrites them once more, with the same rows.

The same step serves plain batch jobs and Structured Streaming
``foreachBatch`` sinks, whose batch ids come from the stream checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators import bursts
from ledgerlens.plans.tables import overwrite_partitions, try_read, write_table


@dataclass(frozen=True)
class Rollup:
    """An aggregate table maintained from line and return batches.

    ``facts`` reduces a batch of lines to per-order rows that carry the
    table's ``keys``; ``finalize`` turns net facts (returned orders removed)
    into result rows per key; ``columns`` is the result schema as a DDL
    string. With ``by_partition`` the table is partitioned by its keys.
    """

    name: str
    keys: tuple[str, ...]
    facts: Callable[[DataFrame], DataFrame]
    finalize: Callable[[DataFrame], DataFrame]
    columns: str
    by_partition: bool = False

    @property
    def names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names


CUSTOMER_METRICS = Rollup(
    name="customer_metrics",
    keys=("customer_id",),
    facts=lambda lines: lines.groupBy("order_id", "customer_id").agg(
        F.max("order_ts").alias("max_ts"),
        F.sum("sales").alias("sales"),
        F.count(F.lit(1)).alias("n_lines"),
    ),
    finalize=lambda facts: facts.groupBy("customer_id").agg(
        F.max("max_ts").alias("last_order_ts"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("sales").cast("decimal(38,4)").alias("monetary"),
        F.sum("n_lines").cast("long").alias("n_lines"),
    ),
    columns="customer_id bigint, last_order_ts timestamp_ntz, frequency bigint, "
            "monetary decimal(38,4), n_lines bigint",
)


def _money_facts(lines: DataFrame, *keys) -> DataFrame:
    return lines.groupBy("order_id", *keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("profit").alias("profit"),
    )


def _money_totals(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("sales").cast("decimal(38,4)").alias("sales"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("profit").cast("decimal(38,4)").alias("profit"),
    )


DAILY_NET_SALES = Rollup(
    name="daily_net_sales",
    keys=("order_date",),
    facts=lambda lines: _money_facts(lines, F.to_date("order_ts").alias("order_date")),
    finalize=lambda facts: _money_totals(facts, "order_date").drop("quantity"),
    columns="order_date date, n_orders bigint, n_lines bigint, sales decimal(38,4), profit decimal(38,4)",
)

REGION_SALES = Rollup(
    name="region_sales",
    keys=("region",),
    facts=lambda lines: _money_facts(lines, "region"),
    finalize=lambda facts: _money_totals(facts, "region").drop("n_orders"),
    columns="region string, n_lines bigint, sales decimal(38,4), quantity bigint, profit decimal(38,4)",
)

MONTHLY_SALES = Rollup(
    name="monthly_sales",
    keys=("year", "month"),
    facts=lambda lines: _money_facts(
        lines, F.year("order_ts").alias("year"), F.month("order_ts").alias("month")),
    finalize=lambda facts: _money_totals(facts, "year", "month").drop("quantity"),
    columns="year int, month int, n_orders bigint, n_lines bigint, sales decimal(38,4), profit decimal(38,4)",
    by_partition=True,
)


# Returned orders are purchases too: batches of this table hold no returns.
PURCHASE_BURSTS = Rollup(
    name="purchase_bursts",
    keys=("customer_id",),
    facts=bursts.purchase_facts,
    finalize=bursts.purchase_bursts,
    columns="customer_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, "
            "n_orders bigint, n_lines bigint, sales decimal(38,4)",
)


def _last_applied(spark: SparkSession, state_dir: str) -> tuple[int, int] | None:
    """Number and id of the batch applied last; None before the first."""
    applied = try_read(spark, f"{state_dir}/applied")
    last = None if applied is None else applied.orderBy(F.desc("number")).select("number", "batch_id").first()
    return None if last is None else tuple(last)


def is_applied(spark: SparkSession, state_dir: str, batch_id: int) -> bool:
    return try_read(spark, f"{state_dir}/applied/batch_id={batch_id}") is not None


def _note_applied(spark: SparkSession, state_dir: str, batch_id: int, number: int) -> None:
    """Make the batch's result the current one."""
    write_table(spark.createDataFrame([(number,)], "number bigint").coalesce(1), f"{state_dir}/applied/batch_id={batch_id}")


def _matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys``, in which nulls are equal."""
    names = keys.columns
    keys = keys.toDF(*[f"_{c}" for c in names])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
    return rows.join(keys, same, how)


def apply_batch(spark: SparkSession, rollup: Rollup, state_dir: str, lines: DataFrame,
                returns: DataFrame, batch_id: int) -> None:
    """Apply one batch of new lines and returns to the rollup in ``state_dir``.

    Idempotent: running the same batch id again, whole or after a stop,
    leaves the same table.
    """
    if is_applied(spark, state_dir, batch_id):
        return
    new_facts = rollup.facts(lines)
    write_table(new_facts, f"{state_dir}/facts/batch_id={batch_id}")
    write_table(returns.select("order_id").where(F.col("order_id").isNotNull()).distinct(),
                f"{state_dir}/returns/batch_id={batch_id}")

    # Declared, because a log that holds only returns so far has no rows to tell.
    facts = spark.read.schema(new_facts.schema.add("batch_id", "integer")).parquet(f"{state_dir}/facts")
    returned = spark.read.schema("order_id bigint, batch_id int").parquet(f"{state_dir}/returns")
    just_returned = returned.where(F.col("batch_id") == batch_id)
    touched = facts.where(F.col("batch_id") == batch_id).select(*rollup.keys).union(
        facts.join(just_returned, "order_id", "left_semi").select(*rollup.keys)).distinct()
    net = _matching(facts, touched, "left_semi").join(returned, "order_id", "left_anti")
    result = rollup.finalize(net).select(*rollup.names)

    last = _last_applied(spark, state_dir)
    if rollup.by_partition:
        # A partition left without net lines gets a row that counts none; readers pass over it.
        emptied = _matching(touched, result.select(*rollup.keys), "left_anti").withColumn("n_lines", F.lit(0).cast("long"))
        overwrite_partitions(result.unionByName(emptied, allowMissingColumns=True), f"{state_dir}/table", list(rollup.keys))
    else:
        kept = _matching(read_rollup(spark, rollup, state_dir), touched, "left_anti")
        write_table(kept.unionByName(result), f"{state_dir}/table/batch_id={batch_id}")
    _note_applied(spark, state_dir, batch_id, last[0] + 1 if last else 1)


def read_rollup(spark: SparkSession, rollup: Rollup, state_dir: str) -> DataFrame:
    """The current result table."""
    if rollup.by_partition:
        table = try_read(spark, f"{state_dir}/table")
    else:
        last = _last_applied(spark, state_dir)
        table = last and spark.read.schema(rollup.columns).parquet(f"{state_dir}/table/batch_id={last[1]}")
    if table is None:
        return spark.createDataFrame([], rollup.columns)
    return table.where("n_lines > 0").select(*rollup.names)


def apply_batches(spark: SparkSession, rollup: Rollup, state_dir: str,
                  batches: list[tuple[int, DataFrame, DataFrame]]) -> DataFrame:
    """Apply ``(batch_id, lines, returns)`` batches in order, skipping those
    already applied (a restart resumes after the last one)."""
    for batch_id, lines, returns in batches:
        apply_batch(spark, rollup, state_dir, lines, returns, batch_id)
    return read_rollup(spark, rollup, state_dir)


def rfm_incremental_refresh(spark: SparkSession, state_dir: str,
                            batches: list[tuple[int, DataFrame, DataFrame]]) -> DataFrame:
    """Keep the per-customer metrics table (last_order_ts, frequency,
    monetary, n_lines) current, recomputing only the customers a batch
    touches; customers left without net lines disappear."""
    return apply_batches(spark, CUSTOMER_METRICS, state_dir, batches)


def monthly_sales_backfill(spark: SparkSession, state_dir: str,
                           batches: list[tuple[int, DataFrame, DataFrame]]) -> DataFrame:
    """Keep a (year, month)-partitioned sales table current, rewriting only
    the months a batch touches (late lines, or returns of old orders)."""
    return apply_batches(spark, MONTHLY_SALES, state_dir, batches)
