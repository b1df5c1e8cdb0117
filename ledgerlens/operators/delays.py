"""How late order lines and returns become known, and what is open meanwhile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.history import first_returned, utc_date


def open_return_windows(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per calendar day: orders bought by then and returned later, with their sales.

    Columns: day, n_open, sales_open. An order is open from the day of its
    earliest line to the day before its return is first logged. Days between
    the first and the last open one have a row even if nothing is open.

    An order adds one event when it opens and takes it back when it closes.
    Events are summed per day before days are put in order, so orders are not
    repeated for each day they are open, and the running totals cover a row
    per calendar day, however many orders there are.
    """
    orders = (
        lines.join(first_returned(returns), "order_id").groupBy("order_id", "returned_on")
        .agg(F.to_date(F.min("order_ts")).alias("bought_on"), F.sum("sales").alias("sales"))
        .where("bought_on < returned_on")
    )
    events = orders.select(F.explode(F.array(
        F.struct(F.col("bought_on").alias("day"), F.lit(1).alias("orders"), F.col("sales")),
        F.struct(F.col("returned_on").alias("day"), F.lit(-1).alias("orders"), (-F.col("sales")).alias("sales")),
    )).alias("event")).select("event.*")
    per_day = events.groupBy("day").agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    calendar = Window.orderBy("day")
    until = calendar.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_from = per_day.select(
        "day", F.lead("day").over(calendar).alias("next"),
        F.sum("orders").over(until).cast("long").alias("n_open"),
        F.sum("sales").over(until).cast("decimal(38,4)").alias("sales_open"),
    ).where("next is not null")
    return open_from.select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "n_open", "sales_open")


def delay_counts(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """How many lines and returned orders became known after how many days.

    Columns: region, order_month ('yyyy-MM'), returned (false for the loading
    of a line, true for the logging of an order's first return), days, n. A
    returned order counts once in each region and month it has lines in.

    Days are whole numbers, so a group has at most a few hundred rows whatever
    its size. Counts of separate deliveries can be stored and added up.
    """
    group = [F.col("region"), F.date_format("order_ts", "yyyy-MM").alias("order_month")]
    loaded = lines.groupBy(
        *group, F.lit(False).alias("returned"), F.datediff(utc_date(F.col("loaded_at")), F.to_date("order_ts")).alias("days"),
    ).agg(F.count(F.lit(1)).alias("n"))
    orders = lines.join(first_returned(returns), "order_id").groupBy(*group, "order_id", "returned_on").agg(
        F.to_date(F.min("order_ts")).alias("bought_on"))
    returned = orders.groupBy(
        "region", "order_month", F.lit(True).alias("returned"), F.datediff("returned_on", "bought_on").alias("days"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return loaded.unionByName(returned)


def delay_percentiles(counts: DataFrame, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Exact percentiles of :func:`delay_counts` per region and order month.

    Columns: region, order_month, n_lines, load_p50 and so on, n_returns,
    return_p50 and so on. Of n delays in order, percentile p is the one at
    place p / 100 * (n - 1), rounded down, counting from 0; null without any.
    """
    group = Window.partitionBy("region", "order_month", "returned")
    so_far = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.groupBy("region", "order_month", "returned", "days").agg(F.sum("n").alias("n")).select(
        "*", F.sum("n").over(so_far).alias("upto"), F.sum("n").over(group).alias("total"))

    def columns(returned: bool, total: str, prefix: str) -> list:
        chosen = F.col("returned") == returned
        return [F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).alias(total)] + [
            F.min(F.when(chosen & (F.col("upto") > (F.col("total") - 1) * p / 100), F.col("days"))).alias(f"{prefix}_p{p}")
            for p in percents
        ]

    return ranked.groupBy("region", "order_month").agg(*columns(False, "n_lines", "load"), *columns(True, "n_returns", "return"))
