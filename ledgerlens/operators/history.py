"""Customers as they were known at past dates.

At an as-of date only orders placed by then count, without those whose
return had been logged by then. Several dates are worked out together: the
order lines are read once, whatever the number of dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import tier_of
from ledgerlens.functions.numeric import round_decimal
from ledgerlens.operators.rfm import total_score


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def first_returned(returns: DataFrame) -> DataFrame:
    """Per returned order: ``returned_on``, the UTC day of its earliest log entry."""
    return returns.groupBy("order_id").agg(utc_date(F.min("logged_at")).alias("returned_on"))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every month from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def _position(day: Column, dates: Sequence[dt.date]) -> Column:
    """Zero-based position of the first of ``dates`` on or after ``day``."""
    return reduce(add, [(day > F.lit(d)).cast("int") for d in dates])


def metrics_as_of(lines: DataFrame, returns: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Recency, frequency and monetary value of every customer at each date.

    Columns: as_of, customer_id, last_order_ts, recency, frequency, monetary;
    one row per date and customer with an order that counts at that date.

    An order that is never returned is noted once, at the first date that
    sees it, and carried forward by running totals. Only orders returned
    between two dates are repeated, for the dates at which they still
    counted. So the rows grow with orders and with the result, not with
    orders times dates.
    """
    dates = sorted(set(dates))
    end = len(dates)
    placed = lines.select(
        "order_id", "customer_id", "order_ts", "sales",
        _position(F.to_date("order_ts"), dates).alias("_from"),
    ).where(F.col("_from") < end)
    orders = placed.join(first_returned(returns), "order_id", "left").groupBy(
        "order_id", "customer_id", "_from", "returned_on"
    ).agg(F.max("order_ts").alias("_ts"), F.sum("sales").alias("_sales"))
    # An order whose lines first count at different dates is one order: it
    # adds to the frequency at the earliest of them.
    same_order = Window.partitionBy("order_id", "customer_id")
    orders = orders.select(
        "customer_id", "_from", "_ts", "_sales",
        (F.col("_from") == F.min("_from").over(same_order)).cast("long").alias("_orders"),
        F.coalesce(_position(F.col("returned_on"), dates), F.lit(end)).alias("_until"),
    ).where(F.col("_from") < F.col("_until"))

    stays = F.col("_until") == end
    noted = orders.select(
        "customer_id", "_ts", "_sales", "_orders", stays.alias("_stays"),
        F.explode(F.when(stays, F.array("_from")).otherwise(
            F.sequence("_from", F.col("_until") - 1))).alias("_at"),
    )

    def kept(column: str) -> Column:
        return F.when(F.col("_stays"), F.col(column))

    def passing(column: str) -> Column:
        return F.when(~F.col("_stays"), F.col(column))

    per_date = noted.groupBy("customer_id", "_at").agg(
        *[F.max(part("_ts")).alias(f"_ts{i}") for i, part in enumerate((kept, passing))],
        *[F.sum(part(c)).alias(f"{c}{i}") for c in ("_sales", "_orders") for i, part in enumerate((kept, passing))],
    )
    # What a row adds holds until the customer's next row: fill the dates
    # between them from the running totals, at most one row per date.
    history = Window.partitionBy("customer_id").orderBy("_at")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_date.select(
        "customer_id", "_at",
        (F.coalesce(F.lead("_at").over(history), F.lit(end)) - 1).alias("_last"),
        F.max("_ts0").over(so_far).alias("_ts0"), "_ts1",
        *[F.coalesce(F.sum(f"{c}0").over(so_far), F.lit(0)).alias(f"{c}0") for c in ("_sales", "_orders")],
        *[F.coalesce(F.col(f"{c}1"), F.lit(0)).alias(f"{c}1") for c in ("_sales", "_orders")],
    )
    filled = running.select("*", F.explode(F.sequence("_at", "_last")).alias("_date"))

    def at_date(column: str) -> Column:
        return F.col(f"{column}0") + F.when(F.col("_date") == F.col("_at"), F.col(f"{column}1")).otherwise(0)

    as_of = F.array(*[F.lit(d) for d in dates])
    found = filled.select(
        F.get(as_of, F.col("_date")).alias("as_of"),
        "customer_id",
        F.greatest("_ts0", F.when(F.col("_date") == F.col("_at"), F.col("_ts1"))).alias("last_order_ts"),
        at_date("_orders").cast("long").alias("frequency"),
        round_decimal(at_date("_sales"), 2).alias("monetary"),
    ).where(F.col("frequency") > 0)
    return found.select(
        "as_of", "customer_id", "last_order_ts",
        F.datediff("as_of", F.to_date("last_order_ts")).cast("int").alias("recency"),
        "frequency", "monetary",
    )


def with_tier(scores: DataFrame) -> DataFrame:
    """as_of, customer_id and tier of customers scored at one or more dates."""
    return scores.select("as_of", "customer_id", tier_of(total_score(scores)).alias("tier"))


def tier_migration(scores: DataFrame, old: dt.date, new: dt.date) -> DataFrame:
    """Customers per pair of tiers held at ``old`` and at ``new``; customers
    scored at only one of the dates are in no pair."""
    def held(day: dt.date) -> Column:
        return F.max(F.when(F.col("as_of") == F.lit(day), total_score(scores)))

    both = scores.groupBy("customer_id").agg(held(old).alias("_old"), held(new).alias("_new"))
    return both.where("_old is not null and _new is not null").select(
        tier_of(F.col("_old")).alias("old_tier"), tier_of(F.col("_new")).alias("new_tier")).groupBy(
        "old_tier", "new_tier").agg(F.count(F.lit(1)).alias("n_customers"))


def tier_spans(scores: DataFrame) -> DataFrame:
    """Month-end scores as dated spans: one row per customer and longest run
    of consecutive month-ends in one tier."""
    month = F.year("as_of") * 12 + F.month("as_of")
    in_tier = Window.partitionBy("customer_id", "tier").orderBy("as_of")
    # Within one tier, month number minus position is constant exactly while
    # the month-ends follow each other.
    runs = with_tier(scores).withColumn("_run", month - F.row_number().over(in_tier))
    return runs.groupBy("customer_id", "tier", "_run").agg(
        F.min("as_of").alias("first_month_end"), F.max("as_of").alias("last_month_end")).drop("_run")


def sales_revisions(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order month and month in which its lines or returns became known:
    sales added, sales removed and the net sales known by then.

    A line becomes known when it is loaded. A returned order's line leaves
    when the return is first logged, or on loading if that is later.
    """
    def month(day: Column) -> Column:
        return F.date_format(day, "yyyy-MM")

    loaded = lines.groupBy(
        "order_id", month(F.col("order_ts")).alias("order_month"),
        month(utc_date(F.col("loaded_at"))).alias("_in"),
    ).agg(F.sum("sales").alias("_sales"))
    known = loaded.join(first_returned(returns), "order_id", "left").withColumn(
        "_out", F.when(F.col("returned_on").isNotNull(), F.greatest("_in", month(F.col("returned_on")))))
    none = F.lit(0).cast("decimal(38,4)")
    sales = F.col("_sales").cast("decimal(38,4)")
    moves = known.select("order_month", F.explode(F.array(
        F.struct(F.col("_in").alias("known_month"), sales.alias("added"), none.alias("removed")),
        F.struct(F.col("_out").alias("known_month"), none.alias("added"), sales.alias("removed")),
    )).alias("_move")).select("order_month", "_move.*").where("known_month is not null")
    per = moves.groupBy("order_month", "known_month").agg(
        F.sum("added").cast("decimal(38,4)").alias("sales_added"),
        F.sum("removed").cast("decimal(38,4)").alias("sales_removed"))
    so_far = Window.partitionBy("order_month").orderBy("known_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    change = F.col("sales_added") - F.col("sales_removed")
    return per.withColumn("sales_known", F.sum(change).over(so_far).cast("decimal(38,4)"))


def tier_when_ordered(net: DataFrame, tiers: DataFrame, last: dt.date) -> DataFrame:
    """``net`` lines with ``tier``: the customer's at the latest month-end before the order's date.

    ``tiers`` has as_of (month-ends up to ``last``), customer_id and tier.
    Every line comes back once; the tier is null where the customer had none.

    Month-ends are regular, so the one that applies follows from the order's
    date, and the lookup is a plain join on customer and month-end. It also
    deals the lines of a very large customer to several tasks.
    """
    applies = F.least(F.last_day(F.add_months(F.to_date("order_ts"), -1)), F.lit(last))
    held = tiers.select(F.col("customer_id").alias("_customer"), F.col("as_of").alias("_as_of"), "tier")
    return net.join(held, (F.col("customer_id") == F.col("_customer")) & (applies == F.col("_as_of")), "left").drop("_customer", "_as_of")
