"""Product and discount reports: unit economics, discount bands, quantity
statistics, per-discount summary, buyer profiles, first versus repeat
orders.

Per-line unit values are means of per-line ratios (not ratios of sums):

- ``unit_sales``  = sales / quantity
- ``unit_profit`` = profit / quantity
- ``unit_price``  = unit_sales * (1 - discount)

They are NULL when quantity is 0 or an operand is NULL, and means skip
NULLs. Ratios are computed in decimal so rounding of the means is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import count_ratio, grand_total, round_double, safe_ratio

# Upper (exclusive) edges of discount bands grp_1 .. grp_5; the rest,
# NULL discounts included, fall in grp_6.
DEFAULT_BAND_EDGES = (0.10, 0.25, 0.40, 0.55, 0.70)

# Sub-categories of the focused discount-band report.
FOCUS_SUB_CATEGORIES = ("Stationery", "Desks", "Bookcases")



def _qty() -> Column:
    return F.when(F.col("quantity") != 0, F.col("quantity").cast("decimal(24,14)"))


def unit_sales() -> Column:
    return F.try_divide(F.col("sales"), _qty())


def unit_profit() -> Column:
    return F.try_divide(F.col("profit"), _qty())


def unit_price() -> Column:
    return unit_sales() * (F.lit(Decimal(1)) - F.col("discount"))


def _rounded_mean(col: Column, digits: int) -> Column:
    return F.round(F.avg(col), digits).cast("double")


def subcategory_unit_economics(net: DataFrame) -> DataFrame:
    """Per product group: distinct orders, lines, mean quantity [1], mean unit
    sales [0], unit profit [0] and unit price [2], and ranks (1 = highest,
    ties share, NULL last) by the unrounded mean unit sales and unit profit."""
    per = net.groupBy("category", "sub_category").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.avg(F.col("quantity").cast("decimal(24,4)")).alias("_q"),
        F.avg(unit_sales()).alias("_us"),
        F.avg(unit_profit()).alias("_up"),
        F.avg(unit_price()).alias("_pr"),
    )
    return per.select(
        "category", "sub_category", "n_orders", "n_lines",
        F.round("_q", 1).cast("double").alias("avg_quantity"),
        F.round("_us", 0).cast("double").alias("unit_sales"),
        F.round("_up", 0).cast("double").alias("unit_profit"),
        F.round("_pr", 2).cast("double").alias("unit_price"),
        F.rank().over(Window.orderBy(F.col("_us").desc_nulls_last())).cast("int").alias("sales_rank"),
        F.rank().over(Window.orderBy(F.col("_up").desc_nulls_last())).cast("int").alias("profit_rank"),
    )


def discount_band(edges: Sequence[float] = DEFAULT_BAND_EDGES) -> Column:
    """Band label ``grp_1`` .. ``grp_<len(edges)+1>``; upper edges exclusive,
    NULL discounts in the last band."""
    d = F.col("discount")
    expr = None
    for i, edge in enumerate(edges, start=1):
        cond = d < F.lit(Decimal(str(edge)))
        expr = F.when(cond, F.lit(f"grp_{i}")) if expr is None else expr.when(cond, F.lit(f"grp_{i}"))
    return expr.otherwise(F.lit(f"grp_{len(edges) + 1}"))


def discount_bands(net: DataFrame, edges: Sequence[float] = DEFAULT_BAND_EDGES) -> DataFrame:
    """Per product group and discount band: lines, their fraction of all
    lines given [2], mean unit sales [0], unit profit [0], unit price [2]
    and discount [2]; sorted by the rounded unit profit, descending."""
    per = net.groupBy("category", "sub_category", discount_band(edges).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _rounded_mean(unit_sales(), 0).alias("unit_sales"),
        _rounded_mean(unit_profit(), 0).alias("unit_profit"),
        _rounded_mean(unit_price(), 2).alias("unit_price"),
        _rounded_mean(F.col("discount"), 2).alias("avg_discount"),
    )
    return per.select(
        "category", "sub_category", "discount_band", "n_lines",
        count_ratio(F.col("n_lines"), grand_total(F.col("n_lines")), 2).alias("ratio"),
        "unit_sales", "unit_profit", "unit_price", "avg_discount",
    ).orderBy(F.col("unit_profit").desc())


def discount_bands_focus(net: DataFrame, sub_categories: Sequence[str] = FOCUS_SUB_CATEGORIES,
                         edges: Sequence[float] = DEFAULT_BAND_EDGES) -> DataFrame:
    """:func:`discount_bands` over the chosen sub-categories only; shares are
    taken within them (the filter runs before the totals and reaches the
    Parquet scan as a pushed filter)."""
    return discount_bands(net.where(F.col("sub_category").isin(*sub_categories)), edges)


def quantity_stats(net: DataFrame) -> DataFrame:
    """Per product group: mean [2], min, max and population variance [2] of
    quantity per line; sorted by the mean, descending."""
    per = net.groupBy("category", "sub_category").agg(
        F.avg(F.col("quantity").cast("decimal(24,4)")).alias("_avg"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.var_pop("quantity").alias("_var"),
    )
    return per.select(
        "category", "sub_category",
        F.round("_avg", 2).cast("double").alias("avg_quantity"),
        "min_quantity", "max_quantity",
        round_double(F.col("_var"), 2).alias("var_quantity"),
    ).orderBy(F.col("avg_quantity").desc())


def discount_level_summary(net: DataFrame, tiers: DataFrame | None = None) -> DataFrame:
    """Per exact discount rate (NULL its own row): distinct orders and their
    share [2] (an order with several rates counts once per rate, in the
    denominator too), quantity and its share of all quantity [2], and mean
    line sales and profit truncated toward zero. Sorted by discount,
    descending.

    ``tiers`` optionally restricts the lines to the customers it lists (a
    left semi join); every net customer is scored, so the full tier table
    changes nothing and callers may omit it to save a shuffle.
    """
    lines = net if tiers is None else net.join(tiers.select("customer_id"), "customer_id", "left_semi")
    per = lines.groupBy("discount").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.avg("sales").alias("_s"),
        F.avg("profit").alias("_p"),
    )
    return per.select(
        "discount", "n_orders",
        count_ratio(F.col("n_orders"), grand_total(F.col("n_orders")), 2).alias("order_ratio"),
        "quantity",
        count_ratio(F.col("quantity"), grand_total(F.col("quantity")), 2).alias("quantity_ratio"),
        F.col("_s").cast("long").alias("avg_sales"),
        F.col("_p").cast("long").alias("avg_profit"),
    ).orderBy(F.col("discount").desc())


def subcategory_buyer_profile(net: DataFrame) -> DataFrame:
    """Per product group: buyers, their share of all (buyer, group) pairs [2],
    and means over buyers of their mean quantity [2], mean sales [0] and
    mean sales per mean quantity [0] (buyers with mean quantity 0 skipped).
    Sorted by buyer share, then mean sales, descending.

    The first aggregation per (customer, group) combines map-side, so a
    customer with very many lines still yields one row per group.
    """
    per_buyer = net.groupBy("customer_id", "category", "sub_category").agg(
        F.sum("sales").alias("_s"),
        F.sum("quantity").cast("decimal(38,0)").alias("_q"),
        F.count(F.lit(1)).cast("decimal(38,0)").alias("_n"),
    )
    per = per_buyer.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.avg(F.col("_q").cast("decimal(30,10)") / F.col("_n")).alias("_mq"),
        F.avg(F.col("_s").cast("decimal(30,10)") / F.col("_n")).alias("_ms"),
        F.avg(F.try_divide(F.col("_s").cast("decimal(30,10)"),
                           F.when(F.col("_q") != 0, F.col("_q")))).alias("_mu"),
    )
    return per.select(
        "category", "sub_category", "n_buyers",
        count_ratio(F.col("n_buyers"), grand_total(F.col("n_buyers")), 2).alias("buyer_ratio"),
        F.round("_mq", 2).cast("double").alias("avg_quantity"),
        F.round("_ms", 0).cast("double").alias("avg_sales"),
        F.round("_mu", 0).cast("double").alias("avg_unit_sales"),
    ).orderBy(F.col("buyer_ratio").desc(), F.col("avg_sales").desc())


def first_vs_repeat_orders(net: DataFrame) -> DataFrame:
    """Per product group: line share, mean unit sales [0], unit profit [0] and
    discount [2] in customers' first order (lowest order id, not earliest
    time) versus all their other lines. Unit values are rounded per line
    before averaging. Sorted by category ascending, sub-category descending.

    The first order is found per customer (map-side min) and joined back on
    (customer_id, order_id): the key spreads a very large customer's lines
    over its many orders instead of one hot join key.
    """
    firsts = net.groupBy("customer_id").agg(F.min("order_id").alias("order_id")).withColumn(
        "_first", F.lit(True)
    )
    lines = net.join(firsts, ["customer_id", "order_id"], "left").withColumn(
        "_first", F.coalesce(F.col("_first"), F.lit(False))
    )
    us = F.round(unit_sales(), 0)
    up = F.round(unit_profit(), 0)
    aggs = []
    for side, flag in (("first", F.col("_first")), ("repeat", ~F.col("_first"))):
        aggs += [
            F.count(F.when(flag, F.lit(1))).alias(f"_{side}_n"),
            _rounded_mean(F.when(flag, us), 0).alias(f"{side}_unit_sales"),
            _rounded_mean(F.when(flag, up), 0).alias(f"{side}_unit_profit"),
            _rounded_mean(F.when(flag, F.col("discount")), 2).alias(f"{side}_discount"),
        ]
    per = lines.groupBy("category", "sub_category").agg(*aggs)
    out = ["category", "sub_category"]
    for side in ("first", "repeat"):
        out += [
            count_ratio(F.col(f"_{side}_n"), grand_total(F.col(f"_{side}_n")), 2).alias(f"{side}_ratio"),
            f"{side}_unit_sales", f"{side}_unit_profit", f"{side}_discount",
        ]
    return per.select(*out).orderBy(F.col("category").asc(), F.col("sub_category").desc())


def discount_profit_by_region(net: DataFrame, edges: Sequence[float] = DEFAULT_BAND_EDGES) -> DataFrame:
    """Per delivery region and discount band: lines, exact sales and profit,
    and the margin: profit over the sales of the lines whose profit is known
    (NULL if these are 0 or there are none)."""
    per = net.groupBy("region", discount_band(edges).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("sales").cast("decimal(38,4)").alias("sales"),
        F.sum("profit").cast("decimal(38,4)").alias("profit"),
        F.sum(F.when(F.col("profit").isNotNull(), F.col("sales"))).alias("_base"),
    )
    return per.withColumn("margin", safe_ratio(F.col("profit"), F.col("_base"))).drop("_base")


def order_products(net: DataFrame) -> DataFrame:
    """The distinct products of every order: order_id, product_id."""
    return net.select("order_id", "product_id").distinct()


def products_bought_together(held: DataFrame) -> DataFrame:
    """For every pair of products found in one order: the orders with both,
    the orders with each, and the lift (how many times more often they meet
    than two products bought independently would).

    ``held`` is the result of :func:`order_products`; it is read four times,
    so callers write it first.
    """
    pairs = (
        held.select("order_id", F.col("product_id").alias("product_a"))
        .join(held.select("order_id", F.col("product_id").alias("product_b")), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    )
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    for side in ("a", "b"):
        pairs = pairs.join(
            orders.select(F.col("product_id").alias(f"product_{side}"), F.col("_n").alias(f"n_orders_{side}")),
            f"product_{side}")
    all_orders = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    by_chance = F.col("n_orders_a").cast("double") * F.col("n_orders_b")
    return pairs.select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
                        (F.col("n_orders") * all_orders / by_chance).alias("lift"))
