"""What will a customer spend in the coming year?

Customers order at rates of their own. How the rates vary is learnt from how
many customers placed one order, two, and so on: a gamma distribution of rates,
fitted by its likelihood for customers with an order at all. It says how far a
customer's own count is to be trusted. The expected orders are priced at the
customer's average, drawn towards everyone's, and the whole is set to the level
at which the same forecast would have been right a year earlier.
"""

from __future__ import annotations

import datetime as dt
from math import lgamma

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.forecast import months_later
from ledgerlens.operators.history import first_returned
from ledgerlens.operators.net import exclude_returns

# A customer's own average order counts as much as this many average orders
# once they have placed that many.
DEFAULT_PRIOR_ORDERS = 3

_DAY = dt.timedelta(days=1)


def purchase_history(lines: DataFrame, returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with an order that counts at ``as_of``: orders and sales so far.

    Columns: customer_id, first_day, orders, sales, and what was known a year
    earlier with what followed: past_orders, past_sales, next_sales. Orders
    placed, and returns logged, after ``as_of`` take no part.
    """
    returned = first_returned(returns).where(F.col("returned_on") <= F.lit(as_of))
    known = exclude_returns(lines.where(F.to_date("order_ts") <= F.lit(as_of)), returned)
    orders = known.groupBy("order_id", "customer_id").agg(F.min(F.to_date("order_ts")).alias("day"), F.sum("sales").cast("double").alias("sales"))
    past = F.col("day") < F.lit(months_later(as_of + _DAY, -12))
    return orders.groupBy("customer_id").agg(
        F.min("day").alias("first_day"), F.count("*").alias("orders"), F.sum("sales").alias("sales"),
        F.count_if(past).alias("past_orders"),
        F.coalesce(F.sum(F.when(past, F.col("sales"))), F.lit(0.0)).alias("past_sales"),
        F.coalesce(F.sum(F.when(~past, F.col("sales"))), F.lit(0.0)).alias("next_sales"),
    )


def fit_rates(orders: np.ndarray, customers: np.ndarray) -> tuple[float, float]:
    """Shape r and share p of the gamma-Poisson distribution of order counts.

    ``customers[i]`` of them placed ``orders[i]`` orders, at least one. The
    expected number in a period as long as the one observed is
    ``(r + orders) * (1 - p)``. The most likely pair is searched on ever finer
    grids of log r and the log odds of p.
    """
    log_factorials = np.array([lgamma(x + 1) for x in orders])

    def likelihood(log_r: float, odds: float) -> float:
        r, log_p, log_rest = np.exp(log_r), -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
        ways = np.array([lgamma(r + x) for x in orders]) - lgamma(r) - log_factorials
        return float(customers @ (ways + r * log_p + orders * log_rest - np.log(-np.expm1(r * log_p))))

    best, width = (-1.0, -2.0), 5.0
    while width > 0.01:
        grid = np.linspace(-width, width, 7)
        best = max(((best[0] + a, best[1] + b) for a in grid for b in grid), key=lambda at: likelihood(*at))
        width /= 2
    return float(np.exp(best[0])), float(1 / (1 + np.exp(-best[1])))


def _expected(history: DataFrame, orders: str, sales: str, years: float, prior_orders: float) -> Column:
    """Expected sales in a year after a period of ``years`` with these orders and sales."""
    # One row per number of orders: n of them need n * n / 2 orders in all.
    counts = history.where(F.col(orders) > 0).groupBy(orders).agg(F.count("*").alias("customers"), F.sum(sales).alias("sales")).toArrow()
    placed, customers = (counts[c].to_numpy().astype(float) for c in (orders, "customers"))
    if not len(placed):
        return F.lit(0.0)
    r, p = fit_rates(placed, customers)
    average = float(counts["sales"].to_numpy().sum() / (placed @ customers))
    rate = (F.col(orders) + r) * (1 - p) / years
    price = (F.col(sales) + prior_orders * average) / (F.col(orders) + prior_orders)
    return F.when(F.col(orders) > 0, F.greatest(rate * price, F.lit(0.0))).otherwise(0.0)


def expected_sales(history: DataFrame, as_of: dt.date, prior_orders: float = DEFAULT_PRIOR_ORDERS) -> DataFrame:
    """customer_id and ``expected_sales`` in the twelve months after ``as_of``.

    ``history`` is that of :func:`purchase_history`; it is read several times,
    so it should be a written table. The level is left as it comes out where
    there is no earlier year to set it by.
    """
    first = history.agg(F.min("first_day")).first()[0]
    if first is None:
        return history.select("customer_id", F.lit(0.0).alias("expected_sales"))
    year_before = months_later(as_of + _DAY, -12)

    def years(end: dt.date) -> float:
        return max((end - first).days, 1) / 365.25

    past = _expected(history, "past_orders", "past_sales", years(year_before), prior_orders)
    known = F.col("past_orders") > 0
    level = history.agg(F.sum(F.when(known, F.col("next_sales"))).alias("real"), F.sum(past).alias("expected")).first()
    factor = level["real"] / level["expected"] if level["real"] and level["expected"] else 1.0
    now = _expected(history, "orders", "sales", years(as_of + _DAY), prior_orders)
    return history.select("customer_id", (now * factor).alias("expected_sales"))


def with_actual_sales(forecast: DataFrame, lines: DataFrame, returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``actual_sales``: the customer's sales in the twelve months after
    ``as_of``, without orders ever returned; 0 if none."""
    day = F.to_date("order_ts")
    year = lines.where((day > F.lit(as_of)) & (day < F.lit(months_later(as_of + _DAY, 12))))
    spent = exclude_returns(year, returns).groupBy("customer_id").agg(F.sum("sales").alias("spent"))
    none = F.lit(0).cast("decimal(38,4)")
    return forecast.join(spent, "customer_id", "left").select(
        "customer_id", "expected_sales", F.coalesce(F.col("spent").cast("decimal(38,4)"), none).alias("actual_sales"))
