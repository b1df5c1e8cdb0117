"""Products to offer to each customer: the most wanted ones they never ordered.

All products stand in one order, by how many customers bought them lately. A
customer's recommendations are the first places of that order which none of
their own products takes. These are counted out from the places taken, so no
customer is ever paired with products they do not have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.forecast import months_later
from ledgerlens.operators.history import first_returned
from ledgerlens.operators.net import exclude_returns

_DAY = dt.timedelta(days=1)


def product_places(lines: DataFrame, as_of: dt.date, months: int = 24) -> DataFrame:
    """``product_id`` and ``place``, from 1, of every product ordered up to ``as_of``.

    First come those that most customers ordered in the last ``months``, then
    those that most ever ordered. The window sorts one row per product.
    """
    day = F.to_date("order_ts")
    lately = day >= F.lit(months_later(as_of + _DAY, -months))
    buyers = lines.where(day <= F.lit(as_of)).groupBy("product_id", "customer_id").agg(F.max(lately).alias("_lately"))
    wanted = buyers.groupBy("product_id").agg(F.count_if("_lately").alias("_now"), F.count(F.lit(1)).alias("_ever"))
    order = Window.orderBy(F.desc("_now"), F.desc("_ever"), "product_id")
    return wanted.select("product_id", F.row_number().over(order).alias("place"))


def recommend(lines: DataFrame, returns: DataFrame, places: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """``customer_id``, ``rank`` and ``product_id``: ``k`` products new to each customer.

    Customers are those with an order by ``as_of`` that was not returned by
    then; products of returned orders are not new to them either. ``places``
    is a written result of :func:`product_places`; it is read twice.
    """
    before = lines.where(F.to_date("order_ts") <= F.lit(as_of))
    returned = first_returned(returns).where(F.col("returned_on") <= F.lit(as_of))
    customers = exclude_returns(before, returned).select("customer_id").distinct()
    taken = before.select("customer_id", "product_id").distinct().join(places, "product_id")
    # Free places before each taken one; the n-th free place follows all taken ones with fewer than n.
    free = F.col("place") - F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    nth = [F.struct(F.lit(n).alias("rank"), (F.count_if(F.col("_free") < n) + n).cast("int").alias("place")) for n in range(1, k + 1)]
    offers = taken.withColumn("_free", free).groupBy("customer_id").agg(F.array(*nth).alias("_offers"))
    offers = offers.join(customers, "customer_id", "left_semi").select("customer_id", F.inline("_offers"))
    return offers.join(places, "place").select("customer_id", "rank", "product_id")


def with_purchases(offers: DataFrame, lines: DataFrame, returns: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    """Add ``bought``: whether the customer ordered the product in the ``months``
    after ``as_of``, in an order that was never returned."""
    day = F.to_date("order_ts")
    later = lines.where((day > F.lit(as_of)) & (day < F.lit(months_later(as_of + _DAY, months))))
    sold = exclude_returns(later, returns).select("customer_id", "product_id").distinct().withColumn("_bought", F.lit(True))
    return offers.join(sold, ["customer_id", "product_id"], "left").select(
        "customer_id", "rank", "product_id", F.coalesce("_bought", F.lit(False)).alias("bought"))
