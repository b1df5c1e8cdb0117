"""Will a customer buy again? A logistic model of the next three months.

The model learns from the customers themselves: each of the last quarters
before the as-of date is treated as if it were still to come, and what
customers had bought by then is set against whether they bought in it.
Nothing placed, loaded or returned after the as-of date takes part.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.history import first_returned
from ledgerlens.operators.net import exclude_returns

# Quarters before the as-of date to learn from: one year, so that every
# season is seen once.
DEFAULT_QUARTERS = 4

_FEATURES = ["last_1", "last_2", "last_4", "all", "idle", "rate"]


def months_later(day: dt.date, months: int) -> dt.date:
    """The same day ``months`` later (earlier if negative), or that month's last day."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def order_history(lines: DataFrame, returns: DataFrame, as_of: dt.date,
                  quarters: int = DEFAULT_QUARTERS) -> DataFrame:
    """Per customer with an order that counts at ``as_of``: an array ``cuts``
    with what was known of them ``0 .. quarters`` quarters earlier, and
    whether they bought in the quarter that followed (NULL for cut 0)."""
    first_day = as_of + dt.timedelta(days=1)
    returned = first_returned(returns).where(F.col("returned_on") <= F.lit(as_of))
    known = exclude_returns(lines.where(F.to_date("order_ts") <= F.lit(as_of)), returned)
    orders = known.groupBy("order_id", "customer_id").agg(F.min(F.to_date("order_ts")).alias("day"))

    def cut(number: int) -> Column:
        end = months_later(first_day, -3 * number)
        before = F.col("day") < F.lit(end)

        def count_since(n: int) -> Column:
            return F.count_if(before & (F.col("day") >= F.lit(months_later(end, -3 * n)))).cast("double")

        follows = (F.col("day") >= F.lit(end)) & (F.col("day") < F.lit(months_later(end, 3)))
        return F.struct(
            F.lit(number).alias("cut"),
            *[count_since(n).alias(f"last_{n}") for n in (1, 2, 4)],
            F.count_if(before).cast("double").alias("all"),
            F.datediff(F.lit(end), F.max(F.when(before, F.col("day")))).cast("double").alias("idle"),
            F.datediff(F.lit(end), F.min(F.when(before, F.col("day")))).cast("double").alias("age"),
            (F.count_if(follows) > 0).cast("double").alias("label") if number else F.lit(None).cast("double").alias("label"),
        )

    return orders.groupBy("customer_id").agg(F.array(*[cut(n) for n in range(quarters + 1)]).alias("cuts"))


def buying_probability(history: DataFrame) -> DataFrame:
    """customer_id and ``p_buy``, the probability of an order in the three
    months after the as-of date of :func:`order_history`.

    0.5 for everyone where no customer is old enough to learn from.
    """
    rows = history.select("customer_id", F.explode("cuts").alias("_c")).select("customer_id", "_c.*").where(F.col("all") > 0)
    # Orders per quarter since the first one, counting a quarter at least.
    rows = rows.withColumn("rate", F.col("all") * 90 / F.greatest(F.col("age"), F.lit(90.0)))
    rows = rows.select("customer_id", "cut", "label", *[F.log1p(F.col(f)).alias(f) for f in _FEATURES])
    points = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)
    past = points.where("cut > 0").select("features", "label")
    now = points.where("cut = 0").select("customer_id", "features")
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("p_buy"))
    model = LogisticRegression(family="binomial", regParam=1e-4, maxIter=50).fit(past)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("p_buy"))


def with_outcome(forecast: DataFrame, lines: DataFrame, returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``bought``: whether the customer placed an order in the three
    months after ``as_of`` that was never returned."""
    first_day = as_of + dt.timedelta(days=1)
    day = F.to_date("order_ts")
    later = lines.where((day >= F.lit(first_day)) & (day < F.lit(months_later(first_day, 3))))
    buyers = exclude_returns(later, returns).select("customer_id").distinct().withColumn("_bought", F.lit(True))
    return forecast.join(buyers, "customer_id", "left").select(
        "customer_id", "p_buy", F.coalesce("_bought", F.lit(False)).alias("bought"))
