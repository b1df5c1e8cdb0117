"""Monthly sales of each sub-category over the coming year.

One sub-category's sales of one month are mostly chance. So its level is taken
from whole years, recent ones counting more, and the course of the year from
all sub-categories together. Both are worked out on one row per sub-category
and month, whatever the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.forecast import months_later
from ledgerlens.operators.history import first_returned
from ledgerlens.operators.net import exclude_returns

_DAY = dt.timedelta(days=1)


def monthly_history(lines: DataFrame, returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales per ``sub_category``, ``year`` and ``place`` as known at ``as_of``, a month-end.

    Years are counted back from ``as_of`` (1 is the last twelve months), and
    places are months within them (12 is the month of ``as_of``).
    """
    returned = first_returned(returns).where(F.col("returned_on") <= F.lit(as_of))
    known = exclude_returns(lines.where(F.to_date("order_ts") <= F.lit(as_of)), returned)
    back = F.lit(as_of.year * 12 + as_of.month) - F.year("order_ts") * 12 - F.month("order_ts")
    return known.groupBy("sub_category", (F.floor(back / 12) + 1).cast("int").alias("year"), (12 - back % 12).alias("place")).agg(
        F.sum("sales").cast("double").alias("sales"))


def expected_sales(history: DataFrame, as_of: dt.date, fading: float = 0.5) -> DataFrame:
    """``sub_category``, ``month`` and ``expected_sales`` for the twelve months after ``as_of``.

    A year counts ``fading`` times as much as the one after it. The level
    follows half of the last year's growth. Only whole years take part, unless
    there is none yet; then what is known is spread evenly over a year.
    ``history`` is a written result of :func:`monthly_history`.
    """
    totals = history.groupBy("year").agg(F.sum("sales").alias("sales"), F.min("place").alias("first")).toArrow().to_pylist()
    whole = {t["year"]: t["sales"] for t in totals if t["first"] == 1 and t["sales"] > 0}
    oldest = max(whole, default=1)
    months = 12 if whole else 13 - min((t["first"] for t in totals), default=1)
    last, before = whole.get(1), whole.get(2)
    growth = (last / before) ** 0.5 if last and before else 1.0

    # Each year is brought to the size of the last before years are averaged.
    size = F.coalesce(*[F.when(F.col("year") == y, F.lit((last or s) / s)) for y, s in whole.items()], F.lit(1.0))
    weight = F.pow(F.lit(fading), F.col("year") - 1)
    weights = sum(fading ** (y - 1) for y in range(1, oldest + 1))
    sized = history.where(F.col("year") <= oldest).withColumn("_sales", F.col("sales") * size * weight / weights)
    levels = sized.groupBy("sub_category").agg((F.sum("_sales") * 12 / months).alias("_level"))
    season = sized.groupBy("place").agg(F.sum("_sales").alias("_month"))
    season = season.select("place", (F.col("_month") / F.sum("_month").over(Window.partitionBy())).alias("_share"))
    share = F.coalesce("_share", F.lit(0.0)) if whole else F.lit(1 / 12)

    names = [months_later(as_of + _DAY, n).strftime("%Y-%m") for n in range(12)]
    coming = history.select("sub_category").distinct().select("sub_category", F.posexplode(F.array(*map(F.lit, names))).alias("_n", "month"))
    return (
        coming.withColumn("place", F.col("_n") + 1).join(levels, "sub_category", "left").join(season, "place", "left")
        .select("sub_category", "month", F.greatest(F.coalesce("_level", F.lit(0.0)) * share * growth, F.lit(0.0)).alias("expected_sales"))
    )


def with_actual_sales(forecast: DataFrame, lines: DataFrame, returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``actual_sales``: the month's sales without orders ever returned; 0 if none."""
    day = F.to_date("order_ts")
    year = lines.where((day > F.lit(as_of)) & (day < F.lit(months_later(as_of + _DAY, 12))))
    sold = exclude_returns(year, returns).groupBy("sub_category", F.date_format("order_ts", "yyyy-MM").alias("month")).agg(F.sum("sales").alias("_sold"))
    return forecast.join(sold, ["sub_category", "month"], "left").select(
        "sub_category", "month", "expected_sales", F.coalesce(F.col("_sold").cast("decimal(38,4)"), F.lit(0).cast("decimal(38,4)")).alias("actual_sales"))
