"""Alerts for returned orders, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.sources.schemas import ORDER_LINES_SCHEMA, ORDER_RETURNS_SCHEMA
from ledgerlens.streaming import alerts


def _day(number: int) -> dt.date:
    return dt.date(2020, 5, number)


def test_first_breach_of_each_month(spark):
    orders = [("Desks", "2020-05", i, _day(1 + i // 4)) for i in range(8)] + [("Desks", "2020-05", 0, _day(9)), ("Phones", "2020-05", 0, _day(3))]
    orders = spark.createDataFrame(orders, "sub_category string, order_month string, order_id long, day date")
    returns = spark.createDataFrame([(0, _day(2)), (5, _day(1)), (6, _day(4)), (6, _day(3)), (99, _day(1))], "order_id long, day date")
    found = {r[0]: tuple(r)[2:] for r in alerts.first_breaches(orders, returns, Decimal("0.25")).collect()}
    # Two of eight desks are a quarter, not more; the third return breaks the limit.
    assert found == {"Desks": (_day(3), 8, 3), "Phones": (_day(3), 1, 1)}
    assert alerts.first_breaches(orders, returns, Decimal("0.25"), _day(2)).count() == 0


def test_each_alert_is_raised_once(spark, tmp_path):
    """Files land day by day; the last day is closed by hand."""
    lines_dir, returns_dir, state, checkpoint = (str(tmp_path / n) for n in ("lines", "returns", "state", "checkpoint"))
    seen = []
    for number in (1, 2, 3):
        rows = [(number * 10 + i, "Desks" if number < 3 else "Phones", f"2020-05-0{number} 12:00:00") for i in range(3)]
        lines = spark.createDataFrame(rows, "order_id long, sub_category string, at string").withColumns(
            {"order_ts": F.col("at").cast("timestamp_ntz"), "loaded_at": F.col("at").cast("timestamp")})
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_LINES_SCHEMA if f.name not in lines.columns]
        lines.select("*", *missing).select(ORDER_LINES_SCHEMA.names).write.mode("append").parquet(lines_dir)
        back = [(number * 10, "Yes", None, dt.datetime(2020, 5, number, 23))]
        spark.createDataFrame(back, ORDER_RETURNS_SCHEMA).write.mode("append").parquet(returns_dir)
        for _ in range(2):
            alerts.return_rate_alerts_stream(spark, lines_dir, returns_dir, state, checkpoint).awaitTermination()
        seen.append({tuple(r) for r in alerts.read_alerts(spark, state).collect()})
    first = ("Desks", "2020-05", _day(1), 3, 1)
    assert seen == [set(), {first}, {first}]
    for _ in range(2):
        alerts.raise_alerts(spark, state)
    assert sorted(tuple(r) for r in alerts.read_alerts(spark, state).collect()) == [first, ("Phones", "2020-05", _day(3), 3, 1)]
