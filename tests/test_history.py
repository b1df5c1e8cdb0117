"""Customers at past dates, on small orders made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import history

JAN, FEB, MAR, APR = (dt.date(2020, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30)))


def _metrics(spark, lines, returns, dates):
    lines = spark.createDataFrame(lines, "order_id long, customer_id long, day string, sales string").selectExpr(
        "order_id", "customer_id", "cast(day as timestamp_ntz) order_ts", "cast(sales as decimal(18,4)) sales")
    returns = spark.createDataFrame(returns, "order_id long, day string").selectExpr(
        "order_id", "cast(day as timestamp) logged_at")
    rows = history.metrics_as_of(lines, returns, dates).collect()
    return {(r["as_of"], r["customer_id"]): (r["recency"], r["frequency"], str(r["monetary"])) for r in rows}


def test_a_returned_order_counts_until_its_return_is_logged(spark):
    lines = [(1, 7, "2020-01-10", "5"), (2, 7, "2020-02-20", "3.005"), (3, 8, "2020-02-01", "1")]
    returns = [(2, "2020-04-02"), (2, "2020-05-01"), (3, "2020-02-10")]
    assert _metrics(spark, lines, returns, [JAN, FEB, MAR, APR]) == {
        (JAN, 7): (21, 1, "5.00"),
        (FEB, 7): (9, 2, "8.01"),
        (MAR, 7): (40, 2, "8.01"),
        (APR, 7): (111, 1, "5.00"),
    }


def test_an_order_placed_over_two_months_is_one_order(spark):
    lines = [(1, 7, "2020-01-31", "5"), (1, 7, "2020-02-01", "5"), (1, 9, "2020-03-31", "2")]
    assert _metrics(spark, lines, [], [JAN, FEB, MAR]) == {
        (JAN, 7): (0, 1, "5.00"), (FEB, 7): (28, 1, "10.00"), (MAR, 7): (59, 1, "10.00"), (MAR, 9): (0, 1, "2.00"),
    }


def test_spans_end_with_a_change_of_tier_or_a_gap(spark):
    # Scores that add up to 12 are VIP, to 3 White.
    held = [(JAN, 4), (FEB, 4), (APR, 4), (JAN, 1), (FEB, 1), (MAR, 4)]
    rows = [(day, 1 if i < 3 else 2, s, s, s) for i, (day, s) in enumerate(held)]
    scores = spark.createDataFrame(rows, "as_of date, customer_id long, r_score int, f_score int, m_score int")
    assert {tuple(r) for r in history.tier_spans(scores).collect()} == {
        (1, "VIP", JAN, FEB), (1, "VIP", APR, APR), (2, "White", JAN, FEB), (2, "VIP", MAR, MAR)}


def test_month_ends_cross_years():
    assert history.month_ends(dt.date(2019, 12, 31), FEB) == [dt.date(2019, 12, 31), JAN, FEB]
