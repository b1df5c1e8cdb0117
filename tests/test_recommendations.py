"""Recommendations against a plain search, and the monthly forecast against last year's sales."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import recommendations, sales_forecast
from ledgerlens.operators.history import utc_date
from ledgerlens.plans import reports

AS_OF = dt.date(2020, 9, 30)


def _known(spark, folder, as_of):
    """The tables as they are, and without anything placed or logged after ``as_of``."""
    lines, returns = reports.load_lines(spark, folder), reports.read_order_returns(spark, folder)
    early = lines.where(F.to_date("order_ts") <= F.lit(as_of)), returns.where(utc_date(F.col("logged_at")) <= F.lit(as_of))
    return (lines, returns), early


def test_offers_are_the_first_new_products(spark, odd_dir):
    (lines, returns), early = _known(spark, odd_dir, AS_OF)
    places = recommendations.product_places(lines, AS_OF)
    order = [r.product_id for r in places.orderBy("place").collect()]
    owned, returned = defaultdict(set), {r.order_id for r in early[1].collect()}
    scored = set()
    for r in early[0].select("customer_id", "product_id", "order_id").collect():
        owned[r.customer_id].add(r.product_id)
        if r.order_id not in returned:
            scored.add(r.customer_id)
    expected = {(c, n, p) for c in scored for n, p in enumerate([p for p in order if p not in owned[c]][:5], 1)}
    assert {tuple(r) for r in recommendations.recommend(lines, returns, places, AS_OF).collect()} == expected
    assert {tuple(r) for r in recommendations.recommend(*early, places, AS_OF).collect()} == expected


def test_customers_with_nearly_every_product_get_fewer_offers(spark):
    day = dt.datetime(2020, 1, 1)
    lines = spark.createDataFrame([(i, 1, i, day) for i in range(6)] + [(9, 2, 0, day), (10, 3, 7, day)], "order_id long, customer_id long, product_id long, order_ts timestamp_ntz")
    returns = spark.createDataFrame([(10, day)], "order_id long, logged_at timestamp")
    places = recommendations.product_places(lines, AS_OF)
    found = recommendations.recommend(lines, returns, places, AS_OF).collect()
    assert Counter(r.customer_id for r in found) == {1: 1, 2: 5}
    assert [r.product_id for r in found if r.customer_id == 1] == [7]


def test_offers_are_bought_as_often_as_best_sellers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines, returns = reports.load_lines(spark, folder), reports.read_order_returns(spark, folder)
    ever = recommendations.product_places(lines, AS_OF, months=1200)
    plain = recommendations.with_purchases(recommendations.recommend(lines, returns, ever, AS_OF), lines, returns, AS_OF)
    found = reports.product_recommendations(spark, folder, AS_OF)
    assert found.where("bought").count() >= 0.9 * plain.where("bought").count() > 0


@pytest.mark.parametrize("as_of", [dt.date(2018, 12, 31), dt.date(2019, 6, 30), dt.date(2019, 12, 31)])
def test_monthly_forecast_beats_last_year(spark, data_root, as_of):
    folder = f"{data_root}/sf0.01"
    rows = reports.sales_forecast(spark, folder, as_of).collect()
    history = sales_forecast.monthly_history(reports.load_lines(spark, folder), reports.read_order_returns(spark, folder), as_of)
    last = {(r.sub_category, r.place): r.sales for r in history.where("year = 1").collect()}
    place = {month: n for n, month in enumerate(sorted({r.month for r in rows}), 1)}
    error = sum(abs(r.expected_sales - float(r.actual_sales)) for r in rows)
    assert len(rows) == 12 * len({r.sub_category for r in rows}) and len(place) == 12
    assert error <= 0.95 * sum(abs(last.get((r.sub_category, place[r.month]), 0) - float(r.actual_sales)) for r in rows)


@pytest.mark.parametrize("as_of", [dt.date(2017, 3, 31), dt.date(2019, 12, 31)])
def test_monthly_forecast_rests_on_what_was_known(spark, small_dir, as_of):
    found = [
        {(r.sub_category, r.month): r.expected_sales for r in sales_forecast.expected_sales(sales_forecast.monthly_history(*tables, as_of), as_of).collect()}
        for tables in _known(spark, small_dir, as_of)
    ]
    assert found[0] and found[0] == pytest.approx(found[1])
    assert all(v is not None for v in found[0].values())


def test_monthly_forecast_of_a_steady_year(spark):
    """Two years of sales made up for the test: 100 a month and 300 each December."""
    rows = [("Desks", year, place, 300.0 if place == 12 else 100.0) for year in (1, 2) for place in range(1, 13)]
    history = spark.createDataFrame(rows, "sub_category string, year int, place int, sales double")
    found = {r.month: r.expected_sales for r in sales_forecast.expected_sales(history, dt.date(2019, 12, 31)).collect()}
    assert found == pytest.approx({f"2020-{m:02}": 300.0 if m == 12 else 100.0 for m in range(1, 13)})
    assert sales_forecast.expected_sales(history.limit(0), dt.date(2019, 12, 31)).count() == 0
