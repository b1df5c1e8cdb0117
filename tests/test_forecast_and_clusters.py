"""The repurchase forecast against what happened, and clusters of customers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import clusters, forecast, history
from ledgerlens.plans import reports

AS_OF = dt.date(2020, 9, 30)


def test_forecast_beats_the_share_of_buyers(spark, data_root):
    rows = reports.repurchase_forecast(spark, f"{data_root}/sf0.01", AS_OF).collect()
    share = sum(r["bought"] for r in rows) / len(rows)
    error = sum((r["p_buy"] - r["bought"]) ** 2 for r in rows) / len(rows)
    assert error < 0.95 * share * (1 - share)
    scored = reports.rfm_scores_as_of(spark, f"{data_root}/sf0.01", AS_OF)
    assert {r["customer_id"] for r in rows} == {r["customer_id"] for r in scored.select("customer_id").collect()}


def test_forecast_does_not_see_what_came_later(spark, small_dir):
    lines, returns = reports.load_lines(spark, small_dir), reports.read_order_returns(spark, small_dir)
    early_lines = lines.where(F.to_date("order_ts") <= F.lit(AS_OF))
    early_returns = returns.where(history.utc_date(F.col("logged_at")) <= F.lit(AS_OF))
    full, early = (
        {r["customer_id"]: r["p_buy"]
         for r in forecast.buying_probability(forecast.order_history(*tables, AS_OF)).collect()}
        for tables in ((lines, returns), (early_lines, early_returns)))
    assert full == pytest.approx(early, abs=1e-9)


def test_forecast_without_a_past_gives_even_odds(spark, small_dir):
    lines, returns = reports.load_lines(spark, small_dir), reports.read_order_returns(spark, small_dir)
    first_month = dt.date(2017, 1, 31)
    rows = forecast.buying_probability(forecast.order_history(lines, returns, first_month)).collect()
    assert rows and {r["p_buy"] for r in rows} == {0.5}


@pytest.mark.parametrize("day, months, want", [
    (dt.date(2020, 10, 1), 3, dt.date(2021, 1, 1)),
    (dt.date(2020, 1, 31), 1, dt.date(2020, 2, 29)),
    (dt.date(2020, 3, 31), -3, dt.date(2019, 12, 31)),
])
def test_months_later_ends_on_a_real_day(day, months, want):
    assert forecast.months_later(day, months) == want


def _ranked(spark, points):
    rows = [(i, *p) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "customer_id long, r_rank double, f_rank double, m_rank double")


def test_clear_groups_are_found(spark):
    corners = [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0), (1.0, 1.0, 1.0)]
    near = [tuple(abs(x - d) for x in c) for c in corners for d in (0.0, 0.01, 0.02, 0.02)]
    found = [r["cluster"] for r in clusters.rfm_clusters(_ranked(spark, near)).orderBy("customer_id").collect()]
    groups = [set(found[i:i + 4]) for i in range(0, len(found), 4)]
    assert all(len(g) == 1 for g in groups)
    assert set.union(*groups) == {1, 2, 3, 4, 5}


def test_few_distinct_points_are_a_cluster_each(spark):
    points = [(0.1, 0.1, 0.1), (0.5, 0.5, 0.5), (0.1, 0.1, 0.1), (0.9, 0.0, 0.2)]
    found = [r["cluster"] for r in clusters.rfm_clusters(_ranked(spark, points)).orderBy("customer_id").collect()]
    assert found[0] == found[2]
    assert len(set(found)) == 3
    assert clusters.rfm_clusters(_ranked(spark, points).limit(0)).count() == 0
