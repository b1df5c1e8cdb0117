"""The forecast of yearly sales: its fit, its quality, and that it never looks ahead."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import customer_value
from ledgerlens.plans import reports


def test_rates_are_recovered():
    """Counts drawn from known rates; customers without an order are never seen."""
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.gamma(0.8, 4, 200_000))
    orders, customers = np.unique(counts[counts > 0], return_counts=True)
    shape, share = customer_value.fit_rates(orders.astype(float), customers.astype(float))
    assert shape == pytest.approx(0.8, rel=0.05) and share == pytest.approx(1 / 5, rel=0.05)


@pytest.mark.parametrize("as_of", [dt.date(2018, 12, 31), dt.date(2019, 12, 31)])
def test_forecast_beats_last_years_sales(spark, data_root, as_of):
    folder = f"{data_root}/sf0.01"
    forecast = reports.customer_value_forecast(spark, folder, as_of)
    history = customer_value.purchase_history(reports.load_lines(spark, folder), reports.read_order_returns(spark, folder), as_of)
    rows = forecast.join(history, "customer_id").select("expected_sales", F.col("actual_sales").cast("double"), "next_sales").collect()
    expected, actual, before = map(np.array, zip(*rows))
    assert len(rows) == history.count() >= 1000 and expected.min() >= 0
    assert np.abs(expected - actual).sum() <= 0.95 * np.abs(before - actual).sum()
    assert abs(expected.sum() / actual.sum() - 1) < 0.2


def test_forecast_rests_on_what_was_known(spark, small_dir):
    as_of = dt.date(2019, 12, 31)
    lines, returns = reports.load_lines(spark, small_dir), reports.read_order_returns(spark, small_dir)
    later = F.to_date("order_ts") > F.lit(as_of)
    changed = lines.withColumn("sales", F.when(later, F.col("sales") * 100).otherwise(F.col("sales")).cast("decimal(18,4)"))
    found = [
        {r.customer_id: r.expected_sales for r in customer_value.expected_sales(customer_value.purchase_history(x, y, as_of), as_of).collect()}
        for x, y in ((lines, returns), (changed, returns.where(F.to_date("logged_at") <= F.lit(as_of))))
    ]
    assert found[0].keys() == found[1].keys() and all(found[1][c] == pytest.approx(v) for c, v in found[0].items())
    assert customer_value.expected_sales(customer_value.purchase_history(lines.limit(0), returns, as_of), as_of).count() == 0
