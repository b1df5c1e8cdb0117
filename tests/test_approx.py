"""Estimates lie within 5% of the exact counts for every group."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import reports


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "odd"])
def test_distinct_estimates_are_close(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    net = reports.load_net(spark, folder)
    exact = {r[0]: r[1] for r in net.groupBy("region").agg(F.countDistinct("order_id")).collect()}
    found = {r[0]: r[1] for r in reports.approx_orders_per_region(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    month = F.date_format("order_ts", "yyyy-MM")
    exact = {r[0]: r[1] for r in net.groupBy(month).agg(F.countDistinct("customer_id")).collect()}
    found = {r[0]: r[1] for r in reports.approx_monthly_active_customers(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
