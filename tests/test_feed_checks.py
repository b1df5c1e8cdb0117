"""Findings in a delivery, against SQL and on single faults put in by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from ledgerlens.operators import feed_checks
from ledgerlens.plans import jobs, report_sql, reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_match_sql(spark, data_root, tmp_path, folder):
    found = jobs.feed_quality_report(spark, f"{data_root}/{folder}", str(tmp_path))
    names, rows = oracle.duckdb_rows(f"{data_root}/{folder}", report_sql.FEED_QUALITY_REPORT_SQL)
    assert len(rows) == 12
    assert oracle.compare(found.columns, [tuple(r) for r in found.collect()], names, rows) == []
    kept = spark.read.parquet(f"{tmp_path}/order_line_findings").groupBy("check_name").count().collect()
    assert {(r[0], r[1]) for r in kept} == {(r[1], r[2]) for r in rows if r[0] == "order_lines" and r[2]}


def test_contradictions_are_found(spark, small_dir):
    """Four lines of a real sample, changed so that a customer and a product contradict themselves."""
    row = reports.load_lines(spark, small_dir).limit(1)
    changes = [(1, 7, "Consumer", 50, "Lamp", "North"), (2, 7, "Corporate", 51, "Desk", "NORTH "), (3, 7, None, 51, "Desks", "Moon"), (4, 8, "Consumer", 50, "Lamp", None)]
    lines = row.drop("row_id", "customer_id", "segment", "product_id", "product_name", "region").crossJoin(
        spark.createDataFrame(changes, "row_id long, customer_id long, segment string, product_id long, product_name string, region string"))
    lines = lines.withColumns({"discount": F.lit(0).cast("decimal(4,2)"), "profit": F.lit(1).cast("decimal(18,4)"), "delivery_mode": F.lit("Same Day")})
    managers = spark.createDataFrame([("North", "x"), (None, "y")], "area string, branch string")
    found = {(r.check_name, r.row_id) for r in feed_checks.line_findings(lines, managers).collect()}
    assert found == {
        ("unsteady_customer", 1), ("unsteady_customer", 2), ("unsteady_customer", 3), ("unsteady_product", 2), ("unsteady_product", 3),
        ("region_variant", 2), ("unknown_region", 3), ("null_segment", 3), ("null_region", 4),
    }
    none = feed_checks.line_findings(lines.limit(0), managers)
    assert [r.n_rows for r in feed_checks.finding_counts(none, lines.limit(0), "order_lines").collect()] == [0] * 10


def test_lines_stay_where_they_are_when_keys_are_looked_up(spark, small_dir):
    """A region can hold a third of all lines: they must not meet in one task."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = feed_checks.line_findings(reports.load_lines(spark, small_dir), reports.read_managers(spark, small_dir))
        assert found._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") >= 4
    finally:
        spark.conf.set(threshold, before)
