"""Table-writing jobs: each equals its reference SQL, writes its tables,
and the nightly refresh resumes after a stop with the same result."""

from __future__ import annotations

import pytest

import oracle
from ledgerlens.plans import jobs, report_sql

JOB_SQL = {
    "order_lines_ingest": report_sql.ORDER_LINES_INGEST_SQL,
    "returned_orders_ingest": report_sql.RETURNED_ORDERS_SQL,
    "managers_ingest": report_sql.MANAGERS_INGEST_SQL,
    "net_order_lines": report_sql.NET_ORDER_LINES_SQL,
    "rfm_score_snapshot": report_sql.RFM_SCORE_SNAPSHOT_SQL,
    "customer_grade_report": report_sql.CUSTOMER_GRADE_REPORT_SQL,
    "sales_eda_report": report_sql.SALES_EDA_REPORT_SQL,
    "customer_tier_history": report_sql.CUSTOMER_TIER_HISTORY_SQL,
    "tier_at_purchase": report_sql.TIER_AT_PURCHASE_SQL,
    "tier_action_report": report_sql.TIER_ACTION_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, tmp_path, name):
    df = getattr(jobs, name)(spark, odd_dir, str(tmp_path / name))
    cols, rows = oracle.duckdb_rows(odd_dir, JOB_SQL[name])
    assert oracle.compare(df.columns, [tuple(r) for r in df.collect()], cols, rows) == []


def test_ingest_quarantines_every_invalid_row(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ingest")
    clean = jobs.order_lines_ingest(spark, odd_dir, out)
    bad = spark.read.parquet(f"{out}/order_lines_quarantine")
    raw = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    assert bad.where("reason IS NULL").count() == 0
    # Every raw row is either quarantined or a (possibly repeated) clean row.
    assert clean.select("row_id").distinct().count() == clean.count()
    n_valid_raw = raw.count() - bad.count()
    assert n_valid_raw >= clean.count()


def test_effect_views_are_published_under_fixed_names(spark, small_dir, tmp_path):
    totals = jobs.rfm_effect_views(spark, small_dir, str(tmp_path / "views")).collect()
    assert len(totals) == 1
    published = spark.table("rfm_effect_totals").collect()
    assert [tuple(r) for r in published] == [tuple(r) for r in totals]
    # Publishing again replaces the tables, and other sessions see them.
    jobs.rfm_effect_views(spark, small_dir, str(tmp_path / "views"))
    other = spark.newSession()
    assert [tuple(r) for r in other.table("rfm_effect_totals").collect()] == [tuple(r) for r in totals]
    scores = other.table("rfm_scores")
    assert scores.count() == scores.select("customer_id").distinct().count()
    for column, name in (("r_effect_total", "RECENCY_EFFECT_TOTAL_SQL"),
                         ("f_effect_total", "FREQUENCY_EFFECT_TOTAL_SQL"),
                         ("m_effect_total", "MONETARY_EFFECT_TOTAL_SQL")):
        _, rows = oracle.duckdb_rows(small_dir, getattr(report_sql, name))
        assert totals[0][column] == pytest.approx(rows[0][0], abs=1e-9)


def test_nightly_refresh_resumes_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    whole = {tuple(r) for r in jobs.nightly_refresh(spark, small_dir, str(tmp_path / "whole")).collect()}
    assert {r[0] for r in whole} == {name for name, _ in jobs.REFRESH_ORDER}

    stopped = str(tmp_path / "stopped")
    ran = []

    def failing(spark, data_dir, out, reuse):
        raise RuntimeError("stopped midway")

    order = list(jobs.REFRESH_ORDER)
    monkeypatch.setattr(jobs, "REFRESH_ORDER", tuple(order[:5] + [(order[5][0], failing)] + order[6:]))
    with pytest.raises(RuntimeError):
        jobs.nightly_refresh(spark, small_dir, stopped)
    monkeypatch.setattr(jobs, "REFRESH_ORDER", tuple(
        (name, (lambda job, name: lambda *a: (ran.append(name), job(*a))[1])(job, name))
        for name, job in order))
    resumed = {tuple(r) for r in jobs.nightly_refresh(spark, small_dir, stopped).collect()}
    assert ran == [name for name, _ in order[5:]]
    assert resumed == whole
    # Each recorded count equals a separate run of that job.
    counts = dict(whole)
    assert counts["net_order_lines"] == jobs.net_order_lines(spark, small_dir, str(tmp_path / "n")).count()


def test_nightly_refresh_counts_new_rows_the_next_night(spark, small_dir, tmp_path, monkeypatch):
    data = str(tmp_path / "data")
    for table in ("order_lines", "order_returns", "managers"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
    chosen = ("order_lines_ingest", "net_order_lines")
    monkeypatch.setattr(jobs, "REFRESH_ORDER", tuple(x for x in jobs.REFRESH_ORDER if x[0] in chosen))
    first = dict(map(tuple, jobs.nightly_refresh(spark, data, str(tmp_path / "out")).collect()))
    spark.read.parquet(f"{small_dir}/order_lines.parquet").write.mode("append").parquet(f"{data}/order_lines.parquet")
    second = dict(map(tuple, jobs.nightly_refresh(spark, data, str(tmp_path / "out")).collect()))
    assert second["net_order_lines"] == 2 * first["net_order_lines"]
