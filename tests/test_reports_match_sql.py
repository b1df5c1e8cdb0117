"""Every report equals its reference SQL run on DuckDB over the raw tables,
on the small sample and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

import oracle

REPORTS = sorted(n for n in oracle.ORACLES if hasattr(oracle.reports, n))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample(spark, small_dir, name):
    assert oracle.check(spark, small_dir, name) == []


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert oracle.check(spark, odd_dir, name) == []
