"""Distribution functions used by the significance tests, against
published table values."""

from __future__ import annotations

import pytest

from ledgerlens.functions import distributions as d


@pytest.mark.parametrize("k,dof,q05", [(3, 10, 3.877), (4, 20, 3.958), (5, 60, 3.977), (2, 1000, 2.774)])
def test_studentized_range_critical_values(k, dof, q05):
    # Upper 5% points of the studentized range from standard tables.
    assert d.studentized_range_ppf(0.95, k, dof) == pytest.approx(q05, abs=2e-3)
    assert d.studentized_range_sf(q05, k, dof) == pytest.approx(0.05, abs=1e-3)


@pytest.mark.parametrize("f,d1,d2,p", [(3.0, 2, 10, 0.0955), (4.0, 3, 30, 0.0166), (1.0, 5, 5, 0.5)])
def test_f_upper_tail(f, d1, d2, p):
    assert d.f_sf(f, d1, d2) == pytest.approx(p, abs=5e-4)


def test_regularized_beta_edges():
    assert d.betainc_regularized(2.0, 3.0, 0.0) == 0.0
    assert d.betainc_regularized(2.0, 3.0, 1.0) == 1.0
    # I_x(1, 1) is the uniform CDF.
    assert d.betainc_regularized(1.0, 1.0, 0.3) == pytest.approx(0.3)
