"""Statistics on small groups made up for the tests, with values from published tables."""

from __future__ import annotations

import pytest

from ledgerlens.operators import approx, net, stats


def _groups(spark, **groups):
    return spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")


def test_tukey_table_of_three_groups(spark):
    """Mean square error 1 with 6 degrees of freedom: the 5% critical value is 4.339."""
    found = {(r.group1, r.group2): r for r in stats.tukey_hsd(_groups(spark, a=[1, 2, 3], b=[4, 5, 6], c=[2, 3, 4]), "v", "g").collect()}
    half = 4.339 * 3**-0.5
    for pair, difference, reject in ((("a", "b"), 3, True), (("a", "c"), 1, False), (("b", "c"), -2, False)):
        r = found[pair]
        assert r.mean_diff == pytest.approx(difference) and r.reject is reject and (r.p_adj < 0.05) is reject
        assert (r.lower, r.upper) == pytest.approx((difference - half, difference + half), abs=2e-3)


def test_two_groups_give_the_t_test(spark):
    """With two groups both tests equal the t-test, whose p-value has a closed form for 4 degrees of freedom."""
    table = _groups(spark, a=[1, 2, 3], b=[2, 3, 4])
    square = 1.5  # of t
    share = square / (1 + square / 4)
    p = 1 - 0.75 * share**0.5 * (1 - share / 12)
    assert stats.tukey_hsd(table, "v", "g").first().p_adj == pytest.approx(p, abs=1e-6)
    anova = stats.one_way_anova(table, "v", "g").first()
    assert anova.f_stat == pytest.approx(square) and anova.p_value == pytest.approx(p, abs=1e-9)
    assert (anova.ss_between, anova.ss_within, anova.dof_between, anova.dof_within) == pytest.approx((1.5, 4, 1, 4))


def test_approximate_quartiles_keep_their_rank(spark):
    values = spark.range(1, 1002).selectExpr("cast(id as decimal(38,2)) as monetary").repartition(7)
    r = approx.approx_monetary_quartiles(values).first()
    assert (r.min, r.max) == (1, 1001) and all(abs(q - want) <= 1 for q, want in ((r.q1, 251), (r.q2, 501), (r.q3, 751)))


@pytest.mark.parametrize("returned", [[], [1], [1, 1, None]])
def test_null_aware_exclusion_is_not_in(spark, returned):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "order_id long, x string")
    returns = spark.createDataFrame([(i,) for i in returned], "order_id long")
    lines.createOrReplaceTempView("exclusion_lines")
    returns.createOrReplaceTempView("exclusion_returns")
    expected = spark.sql("SELECT * FROM exclusion_lines WHERE order_id NOT IN (SELECT order_id FROM exclusion_returns)")
    found = net.exclude_returns(lines, returns, null_aware=True)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
