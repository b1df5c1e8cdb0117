"""Significance tests and regression over customers and lines.

Everything that grows with the data is a Spark aggregation: group sizes,
means and population variances per group (one pass with map-side
combine). Only the per-pair or per-test rows, bounded by the number of
groups (five tiers or grades), reach Python, inside ``mapInPandas``, to
evaluate distribution functions that Spark lacks.
"""

from __future__ import annotations

from functools import cache, partial

import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import distributions
from ledgerlens.functions.distributions import f_sf, studentized_range_ppf, studentized_range_sf
from ledgerlens.session import ship_by_value

# The task-side code below travels with the job, so executors need not
# have this package installed.
ship_by_value(distributions, sys.modules[__name__])

PAIR_STATS_SCHEMA = (
    "group1 string, group2 string, n1 bigint, n2 bigint, mean_diff double, "
    "std_err double, q_stat double, n_groups int, dof bigint"
)
HSD_SCHEMA = (
    "group1 string, group2 string, mean_diff double, p_adj double, "
    "lower double, upper double, reject boolean"
)
ANOVA_SCHEMA = (
    "n_groups int, n bigint, ss_between double, ss_within double, dof_between bigint, "
    "dof_within bigint, f_stat double, p_value double"
)


def _group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    return df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(
        F.col(group).cast("string").alias("g")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.var_pop(F.col(value).cast("double")).alias("var"),
    )


def tukey_pair_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Tukey-Kramer pair statistics of ``value`` between the ``group`` values.

    One row per pair with group1 < group2 (as strings): sizes n1, n2,
    mean_diff = mean2 - mean1, std_err = sqrt(MSE / 2 * (1/n1 + 1/n2)),
    q_stat = |mean_diff| / std_err, n_groups = k and dof = N - k, with
    MSE = sum(n * population variance) / (N - k). std_err and q_stat are
    NULL when dof or MSE is 0.

    The group table (at most a few rows) is folded into one array and the
    pairs are built with higher-order functions, without a join.
    """
    moments = _group_moments(df, value, group)
    folded = moments.agg(
        F.sort_array(F.collect_list(F.struct("g", "n", "mean", "var"))).alias("gs"),
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.col("var")).alias("ssw"),
    )
    pairs = folded.select(
        "k", "N", "ssw",
        F.explode(
            F.flatten(
                F.transform(
                    "gs",
                    lambda a: F.transform(
                        F.filter("gs", lambda b: b["g"] > a["g"]),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    dof = (F.col("N") - F.col("k")).cast("long")
    mse = F.when(dof > 0, F.col("ssw") / dof)
    valid = (dof > 0) & (mse > 0)
    se = F.when(valid, F.sqrt(mse / 2.0 * (1.0 / F.col("p.a.n") + 1.0 / F.col("p.b.n"))))
    diff = F.col("p.b.mean") - F.col("p.a.mean")
    return pairs.select(
        F.col("p.a.g").alias("group1"),
        F.col("p.b.g").alias("group2"),
        F.col("p.a.n").cast("long").alias("n1"),
        F.col("p.b.n").cast("long").alias("n2"),
        diff.alias("mean_diff"),
        se.alias("std_err"),
        (F.abs(diff) / se).alias("q_stat"),
        F.col("k").alias("n_groups"),
        dof.alias("dof"),
    )


def _hsd_rows(alpha: float):
    def run(batches):
        # All pairs share the number of groups and the degrees of freedom.
        critical = cache(partial(studentized_range_ppf, 1.0 - alpha))
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                se, q, k, dof = row.std_err, row.q_stat, int(row.n_groups), float(row.dof)
                if se is None or pd.isna(se) or pd.isna(q):
                    out.append((row.group1, row.group2, row.mean_diff, None, None, None, None))
                    continue
                q_crit = critical(k, dof)
                p_adj = studentized_range_sf(float(q), k, dof)
                out.append((
                    row.group1, row.group2, float(row.mean_diff), p_adj,
                    float(row.mean_diff) - q_crit * float(se),
                    float(row.mean_diff) + q_crit * float(se),
                    bool(q > q_crit),
                ))
            yield pd.DataFrame(out, columns=["group1", "group2", "mean_diff", "p_adj", "lower", "upper", "reject"])
    return run


def tukey_hsd(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer honestly-significant-difference table at familywise
    error ``alpha``: group1, group2, mean_diff, p_adj, lower, upper, reject.

    Note that testing a total score across groups defined by that score
    is significant by construction; the operator accepts any value column.
    """
    pairs = tukey_pair_stats(df, value, group).coalesce(1)
    return pairs.mapInPandas(_hsd_rows(alpha), HSD_SCHEMA)


def _anova_rows(batches):
    for pdf in batches:
        p = []
        for row in pdf.itertuples(index=False):
            f = row.f_stat
            if f is None or pd.isna(f):
                p.append(None)
            else:
                p.append(f_sf(float(f), float(row.dof_between), float(row.dof_within)))
        pdf = pdf.copy()
        pdf["p_value"] = pd.Series(p, dtype="float64")
        yield pdf


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way analysis of variance of ``value`` across ``group`` values.

    One row: n_groups, n, ss_between, ss_within, dof_between, dof_within,
    f_stat (NULL on a zero divisor) and p_value, the F upper tail.
    """
    moments = _group_moments(df, value, group)
    overall = moments.agg(
        F.count(F.lit(1)).cast("int").alias("n_groups"),
        F.sum("n").cast("long").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_grand"),
        F.sum(F.col("n") * F.col("var")).alias("ss_within"),
        F.collect_list(F.struct("n", "mean")).alias("_gs"),
    )
    ssb = F.aggregate(
        "_gs", F.lit(0.0),
        lambda acc, g: acc + g["n"] * (g["mean"] - F.col("_grand")) * (g["mean"] - F.col("_grand")),
    )
    table = overall.select(
        "n_groups", "n", ssb.alias("ss_between"), "ss_within",
        (F.col("n_groups") - 1).cast("long").alias("dof_between"),
        (F.col("n") - F.col("n_groups")).cast("long").alias("dof_within"),
    ).withColumn(
        "f_stat",
        F.try_divide(
            F.try_divide(F.col("ss_between"), F.col("dof_between").cast("double")),
            F.try_divide(F.col("ss_within"), F.col("dof_within").cast("double")),
        ),
    ).withColumn(
        "f_stat", F.when(F.col("dof_between") > 0, F.col("f_stat"))
    ).where(F.col("n").isNotNull())
    return table.coalesce(1).mapInPandas(_anova_rows, ANOVA_SCHEMA)


def profit_discount_regression(net: DataFrame) -> DataFrame:
    """Least-squares line of per-line profit margin (profit / sales) on the
    discount rate, over lines with sales > 0 and known profit and discount.

    One row: n, intercept, slope, r_squared; NULL fit for fewer than 2 lines
    or a constant discount. Uses Spark's mergeable moment aggregates
    (covariance, variance, correlation), one pass, numerically stable.
    """
    lines = net.where(
        (F.col("sales") > 0) & F.col("profit").isNotNull() & F.col("discount").isNotNull()
    ).select(
        F.col("discount").cast("double").alias("x"),
        (F.col("profit").cast("double") / F.col("sales").cast("double")).alias("y"),
    )
    m = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    r2 = F.when(ok & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        r2.alias("r_squared"),
    )
