"""Recency, frequency and monetary (RFM) customer model.

Pipeline: net order lines -> per-customer metrics -> exact global percent
ranks (see :mod:`ledgerlens.operators.ranking`) -> 1-4 scores -> grades and
tiers. Every customer is ranked together; nothing is sampled or capped.

Scale notes: the per-customer aggregation is a two-level distinct count
(partial aggregates per (customer, order) before the shuffle by customer),
so the one customer holding a tenth of all lines costs one row per map
task, not a hot task. Ranks never use an unpartitioned window over
customers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import (
    DEFAULT_THRESHOLDS,
    GRADE_LABELS,
    TIER_LABELS,
    grade_of,
    tier_of,
    tier_order_of,
)
from ledgerlens.functions.numeric import count_ratio, grand_total, round_decimal, round_double, safe_ratio
from ledgerlens.operators.ranking import (
    coarse_step_table,
    level_of,
    rank_hundredths,
    score_from_hundredths,
    step_table,
    value_ranks,
)

# Reference date of recency: the last day of the reported period.
DEFAULT_AS_OF = dt.date(2020, 12, 31)

# Fixed score weights of the weighted score: recency, frequency, monetary.
DEFAULT_WEIGHTS = (Decimal("0.32"), Decimal("0.35"), Decimal("0.33"))

# Cut points of the 1-4 scores on a rank in [0, 1].
DEFAULT_CUTS = (0.25, 0.5, 0.75)

SCORE_COLUMNS = [
    "customer_id", "last_order_ts", "recency", "frequency", "monetary",
    "r_rank", "f_rank", "m_rank", "r_score", "f_score", "m_score",
]


def latest_order_ts(lines: DataFrame) -> DataFrame:
    """One row: the latest ``order_ts`` of ``lines`` (returned orders included)."""
    return lines.agg(F.max("order_ts").alias("latest_order_ts"))


def customer_totals(net: DataFrame) -> DataFrame:
    """Per customer: latest order time, distinct orders, exact sales, lines.

    Columns: customer_id, last_order_ts, frequency, monetary (exact
    decimal(38,4) sum), n_lines.
    """
    return net.groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order_ts"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("sales").cast("decimal(38,4)").alias("monetary"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def rfm_base(net: DataFrame) -> DataFrame:
    """Per customer: last_order_ts, frequency (distinct orders) and monetary
    (sum of sales rounded to 2 places)."""
    return net.groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order_ts"),
        F.count_distinct("order_id").alias("frequency"),
        round_decimal(F.sum("sales"), 2).alias("monetary"),
    )


def _as_date(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def rfm_metrics(net: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """:func:`rfm_base` plus ``recency``: calendar days from the date of the
    last order to ``as_of`` (negative for later orders; time of day ignored)."""
    base = rfm_base(net)
    return base.select(
        "customer_id",
        "last_order_ts",
        F.datediff(_as_date(as_of), F.to_date("last_order_ts")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def _with_rank_levels(metrics: DataFrame, by: str | None = None, as_scores: bool = False) -> DataFrame:
    """Attach the percent ranks in hundredths ``_rh``, ``_fh`` and ``_mh``.

    Worse means larger recency, smaller frequency, smaller monetary. The
    three dimensions are unpivoted into (dim, value) rows and ranked in a
    single pass; customers then look their rank up among the at most 101
    steps of each dimension. With ``by``, customers are ranked among those
    that share its value. ``as_scores`` gives the 1-4 scores of the ranks
    instead, which takes far fewer steps.
    """
    common = "decimal(38,2)"
    dims = {
        "_rh": (-F.col("recency")).cast(common),
        "_fh": F.col("frequency").cast(common),
        "_mh": F.col("monetary").cast(common),
    }
    keys = [by] if by else []
    long = metrics.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("dim"), v.alias("v")) for k, v in dims.items()])
        ).alias("_d"),
    ).select(*keys, "_d.dim", "_d.v")
    if as_scores:
        steps = coarse_step_table(long, "v", lambda below, n: score_from_hundredths(rank_hundredths(below, n)), [*keys, "dim"])
    else:
        ranks = value_ranks(long, "v", keys=[*keys, "dim"])
        steps = step_table(ranks, "v", rank_hundredths(F.col("below"), F.col("n")), [*keys, "dim"])
    steps = steps.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("dim", "steps"))).alias("_steps"))
    if by:
        df = metrics.join(F.broadcast(steps), by)
    else:
        df = metrics.withColumn("_steps", steps.scalar())
    return df.select(
        *metrics.columns, *[level_of(v, F.col("_steps")[k]).alias(k) for k, v in dims.items()])


def rfm_percent_ranks(metrics: DataFrame) -> DataFrame:
    """Per customer: recency, frequency, monetary and their percent ranks,
    oriented so that higher is better, rounded to 2 places; ties share the
    lowest rank; 0 for a single customer."""
    df = _with_rank_levels(metrics)
    return df.select(
        "customer_id", "recency", "frequency", "monetary",
        (F.col("_rh") / 100.0).alias("r_rank"),
        (F.col("_fh") / 100.0).alias("f_rank"),
        (F.col("_mh") / 100.0).alias("m_rank"),
    )


def rfm_scores(metrics: DataFrame, by: str | None = None) -> DataFrame:
    """Per customer: metrics, rounded percent ranks and 1-4 scores.

    Scores come from the rank rounded to hundredths: below 0.25 gives 1,
    0.25 to 0.50 gives 2, above 0.50 up to 0.75 gives 3, otherwise 4, so
    tied customers share a score. With ``by``, a column of ``metrics`` that
    comes first in the result, customers are scored among those that share
    its value.
    """
    df = _with_rank_levels(metrics, by)
    return df.select(
        *([by] if by else []),
        "customer_id", "last_order_ts", "recency", "frequency", "monetary",
        (F.col("_rh") / 100.0).alias("r_rank"),
        (F.col("_fh") / 100.0).alias("f_rank"),
        (F.col("_mh") / 100.0).alias("m_rank"),
        score_from_hundredths(F.col("_rh")).alias("r_score"),
        score_from_hundredths(F.col("_fh")).alias("f_score"),
        score_from_hundredths(F.col("_mh")).alias("m_score"),
    )


def rfm_points(metrics: DataFrame, by: str) -> DataFrame:
    """``by``, customer_id and the three scores of :func:`rfm_scores`, for
    reports that need neither metrics nor ranks."""
    df = _with_rank_levels(metrics, by, as_scores=True)
    scores = {"r_score": "_rh", "f_score": "_fh", "m_score": "_mh"}
    return df.select(by, "customer_id", *[F.coalesce(F.col(c), F.lit(4)).alias(name) for name, c in scores.items()])


def frequency_cume_dist(metrics: DataFrame) -> DataFrame:
    """Per customer: frequency and the fraction of customers with at most that
    frequency, rounded to 2 places."""
    ranks = value_ranks(metrics, "frequency")
    share = count_ratio(F.col("below") + F.col("ties"), F.col("n"), 2)
    steps = step_table(ranks, "frequency", F.round(share * 100))
    return metrics.withColumn("_steps", steps.scalar()).select(
        "customer_id",
        "frequency",
        (level_of(F.col("frequency"), F.col("_steps")) / 100.0).alias("cume"),
    )


def bucket_by_cuts(value: Column, cuts: Sequence[float] = DEFAULT_CUTS, prefix: str = "F") -> Column:
    """Group label from inclusive cut points: below the first cut is group 1,
    up to and including each later cut the next group, above the last the top."""
    first, *rest = cuts
    expr = F.when(value < F.lit(first), F.lit(f"{prefix}1"))
    expr = expr.when(value <= F.lit(first), F.lit(f"{prefix}2"))
    for i, cut in enumerate(rest, start=2):
        expr = expr.when(value <= F.lit(cut), F.lit(f"{prefix}{i}"))
    return expr.otherwise(F.lit(f"{prefix}{len(cuts) + 1}"))


def _group_counts(labelled: DataFrame, label: str, weight: str | None = None) -> DataFrame:
    """Customers per label and their percentage; ``weight`` names a column
    holding how many customers each row stands for (default one)."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = labelled.groupBy(label).agg(n.cast("long").alias("n_customers"))
    total = grand_total(F.col("n_customers"))
    return counts.select(
        label, "n_customers", (F.col("n_customers") * 100.0 / total).alias("pct")
    )


def frequency_value_groups(metrics: DataFrame, cuts: Sequence[float] = DEFAULT_CUTS) -> DataFrame:
    """Bucket customers by their raw order count with ``cuts`` and count each
    bucket (with the default cuts every customer lands in ``F4``)."""
    labelled = metrics.select(bucket_by_cuts(F.col("frequency"), cuts).alias("f_group"))
    return _group_counts(labelled, "f_group")


def frequency_rank_groups(lines: DataFrame, cuts: Sequence[float] = DEFAULT_CUTS) -> DataFrame:
    """Bucket customers into F1..F4 by the rounded percent rank of their order
    count over ``lines`` as given (callers pass all lines, returns included),
    count each bucket; sorted by group.

    The group depends on the frequency value alone, so the counts are read
    off the distinct-value rank table (each value weighted by its tied
    customers) without joining ranks back to every customer.
    """
    freq = lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("frequency"))
    ranks = value_ranks(freq, "frequency")
    h = rank_hundredths(F.col("below"), F.col("n"))
    labelled = ranks.select(bucket_by_cuts(h / 100.0, cuts).alias("f_group"), "ties")
    return _group_counts(labelled, "f_group", weight="ties").orderBy("f_group")


def monetary_quartiles(metrics: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """One row: min, q1, q2, q3, max of monetary.

    Quartile p is the customer value at zero-based index floor(p * (n - 1))
    of the ascending order: the largest value whose unrounded percent rank
    is at most p. Never interpolated. Computed from the distinct-value
    table, so no customer row is sorted globally.
    """
    ranks = value_ranks(metrics.select("monetary"), "monetary")
    cols = [F.min("monetary").alias("min")]
    for i, p in enumerate(probs, start=1):
        index = F.floor(F.lit(Decimal(str(p))) * (F.col("n") - 1))
        cols.append(F.max(F.when(F.col("below") <= index, F.col("monetary"))).alias(f"q{i}"))
    cols.append(F.max("monetary").alias("max"))
    return ranks.agg(*cols)


def _contribution(scores: DataFrame, score: str) -> DataFrame:
    per = scores.groupBy(score).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("monetary").alias("_rev"),
    )
    n_all = grand_total(F.col("n_customers"))
    rev_all = grand_total(F.col("_rev"))
    customer_share = safe_ratio(F.col("n_customers"), n_all)
    revenue_share = safe_ratio(F.col("_rev"), rev_all)
    return per.select(
        F.col(score).cast("int").alias(score),
        "n_customers",
        customer_share.alias("customer_share"),
        round_decimal(F.col("_rev"), 2).alias("revenue"),
        round_double(revenue_share, 2).alias("revenue_share"),
        round_double(F.try_divide(revenue_share, customer_share), 3).alias("effect"),
    )


def recency_contribution(scores: DataFrame) -> DataFrame:
    """Per r_score: customers, their share, revenue, its share and effect
    (revenue share per customer share); sorted by score."""
    return _contribution(scores, "r_score").orderBy("r_score")


def frequency_contribution(scores: DataFrame) -> DataFrame:
    """As :func:`recency_contribution` per f_score."""
    return _contribution(scores, "f_score")


def monetary_contribution(scores: DataFrame) -> DataFrame:
    """As :func:`recency_contribution` per m_score."""
    return _contribution(scores, "m_score")


def rfm_effect_totals(scores: DataFrame) -> DataFrame:
    """One row: r_effect_total, f_effect_total, m_effect_total.

    Each is the sum over the scores present of the per-score effect,
    rounded to 3 places first. One pass over the customers: the three
    score columns are unpivoted and aggregated together (at most 12 rows).
    """
    long = scores.select(
        "monetary",
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("dim"), F.col("r_score").alias("score")),
                F.struct(F.lit("f").alias("dim"), F.col("f_score").alias("score")),
                F.struct(F.lit("m").alias("dim"), F.col("m_score").alias("score")),
            )
        ).alias("_d"),
    ).select("_d.dim", "_d.score", "monetary")
    per = long.groupBy("dim", "score").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_rev")
    )
    by_dim = Window.partitionBy("dim")
    customer_share = safe_ratio(F.col("_n"), F.sum("_n").over(by_dim))
    revenue_share = safe_ratio(F.col("_rev"), F.sum("_rev").over(by_dim))
    effects = per.select(
        "dim", round_double(F.try_divide(revenue_share, customer_share), 3).alias("effect")
    )
    return effects.agg(
        *[
            F.sum(F.when(F.col("dim") == d, F.col("effect"))).alias(f"{d}_effect_total")
            for d in ("r", "f", "m")
        ]
    )


def recency_effect_total(scores: DataFrame) -> DataFrame:
    """One row: sum of the rounded per-r_score effects."""
    return rfm_effect_totals(scores).select("r_effect_total")


def frequency_effect_total(scores: DataFrame) -> DataFrame:
    """One row: sum of the rounded per-f_score effects."""
    return rfm_effect_totals(scores).select("f_effect_total")


def monetary_effect_total(scores: DataFrame) -> DataFrame:
    """One row: sum of the rounded per-m_score effects."""
    return rfm_effect_totals(scores).select("m_effect_total")


def rfm_weights(scores: DataFrame) -> DataFrame:
    """One row: each dimension's effect total over the sum of the three,
    rounded to 2 places; NULL when the sum is 0."""
    totals = rfm_effect_totals(scores)
    s = F.col("r_effect_total") + F.col("f_effect_total") + F.col("m_effect_total")
    return totals.select(
        *[
            round_double(F.try_divide(F.col(f"{d}_effect_total"), s), 2).alias(f"{d}_weight")
            for d in ("r", "f", "m")
        ]
    )


def rfm_cell_distribution(scores: DataFrame) -> DataFrame:
    """Per (r_score, f_score, m_score) present: total_score, customers and
    their fraction of all scored customers."""
    cells = scores.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("n_customers")
    )
    return cells.select(
        "r_score", "f_score", "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("total_score"),
        "n_customers",
        (F.col("n_customers") / grand_total(F.col("n_customers"))).alias("ratio"),
    )


def rfm_weighted_score(scores: DataFrame, weights: Sequence[Decimal | str] = DEFAULT_WEIGHTS) -> DataFrame:
    """All score columns plus ``weighted_score`` = w_r * r + w_f * f + w_m * m,
    computed in decimal and rounded to 2 places."""
    wr, wf, wm = (F.lit(Decimal(str(w))) for w in weights)
    exact = wr * F.col("r_score") + wf * F.col("f_score") + wm * F.col("m_score")
    return scores.select(*SCORE_COLUMNS, F.round(exact, 2).cast("double").alias("weighted_score"))


def total_score(scores: DataFrame) -> Column:
    return (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")


def rfm_grade_profiles(scores: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
                       labels: Sequence[str] = GRADE_LABELS) -> DataFrame:
    """Distinct (recency, frequency, monetary, r_score, f_score, m_score) with
    total score and grade; no customer id."""
    distinct = scores.select(
        "recency", "frequency", "monetary", "r_score", "f_score", "m_score"
    ).distinct()
    total = total_score(distinct)
    return distinct.select(
        "*", total.alias("total_score"), grade_of(total, thresholds, labels).alias("grade")
    )


def customer_tiers(scores: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
                   grade_labels: Sequence[str] = GRADE_LABELS,
                   tier_labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """All score columns plus total_score, grade, tier and tier_order.

    A projection over the score table (no Python): every customer gets
    exactly one tier.
    """
    total = total_score(scores)
    return scores.select(
        *SCORE_COLUMNS,
        total.alias("total_score"),
        grade_of(total, thresholds, grade_labels).alias("grade"),
        tier_of(total, thresholds, tier_labels).alias("tier"),
        tier_order_of(total, thresholds).alias("tier_order"),
    )


def grade_distribution(tiers: DataFrame) -> DataFrame:
    """Per grade: customers and their percentage of all scored customers;
    sorted by grade label."""
    return _group_counts(tiers.select("grade"), "grade").orderBy("grade")


def weighted_grades(scores: DataFrame, weights: Sequence[Decimal | str] = DEFAULT_WEIGHTS,
                    thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per grade: customers graded by the weighted score and by the plain total.

    Weights that add up to 1 make the weighted score a third of a total, so
    the same thresholds apply to three times that score. The lowest grade is
    the lowest possible score alone in both gradings.
    """
    wr, wf, wm = (F.lit(Decimal(str(w))) for w in weights)
    score = wr * F.col("r_score") + wf * F.col("f_score") + wm * F.col("m_score")
    total = total_score(scores)
    lowest, *upper = thresholds
    # Whole totals reach the first threshold as soon as they exceed the one
    # below it; a weighted score can lie between the two.
    weighted = F.when(score * 3 > lowest - 1, F.greatest(score * 3, F.lit(lowest))).otherwise(F.lit(lowest - 1))
    graded = scores.select(F.explode(F.array(
        F.struct(grade_of(weighted, thresholds).alias("grade"), F.lit(1).alias("w"), F.lit(0).alias("u")),
        F.struct(grade_of(total, thresholds).alias("grade"), F.lit(0).alias("w"), F.lit(1).alias("u")),
    )).alias("_g")).select("_g.*")
    return graded.groupBy("grade").agg(F.sum("w").alias("n_weighted"), F.sum("u").alias("n_unweighted"))


def scored_customers(net: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Net lines to the per-customer score table in one call."""
    return rfm_scores(rfm_metrics(net, as_of))


def tiered_customers(net: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Net lines to the per-customer tier table in one call."""
    return customer_tiers(scored_customers(net, as_of))
