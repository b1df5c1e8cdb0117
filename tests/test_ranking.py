"""Distributed exact ranks against brute force on small hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.operators import ranking


def _brute_below(values):
    present = [v for v in values if v is not None]
    return {v: (sum(1 for w in present if w < v), sum(1 for w in present if w == v), len(present))
            for v in set(present)}


def test_value_ranks_match_brute_force_with_ties_nulls_and_signs(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, 0.0, -3.5, 1e-9, 2.0, 2.0, 10.0, 1e6, -1e6, 17.25])
              for _ in range(300)] + [float(x) for x in range(-50, 50)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r["v"]: (r["below"], r["ties"], r["n"]) for r in ranking.value_ranks(df, "v").collect()}
    assert got == _brute_below(values)


def test_value_ranks_per_key_are_independent(spark):
    rows = [("a", 1), ("a", 1), ("a", 5), ("b", 5), ("b", 7), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {(r["k"], r["v"]): (r["below"], r["ties"], r["n"]) for r in ranking.value_ranks(df, "v", ["k"]).collect()}
    assert got == {("a", 1): (0, 2, 3), ("a", 5): (2, 1, 3), ("b", 5): (0, 1, 2), ("b", 7): (1, 1, 2)}


def test_every_row_finds_its_level_among_the_steps(spark):
    rows = [(1, 3), (2, 3), (3, None), (4, 1), (5, 9)]
    df = spark.createDataFrame(rows, "id long, v long")
    steps = ranking.step_table(ranking.value_ranks(df, "v"), "v", F.col("below")).scalar()
    found = df.withColumn("steps", steps).select("id", ranking.level_of(F.col("v"), F.col("steps")).alias("level"))
    got = {r["id"]: r["level"] for r in found.collect()}
    assert got == {1: 1, 2: 1, 3: None, 4: 0, 5: 3}


def test_rank_hundredths_rounds_half_away_from_zero(spark):
    cases = [(0, 1), (1, 3), (1, 9), (1, 201), (3, 401), (399, 400), (5, 6)]
    df = spark.createDataFrame(cases, "below long, n long")
    got = [r[0] for r in df.select(ranking.rank_hundredths(F.col("below"), F.col("n"))).collect()]
    from decimal import ROUND_HALF_UP, Decimal
    want = [0 if n <= 1 else int((Decimal(100 * b) / Decimal(n - 1)).quantize(Decimal(1), ROUND_HALF_UP))
            for b, n in cases]
    assert got == want


def test_scores_follow_the_quarter_boundaries(spark):
    df = spark.createDataFrame([(h,) for h in (0, 24, 25, 50, 51, 75, 76, 100)], "h long")
    got = [r[0] for r in df.select(ranking.score_from_hundredths(F.col("h"))).collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 4]


def test_value_ranks_exact_for_dense_values_across_bucket_edges(spark):
    """Many close money amounts spanning several magnitudes: neighbours that
    fall in different buckets must still rank in value order."""
    from decimal import Decimal
    rnd = random.Random(11)
    values = [Decimal(rnd.randint(0, 5_000_000)) / Decimal(10_000) for _ in range(2000)]
    values += [Decimal("0.0001") * k for k in range(1, 200)] + [Decimal("-0.0001"), Decimal("0")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v decimal(18,4)")
    got = {r["v"]: (r["below"], r["ties"], r["n"]) for r in ranking.value_ranks(df, "v").collect()}
    assert got == _brute_below(values)


def test_scores_of_few_levels_equal_those_of_single_ranks(spark):
    rows = [(k, round((i * 37 % 101) ** 2 / (k + 1), 2)) for k in range(3) for i in range(40 ** k + 1)] + [(3, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    score = lambda below, n: ranking.score_from_hundredths(ranking.rank_hundredths(below, n))
    one_by_one = ranking.step_table(ranking.value_ranks(df, "v", ["k"]), "v", score(F.col("below"), F.col("n")), ["k"])
    found = {r.k: r.steps for r in ranking.coarse_step_table(df, "v", score, ["k"]).collect()}
    assert found == {r.k: r.steps for r in one_by_one.collect()} and len(found[2]) == 4
