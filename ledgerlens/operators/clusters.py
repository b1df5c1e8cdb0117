"""Customer groups found from the data, to set against the hand-made tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANKS = ["r_rank", "f_rank", "m_rank"]


def rfm_clusters(ranks: DataFrame, k: int = 5, starts: int = 6) -> DataFrame:
    """Group customers into ``k`` clusters by their three percent ranks.

    Ranks have two places, so customers fall on at most 101^3 distinct
    points. K-means runs on these points, each weighted by its customers;
    of ``starts`` runs from different first centres the tightest is kept.
    Fewer than ``k`` distinct points are a cluster each.

    Columns: customer_id, the three ranks, cluster (from 1).
    """
    points = ranks.groupBy(*_RANKS).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    as_vector = VectorAssembler(inputCols=_RANKS, outputCol="point")
    points = as_vector.transform(points).select("point", "weight").persist()
    found = ranks.select("customer_id", *_RANKS)
    try:
        if points.isEmpty():
            return found.withColumn("cluster", F.lit(None).cast("int"))
        models = [
            KMeans(k=k, featuresCol="point", weightCol="weight", predictionCol="_cluster",
                   seed=seed, initSteps=4, maxIter=300, tol=5e-4).fit(points)
            for seed in range(starts)
        ]
        best = min(models, key=lambda model: model.summary.trainingCost)
    finally:
        points.unpersist()
    return best.transform(as_vector.transform(found)).select(
        "customer_id", *_RANKS, (F.col("_cluster") + 1).cast("int").alias("cluster"))
