"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import as_double
from commerce_mart.workspace import checkpoint

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
RESTARTS = 3
MAX_ITERATIONS = 20
# K-means has converged once the centroids move by less than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def segment_buyers(rfm_metrics: DataFrame, num_segments: int) -> DataFrame:
    """Cluster buyers with k-means and add a 1-based `segment`; segment 1 spends the most.

    The metrics have long tails and different units, so they are log-transformed and standardised.
    K-means can converge to a poor local optimum, so the best of several restarts is kept.
    """
    buyers = checkpoint(rfm_metrics.withColumn("monetary", as_double("monetary")))
    log_metrics = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    moments = buyers.agg(
        *(F.array(F.avg(metric), F.stddev_pop(metric)) for metric in log_metrics)
    ).first()
    if not any(stddev for _, stddev in moments):
        return buyers.withColumn("segment", F.lit(1))

    z_scores = (
        (metric - mean) / stddev if stddev else F.lit(0.0)
        for metric, (mean, stddev) in zip(log_metrics, moments)
    )
    buyer_features = buyers.withColumn("features", array_to_vector(F.array(*z_scores)))
    models = (
        KMeans(
            k=num_segments, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE, seed=seed
        ).fit(buyer_features)
        for seed in range(RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return best_model.transform(buyer_features).select(
        *buyers.columns, segment.alias("segment")
    )
