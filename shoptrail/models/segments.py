"""User segmentation with k-means on the four behavior counts."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIORS
from shoptrail.operators.joins import join_lookup
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize


def _with_log_features(counts: DataFrame) -> DataFrame:
    """Add a ``features`` vector, log-scaled because the counts span orders of magnitude."""
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, BEHAVIORS)))
    )


def segment_users(
    counts: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``segment`` column to per-user behavior counts.

    Users with identical counts form one weighted point, so training cost does not grow with the number of users.
    K-means can converge to a poor local optimum or leave a cluster empty, so the best of several seeded runs is used.
    """
    counts = materialize(counts)
    points = materialize(
        counts.groupBy(*BEHAVIORS).count().sortWithinPartitions(*BEHAVIORS)
    )
    if points.count() <= num_segments:
        segment_ids = points.select(
            *BEHAVIORS,
            (F.row_number().over(Window.orderBy(*BEHAVIORS)) - 1).alias("segment"),
        )
        return join_lookup(counts, segment_ids, BEHAVIORS)

    def fit_kmeans(seed: int) -> tuple[int, float, int, KMeansModel]:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            initSteps=4,
            maxIter=100,
            tol=0.005,
            solver="row",
        )
        model = kmeans.setPredictionCol("segment").fit(_with_log_features(points))
        return (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
            seed,
            model,
        )

    *_, best = min(
        run_concurrently(
            counts.sparkSession,
            *(partial(fit_kmeans, seed) for seed in range(num_runs)),
        )
    )
    return best.transform(_with_log_features(counts)).drop("features")
