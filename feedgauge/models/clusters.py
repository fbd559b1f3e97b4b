"""User segmentation by k-means on views, likes, messages and active days."""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import like_and_view_counts
from feedgauge.functions.arithmetic import totals
from feedgauge.operators.action_log import is_from_feed
from feedgauge.parallel import run_concurrently
from feedgauge.sources.scratch import materialize

USAGE_COLUMNS = ("views", "likes", "messages", "active_days")


def compute_user_usage(actions: DataFrame) -> DataFrame:
    """Aggregate ``USAGE_COLUMNS`` per user. Only message log rows count as messages here."""
    return (
        actions.groupBy("user_id", "event_date")
        .agg(*like_and_view_counts(), F.count_if(~is_from_feed()).alias("messages"))
        .groupBy("user_id")
        .agg(
            *totals("views", "likes", "messages"),
            F.count("*").cast("int").alias("active_days"),
        )
    )


def cluster_users(
    usage: DataFrame,
    num_clusters: int = 4,
    num_runs: int = 3,
    seed: int = 0,
    max_iter: int = 50,
) -> DataFrame:
    """Add a ``cluster_id`` using k-means on the log-transformed, standardized ``USAGE_COLUMNS``.

    Users with identical counts are fitted as one weighted point. The lowest-cost model out of
    ``num_runs`` initializations is kept, with a warning if it reached ``max_iter``. Clusters are
    numbered in ascending order of usage.
    """
    usage = materialize(usage)
    log_cols = [F.log1p(name) for name in USAGE_COLUMNS]
    stats = usage.agg(
        *(
            F.struct(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return usage.withColumn("cluster_id", F.lit(0))

    features = array_to_vector(F.array(*scaled_cols))
    points = materialize(usage.groupBy(*USAGE_COLUMNS).count()).withColumn(
        "features", features
    )

    def fit_kmeans(run: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, weightCol="count", seed=seed + run, tol=0.01)
        return kmeans.setMaxIter(max_iter).fit(points)

    models = run_concurrently(
        usage.sparkSession, *(partial(fit_kmeans, run) for run in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iter:
        warnings.warn(f"k-means has not converged in {max_iter} steps", stacklevel=2)
    centroids = best_model.clusterCenters()
    ids_by_usage = sorted(range(len(centroids)), key=lambda i: centroids[i].sum())
    cluster_id = (F.array_position(F.lit(ids_by_usage), F.col("prediction")) - 1).cast(
        "int"
    )
    predictions = best_model.transform(usage.withColumn("features", features))
    return predictions.select(*usage.columns, cluster_id.alias("cluster_id"))
