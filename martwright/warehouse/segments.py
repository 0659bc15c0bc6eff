"""User segmentation based on each user's distribution of event categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, isnotnull, lit, var_pop

from martwright.operators.joins import LargeJoinSide
from martwright.session import checkpoint_with_metrics

_MAX_INITIALIZATIONS = 6

# Stop trying seeds once no cluster is empty and at most this share of the variance is unexplained.
_EARLY_STOP_THRESHOLD = 0.25


def segment_users(
    events: DataFrame, tracking_plan: DataFrame, segments: int = 4
) -> DataFrame:
    """Cluster users with k-means on their share of events in each tracking plan category."""
    # Safe to collect: categories are the feature dimensions and do not grow with event volume.
    categories = sorted(
        row[0] for row in tracking_plan.select("category").distinct().collect()
    )
    shares = [count_if(col("category") == name) / count("*") for name in categories]
    profiles = (
        LargeJoinSide(events.filter(isnotnull("user_id")), ["event_type"])
        .join(tracking_plan.select("event_type", "category"))
        .groupBy("user_id")
        .agg(count("*").alias("events"), array(*shares).alias("shares"))
    )
    variances = [var_pop(col("shares")[i]) for i in range(len(categories))]
    profiles, metrics = checkpoint_with_metrics(
        profiles, scatter=sum(variances, lit(0.0)) * count("*")
    )
    if not metrics["scatter"]:
        return profiles.select("user_id", "events", lit(0).alias("segment"))

    profiles = profiles.withColumn("features", array_to_vector("shares"))
    model = _fit_best_kmeans(profiles, segments, metrics["scatter"])
    return model.transform(profiles).select("user_id", "events", "segment")


def _fit_best_kmeans(
    profiles: DataFrame, segments: int, total_sum_of_squares: float
) -> KMeansModel:
    """Return the lowest-cost model across seeds, as one run can end in a poor local optimum."""
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        kmeans = KMeans(k=segments, seed=seed, maxIter=100, predictionCol="segment")
        models.append(kmeans.fit(profiles))
        summary = models[-1].summary
        if (
            summary.trainingCost <= _EARLY_STOP_THRESHOLD * total_sum_of_squares
            and all(summary.clusterSizes)
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)
