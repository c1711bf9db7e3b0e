"""User segmentation based on app usage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.counts import ACTIONS, action_counts
from inktrail.operators.filters import filter_events
from inktrail.session import cached, run_concurrently
from inktrail.sources.scratch import materialize


def segment_users(events: DataFrame, segments: int = 5, attempts: int = 3) -> DataFrame:
    """Cluster users with k-means on log-transformed login, edit, comment and share counts.

    Users with identical counts are fitted as one weighted point. K-means can converge to a poor
    local optimum, so several seeds are tried and the model with the lowest training cost is used.
    """
    users = materialize(
        filter_events(events, not_null=["user_id"])
        .groupBy("user_id")
        .agg(*action_counts())
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, ACTIONS))).alias("features")
    # The block solver fails when there are fewer distinct points than segments.
    options = dict(
        k=segments, maxIter=60, solver="row", weightCol="count", predictionCol="segment"
    )
    with cached(users.groupBy(*ACTIONS).count().select(features, "count")) as points:
        fit_tasks = [
            partial(KMeans(seed=seed, **options).fit, points)
            for seed in range(attempts)
        ]
        models = run_concurrently(events.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.select("*", features)).drop("features")
