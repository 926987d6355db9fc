"""Cluster commenters by account size using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.picking import latest
from feedmill.sources.scratch import checkpoint_with_metric

COUNT_COLUMNS = ("fans_count", "followers_count", "post_count")

# Convergence threshold for centroid movement, in standard deviations. K-means always converges, so
# this is the only stopping criterion.
TOLERANCE = 2e-3
UNLIMITED = 2**31 - 1
SEED = 1


def segments(comments: DataFrame, num_segments: int) -> DataFrame:
    """Assign each commenter whose latest counts are all known to one of ``num_segments`` segments.

    Counts are transformed to ln(1 + count) and standardised so that no feature dominates.
    """
    order_cols = ("crawled_at", "comment_id")
    valid_profiles = latest(
        comments.select("uid", *order_cols, *COUNT_COLUMNS), ["uid"], order_cols
    ).filter(" AND ".join(f"{name} >= 0" for name in COUNT_COLUMNS))
    log_counts = [F.log1p(name) for name in COUNT_COLUMNS]
    accounts, moments = checkpoint_with_metric(
        valid_profiles.select("uid", *COUNT_COLUMNS),
        F.array(*[F.array(F.avg(col), F.stddev_pop(col)) for col in log_counts]),
    )
    z_scores = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_counts, moments)
        if stddev
    ]
    if not z_scores:
        return accounts.withColumn("segment", F.lit(0))

    features_df = accounts.withColumn("features", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        tol=TOLERANCE,
        maxIter=UNLIMITED,
        seed=SEED,
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
