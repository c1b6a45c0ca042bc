"""K-means segmentation of users by response behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    lit,
    struct,
)

from latchwork.sources.scratch import materialize

SHARE_COLUMNS = ["click_share", "check_share"]

# k-means can converge to a poor local optimum, so it is restarted until the explained variance reaches this ratio.
TARGET_EXPLAINED_VARIANCE = 0.6
# The best run may miss the target, but must reach this minimum.
MIN_EXPLAINED_VARIANCE = 0.5

Centroids = list[tuple[float, float]]


def compute_response_shares(engagement: DataFrame) -> DataFrame:
    """Compute the shares of campaigns that each user clicked and checked, from the output of `user_engagement`."""
    return engagement.where(col("campaigns_received") > 0).selectExpr(
        "user_id",
        "campaigns_clicked / campaigns_received AS click_share",
        "campaigns_acted_upon / campaigns_received AS check_share",
    )


def assign_segments(shares: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `segment` and coordinates of each row's nearest centroid."""
    candidates = [
        struct(
            (
                (col("click_share") - click) ** 2 + (col("check_share") - check) ** 2
            ).alias("distance"),
            lit(segment).alias("segment"),
            lit(click).alias("centre_click"),
            lit(check).alias("centre_check"),
        )
        for segment, (click, check) in enumerate(centroids)
    ]
    nearest = shares.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(
        *shares.columns,
        "nearest.segment",
        "nearest.centre_click",
        "nearest.centre_check",
    )


def fit_centroids(shares: DataFrame, segments: int = 4, starts: int = 25) -> Centroids:
    """Return centroids of `segments` non-empty clusters by ascending click share, at most one per distinct point.

    Shares are fractions of a few dozen campaigns, so k-means runs on the distinct points, weighted by user count.
    Raises `RuntimeError` if none of the `starts` runs fills all clusters and explains at least half of the variance.
    """
    points = materialize(
        shares.groupBy(*SHARE_COLUMNS)
        .agg(count("*").alias("users"))
        .orderBy(*SHARE_COLUMNS)
    )
    first_points = points.select(*SHARE_COLUMNS).take(segments + 1)
    if len(first_points) <= segments:
        return sorted(map(tuple, first_points)) or [(0.0, 0.0)]

    vectors = points.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    runs = []
    for seed in range(starts):
        model = KMeans(
            k=segments,
            weightCol="users",
            initMode="random",
            seed=seed,
            maxIter=200,
            tol=1e-6,
        ).fit(vectors)
        centroids = sorted(
            (float(click), float(check)) for click, check in model.clusterCenters()
        )
        runs.append((*_evaluate_clustering(points, centroids), centroids))
        non_empty_count, explained_variance, best_centroids = max(runs)
        if (
            non_empty_count == segments
            and explained_variance >= TARGET_EXPLAINED_VARIANCE
        ):
            break
    if non_empty_count < segments or explained_variance < MIN_EXPLAINED_VARIANCE:
        raise RuntimeError(
            f"the best of {starts} starts fills {non_empty_count} segments and explains {explained_variance:.0%} of the variance"
        )
    return best_centroids


def _evaluate_clustering(points: DataFrame, centroids: Centroids) -> tuple[int, float]:
    """Return the number of non-empty clusters and the explained variance ratio."""
    weight = col("users")
    click, check = (col(share) for share in SHARE_COLUMNS)
    within_ss = F.sum(
        weight
        * ((click - col("centre_click")) ** 2 + (check - col("centre_check")) ** 2)
    )
    total_ss = sum(
        F.sum(weight * share**2) - F.sum(weight * share) ** 2 / F.sum(weight)
        for share in (click, check)
    )
    return tuple(
        assign_segments(points, centroids)
        .agg(count_distinct("segment"), 1 - within_ss / total_ss)
        .first()
    )


def compute_segment_sizes(assignments: DataFrame) -> DataFrame:
    """Return each segment's centroid and user count."""
    return assignments.groupBy("segment", "centre_click", "centre_check").agg(
        count("*").alias("users")
    )
