"""Taste segmentation using k-means clustering of L2-normalized vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.vectors import apply_matrix_udf
from earshot.session import materialize, compute_task_count

MIN_POINTS_PER_TASK = 2_500
MAX_POINTS_PER_TASK = 200_000


def cluster_taste_segments(
    points: DataFrame,
    key: str,
    n_segments: int = 16,
    max_iter: int = 20,
    seed: int = 66,
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``(key, features)`` points after normalizing them to unit length.

    Returns the members ``(key, segment, distance)``, with the distance to their segment's centroid,
    and the segments ``(segment, n_members, mean)``.
    """
    # k-means initialization depends on row position, so fix the partitioning and order for reproducibility.
    n_tasks = compute_task_count(
        points.sparkSession, points.count(), MIN_POINTS_PER_TASK, MAX_POINTS_PER_TASK
    )
    ordered = points.repartition(n_tasks, F.xxhash64(key)).sortWithinPartitions(key)
    raw_vectors = ordered.select(key, array_to_vector("features").alias("raw"))
    normalized = materialize(
        Normalizer(inputCol="raw", outputCol="features")
        .transform(raw_vectors)
        .drop("raw")
    )
    # MLlib fails unless there are at least two distinct points.
    if normalized.agg(
        F.min(F.xxhash64("features")) < F.max(F.xxhash64("features"))
    ).first()[0]:
        estimator = KMeans(
            k=n_segments, maxIter=max_iter, seed=seed, predictionCol="segment"
        )
        assigned = estimator.fit(normalized).transform(normalized)
    else:
        assigned = normalized.withColumn("segment", F.lit(0))

    mean = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    segments = materialize(
        assigned.groupBy("segment").agg(F.count("*").alias("n_members"), mean)
    )
    distance = apply_matrix_udf(
        lambda vectors, centroids: np.linalg.norm(vectors - centroids, axis=1),
        "double",
        vector_to_array("features"),
        "mean",
    )
    members = assigned.join(F.broadcast(segments), "segment")
    return members.select(key, "segment", distance.alias("distance")), segments
