"""Sums and Gram matrices over DataFrames of vectors."""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.lists import collect_sorted_list
from earshot.functions.matrices import to_matrix

MAX_PARTIAL_SUMS = 256


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Return the element-wise sum of each key's vectors as ``(key, features)``."""
    elements = df.select(key, F.posexplode("features"))
    sums = elements.groupBy(key, "pos").agg(F.sum("col").alias("total"))
    return sums.groupBy(key).agg(collect_sorted_list("total", "pos").alias("features"))


def gram_matrix(
    vectors: DataFrame,
    dim: int,
    preprocess: Callable[[np.ndarray], np.ndarray] | None = None,
    n_tasks: int | None = None,
) -> np.ndarray:
    """Compute ``X.T @ X``, where the rows of ``X`` are the ``features`` after ``preprocess``.

    Each task sums its own rows, and a bounded number of partial sums is collected to the driver.
    If ``n_tasks`` is given and at most ``MAX_PARTIAL_SUMS``, no second aggregation stage is needed.
    """

    def serialize(matrix: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"gram": [matrix.tobytes()]})

    def sum_serialized(buffers) -> np.ndarray:
        matrices = (np.frombuffer(buffer).reshape(dim, dim) for buffer in buffers)
        return sum(matrices, np.zeros((dim, dim)))

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in filter(len, batches):
            matrix = to_matrix(batch["features"])
            matrix = preprocess(matrix) if preprocess else matrix
            total += matrix.T @ matrix
        yield serialize(total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialize(
            sum_serialized(
                value.as_py() for batch in batches for value in batch["gram"]
            )
        )

    features = vectors.select("features")
    if n_tasks and n_tasks <= MAX_PARTIAL_SUMS:
        partial_sums = features.coalesce(n_tasks).mapInArrow(
            compute_partial_sum, "gram binary"
        )
    else:
        n_reducers = min(
            MAX_PARTIAL_SUMS,
            isqrt(vectors.sparkSession.sparkContext.defaultParallelism),
        )
        partial_sums = features.mapInArrow(
            compute_partial_sum, "gram binary"
        ).repartition(n_reducers)
        partial_sums = partial_sums.mapInArrow(merge_partial_sums, "gram binary")
    return sum_serialized(row.gram for row in partial_sums.collect())


def normalize_signs(directions: np.ndarray) -> np.ndarray:
    """Flip column signs so that each column's largest-magnitude element is positive."""
    largest_elements = directions[
        np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])
    ]
    return directions * np.where(largest_elements < 0, -1.0, 1.0)
