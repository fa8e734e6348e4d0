"""Column expressions for vectors stored as numeric arrays."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.lists import array_sum
from earshot.functions.matrices import from_matrix, row_dots, to_matrix


def is_valid_vector(vector: Column | str, rank: int) -> Column:
    """Check that a vector has exactly ``rank`` elements, all finite."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce((F.size(vector) == rank) & all_finite, F.lit(False))


def is_zero_vector(vector: Column | str) -> Column:
    """Check that all elements of a valid vector are zero."""
    return F.forall(vector, lambda value: value == 0)


def is_valid_nonzero_vector(vector: Column | str, rank: int) -> Column:
    """Check that a vector is valid and nonzero, so that cosine distance is defined."""
    return is_valid_vector(vector, rank) & ~is_zero_vector(vector)


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm in double precision."""
    return F.sqrt(
        array_sum(F.transform(vector, lambda value: value.cast("double") * value))
    )


def random_vector(seed: int, key: Column | str, dim: int) -> Column:
    """Generate ``dim`` uniform values in [-0.5, 0.5), deterministic for a given seed and key."""
    indices = F.sequence(F.lit(1), F.lit(dim))
    return F.transform(indices, lambda i: F.xxhash64(F.lit(seed), key, i) / 2.0**64)


def apply_matrix_udf(
    function: Callable[..., np.ndarray], return_type: str, *vectors: Column | str
) -> Column:
    """Apply a NumPy function to Arrow batches of valid vectors, passing each column as a matrix.

    The function must return one scalar or one vector per row.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        result = function(*(to_matrix(column) for column in columns))
        return from_matrix(result) if result.ndim == 2 else pa.array(result)

    return F.arrow_udf(apply, return_type)(*vectors)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two valid vectors in double precision."""
    return apply_matrix_udf(row_dots, "double", left, right)
