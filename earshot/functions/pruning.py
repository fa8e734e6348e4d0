"""Upper-bound pruning of a matrix product when only scores above known thresholds are needed.

After rotating onto the principal axes, a dot product is bounded by the dot product of the leading
dimensions plus the product of the residual norms. The bound holds for any axes and any grouping, so
the samples used to choose them affect only the pruning rate. All vectors must have a norm of at most 1.
"""

from collections.abc import Iterator

import numpy as np

from earshot.functions.matrices import normalize_rows

GROUP_SIZE = 64
N_CENTROIDS = 128
SAMPLE_SIZE = 4096
BATCH_SIZE = 512
TRIAL_QUERIES, TRIAL_GROUPS = 24, 64
PREFIX_DIM_FRACTIONS = (0.07, 0.15, 0.23, 0.31, 0.43, 0.55, 0.67)


def iter_candidate_groups(
    queries: np.ndarray, catalog: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (catalog indices, query indices) for each small row group and the queries whose threshold it may meet."""
    rank = catalog.shape[1]
    prefix_dims = sorted({int(fraction * rank) for fraction in PREFIX_DIM_FRACTIONS})
    axes = _compute_principal_axes(queries, catalog)
    catalog_order = _order_by_cluster(catalog)
    rotated = (
        catalog[np.pad(catalog_order, (0, -len(catalog_order) % GROUP_SIZE), "edge")]
        @ axes
    )
    prefixes = {
        dim: _truncate_with_residual_norm(rotated, dim).reshape(-1, GROUP_SIZE, dim + 1)
        for dim in prefix_dims
    }
    # Allow for rounding error in both rotations, the norms and the product.
    tolerance = 4 * (rank + 4) ** 1.5 * np.finfo(np.float32).eps

    def compute_candidate_mask(batch: np.ndarray, groups: np.ndarray) -> np.ndarray:
        query_prefixes = _truncate_with_residual_norm(
            queries[batch] @ axes, groups.shape[2] - 1
        ).T
        step = BATCH_SIZE // GROUP_SIZE
        bounds = (
            groups[start : start + step].reshape(-1, len(query_prefixes))
            @ query_prefixes
            for start in range(0, len(groups), step)
        )
        group_maxima = [
            chunk.reshape(-1, GROUP_SIZE, len(batch)).max(axis=1) for chunk in bounds
        ]
        return np.concatenate(group_maxima) >= thresholds[batch] - tolerance

    def prune_with_best_prefix(batch: np.ndarray) -> np.ndarray:
        trial_masks = (
            compute_candidate_mask(
                _sample_evenly(batch, TRIAL_QUERIES),
                _sample_evenly(prefixes[dim], TRIAL_GROUPS),
            )
            for dim in prefix_dims
        )
        cost, best_dim = min(
            (dim + rank * mask.mean(), dim)
            for dim, mask in zip(prefix_dims, trial_masks)
        )
        return (
            compute_candidate_mask(batch, prefixes[best_dim])
            if cost < rank
            else np.ones((len(prefixes[best_dim]), len(batch)), bool)
        )

    # Batch queries by threshold, since higher thresholds need fewer dimensions to prune.
    query_order = np.argsort(thresholds)
    batches = np.split(query_order, range(BATCH_SIZE, len(query_order), BATCH_SIZE))
    candidate_mask = np.hstack([prune_with_best_prefix(batch) for batch in batches])
    for group in np.flatnonzero(candidate_mask.any(axis=1)):
        yield catalog_order[group * GROUP_SIZE :][:GROUP_SIZE], query_order[
            np.flatnonzero(candidate_mask[group])
        ]


def fit_spherical_kmeans(vectors: np.ndarray, n: int, n_passes: int) -> np.ndarray:
    """Fit spherical k-means and return up to ``n`` unit-norm centroids."""
    normalized = normalize_rows(vectors)
    centroids = _sample_evenly(normalized, n)
    for _ in range(n_passes):
        centroids = normalize_rows(
            (
                (normalized @ centroids.T).argmax(axis=1)
                == np.arange(len(centroids))[:, None]
            )
            @ normalized
        )
    return centroids


def _sample_evenly(rows: np.ndarray, n: int) -> np.ndarray:
    """Return up to ``n`` evenly spaced rows."""
    return rows[:: -(-len(rows) // n)]


def _compute_principal_axes(*matrices: np.ndarray) -> np.ndarray:
    sample = normalize_rows(
        np.concatenate([_sample_evenly(matrix, SAMPLE_SIZE) for matrix in matrices])
    )
    return np.linalg.eigh(-sample.T @ sample).eigenvectors.astype(np.float32)


def _order_by_cluster(vectors: np.ndarray) -> np.ndarray:
    """Return row indices sorted by nearest centroid, so a query's high scores fall into few groups."""
    centroids = fit_spherical_kmeans(
        _sample_evenly(vectors, SAMPLE_SIZE), N_CENTROIDS, n_passes=2
    )
    return np.argsort((vectors @ centroids.T.astype(np.float32)).argmax(axis=1))


def _truncate_with_residual_norm(vectors: np.ndarray, prefix_dim: int) -> np.ndarray:
    """Keep the first ``prefix_dim`` dimensions and append the norm of the remaining ones."""
    residual = vectors[:, prefix_dim:]
    return np.column_stack(
        [vectors[:, :prefix_dim], np.sqrt(np.einsum("ij,ij->i", residual, residual))]
    )
