"""Candidate filtering for top-k search, using a fast single-precision matrix product."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earshot.functions.matrices import row_dots, normalize_rows
from earshot.functions.pruning import GROUP_SIZE, iter_candidate_groups

SCORES_PER_BATCH = 24_000_000
MAX_QUERIES_PER_BATCH = 256
MAX_GROUP_SIZE = 16
# Below these sizes, the overhead of grouping a block outweighs the savings from pruning.
FEWEST_QUERIES_TO_PRUNE = 1000
FEWEST_GROUPS_PER_MATCH = 8


def get_query_batch_size(catalog_size: int) -> int:
    """Return the number of queries to score per batch against a catalog block."""
    return int(np.clip(SCORES_PER_BATCH // catalog_size, 1, MAX_QUERIES_PER_BATCH))


class CandidateFilter:
    """Select top-k candidates from a catalog block using bounds on the dot products with each query.

    For each query, ``everywhere`` and ``within`` yield the sorted indices of the catalog rows whose
    upper bound is at least the ``k``-th largest lower bound, which is a superset of the top ``k``.
    Rows that cannot meet the query's value in ``thresholds`` are also dropped.
    """

    def __init__(
        self,
        queries: np.ndarray,
        catalog: np.ndarray,
        k: int,
        thresholds: np.ndarray | float = -np.inf,
    ):
        float_info = np.finfo(np.float32)
        norms = np.sqrt(row_dots(catalog, catalog))
        scale = norms.max() or 1.0
        self.k = k
        self.errors = (catalog.shape[1] + 4) * (
            float_info.eps * norms / scale + float_info.tiny
        )
        self.greatest_slack = 2 * float(self.errors.max())
        # An extra column adds each row's maximum rounding error, so the products are upper bounds.
        self.catalog = np.empty((len(catalog), catalog.shape[1] + 1), np.float32)
        np.divide(catalog, scale, out=self.catalog[:, :-1])
        self.catalog[:, -1] = self.errors
        self.queries = np.column_stack(
            [normalize_rows(queries), np.ones(len(queries))]
        ).astype(np.float32)
        score_scales = np.sqrt(row_dots(queries, queries)) * scale
        self.floors = np.clip(
            thresholds / np.where(score_scales > 0, score_scales, 1.0), -2, 2
        ).astype(np.float32)

    def everywhere(
        self, excluded_queries: np.ndarray, excluded_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidates from the whole block, skipping the excluded pairs, which must be sorted by query."""
        n_rows = len(self.catalog)
        is_resolved, pair_ids = self._above_floors()
        is_excluded = np.isin(
            pair_ids, excluded_queries.astype(np.int64) * n_rows + excluded_rows
        )
        query_indices, rows = np.divmod(pair_ids[~is_excluded], n_rows)
        offsets = np.searchsorted(
            query_indices, np.arange(len(self.queries) + 1)
        ).tolist()
        fallback_queries = np.flatnonzero(~is_resolved)
        is_fallback_exclusion = ~is_resolved[excluded_queries]
        fallback_results = self._in_full(
            fallback_queries,
            np.searchsorted(fallback_queries, excluded_queries[is_fallback_exclusion]),
            excluded_rows[is_fallback_exclusion],
        )
        for resolved, start, end in zip(is_resolved, offsets, offsets[1:]):
            yield rows[start:end] if resolved else next(fallback_results)

    def _above_floors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of queries with few rows meeting their threshold, and the sorted flat (query, row) ids."""
        n_rows = len(self.catalog)
        candidate_limit = 2 * self.k + GROUP_SIZE
        # Norm bounds cannot prune when the threshold is zero or negative.
        counts = np.where(self.floors > 0, 0, candidate_limit)
        pair_ids = [np.empty(0, np.int64)]
        prunable_queries = np.flatnonzero(self.floors > 0)
        if (
            len(prunable_queries) < FEWEST_QUERIES_TO_PRUNE
            or n_rows < FEWEST_GROUPS_PER_MATCH * GROUP_SIZE * self.k
        ):
            return np.zeros(len(self.queries), bool), pair_ids[0]
        for rows, candidate_queries in iter_candidate_groups(
            self.queries[prunable_queries, :-1],
            self.catalog[:, :-1],
            self.floors[prunable_queries],
        ):
            query_indices = prunable_queries[candidate_queries]
            query_indices = query_indices[counts[query_indices] < candidate_limit]
            upper_bounds = np.matmul(
                self.catalog[rows], self.queries.take(query_indices, axis=0).T
            )
            hit_rows, hit_queries = np.divmod(
                np.flatnonzero(upper_bounds >= self.floors[query_indices]),
                len(query_indices),
            )
            np.add.at(counts, query_indices[hit_queries], 1)
            pair_ids.append(query_indices[hit_queries] * n_rows + rows[hit_rows])
        return counts < candidate_limit, np.sort(np.concatenate(pair_ids))

    def _in_full(
        self,
        query_indices: np.ndarray,
        excluded_queries: np.ndarray,
        excluded_rows: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield candidates by brute-force scoring. ``excluded_queries`` are positions in ``query_indices``."""
        n_rows = len(self.catalog)
        queries = self.queries[query_indices]
        thresholds = self.floors[query_indices]
        # The k-th largest group maximum is a cheap lower bound on the k-th largest score.
        group_size = int(np.clip(n_rows // (4 * self.k), 1, MAX_GROUP_SIZE))
        n_groups = -(-n_rows // group_size)
        row_offsets = n_groups * np.arange(group_size)[:, None]
        tolerance = 2 * np.resize(self.errors, (group_size, n_groups)).max(
            axis=0
        ).astype(np.float32)
        buffer = np.full(
            (min(get_query_batch_size(n_rows), len(queries)), group_size * n_groups),
            -np.inf,
            np.float32,
        )
        for start in range(0, len(queries), len(buffer)):
            batch = queries[start : start + len(buffer)]
            upper_bounds = buffer[: len(batch)]
            np.matmul(batch, self.catalog.T, out=upper_bounds[:, :n_rows])
            exclusion_slice = slice(
                *np.searchsorted(excluded_queries, [start, start + len(batch)])
            )
            upper_bounds[
                excluded_queries[exclusion_slice] - start,
                excluded_rows[exclusion_slice],
            ] = -np.inf
            for bounds, threshold in zip(upper_bounds, thresholds[start:]):
                group_maxima = bounds.reshape(group_size, n_groups).max(axis=0)
                cutoff = max(
                    _kth_largest(
                        (group_maxima - tolerance)[group_maxima >= threshold], self.k
                    ),
                    threshold,
                )
                rows = (row_offsets + np.flatnonzero(group_maxima >= cutoff)).ravel()
                yield rows[bounds[rows] >= cutoff]

    def within(
        self, cells: np.ndarray, probes: np.ndarray, excluded_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidates for each query ``i`` from the cells in ``probes[i]``, skipping ``excluded_rows[i]``."""
        catalog_order = np.argsort(cells, kind="stable")
        catalog = self.catalog[catalog_order]
        cell_sizes = np.bincount(cells, minlength=probes.max() + 1)
        cell_offsets = np.cumsum(cell_sizes) - cell_sizes
        batch_size = SCORES_PER_BATCH // max(cell_sizes[probes].sum(axis=1).max(), 1)
        for start in range(0, len(probes), batch_size):
            batch = self.queries[start : start + batch_size]
            batch_probes = probes[start : start + batch_size]
            # Compute one matrix product per cell, storing each query's scores contiguously.
            score_ends = np.cumsum(cell_sizes[batch_probes]).reshape(batch_probes.shape)
            score_offsets = score_ends - cell_sizes[batch_probes]
            upper_bounds = np.empty(score_ends[-1, -1], np.float32)
            probe_indices = np.flatnonzero(cell_sizes[batch_probes])
            probe_indices = probe_indices[np.argsort(batch_probes.flat[probe_indices])]
            cell_ids, split_points = np.unique(
                batch_probes.flat[probe_indices], return_index=True
            )
            for cell, cell_probes in zip(
                cell_ids, np.split(probe_indices, split_points[1:])
            ):
                cell_vectors = catalog[cell_offsets[cell] :][: cell_sizes[cell]]
                windows = sliding_window_view(
                    upper_bounds, len(cell_vectors), writeable=True
                )
                windows[score_offsets.flat[cell_probes]] = (
                    batch[cell_probes // batch_probes.shape[1]] @ cell_vectors.T
                )
            query_filters = zip(excluded_rows[start:], self.floors[start:])
            for probe_offsets, end, cell_starts, (excluded_row, threshold) in zip(
                score_offsets,
                score_ends[:, -1],
                cell_offsets[batch_probes],
                query_filters,
            ):
                bounds = upper_bounds[probe_offsets[0] : end]
                candidate_bounds = bounds[bounds >= threshold]
                if not len(candidate_bounds):
                    yield catalog_order[:0]
                    continue
                cutoff = max(
                    _kth_largest(candidate_bounds, self.k + 1) - self.greatest_slack,
                    threshold,
                )
                candidate_positions = probe_offsets[0] + np.flatnonzero(
                    bounds >= cutoff
                )
                candidate_probes = (
                    np.searchsorted(probe_offsets, candidate_positions, "right") - 1
                )
                rows = np.sort(
                    catalog_order[
                        candidate_positions
                        - probe_offsets[candidate_probes]
                        + cell_starts[candidate_probes]
                    ]
                )
                yield rows[rows != excluded_row]


def _kth_largest(values: np.ndarray, k: int) -> float:
    """Return the ``k``-th largest value, falling back to a sentinel below every non-excluded bound."""
    return max(np.partition(values, -k)[-k], -2.0) if len(values) >= k else -2.0
