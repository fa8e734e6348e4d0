"""Exact top-k vector search by dot product or cosine similarity.

Queries and catalog are ``(id, features)`` tables of valid vectors. The result has one row
``(id, matches, scores)`` per query, best match first, with ties in ascending id order.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.functions.matrices import (
    ArrowColumn,
    join_indices,
    to_contiguous_array,
    row_dots,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from earshot.functions.pruning import fit_spherical_kmeans
from earshot.functions.screening import CandidateFilter
from earshot.functions.vectors import l2_norm, apply_matrix_udf
from earshot.operators.scans import (
    NamedArrays,
    columns_of,
    scan,
    get_scan_task_count,
    store_ranges,
    store_tiles,
)
from earshot.operators.skew import join_lookup_table
from earshot.operators.tiles import (
    BLOCK_SIZE,
    RESULTS_PER_TILE,
    Grid,
    group_by_tile,
    compute_query_batch_size,
    cogroup_tiles,
)
from earshot.session import run_concurrently, create_small_df, compute_task_count

DISTANCE_DECIMALS = 9
MIN_RESULTS_PER_MERGE_TASK = 50_000
# Per-query memory overhead in a task, excluding results: the vector and its exclusions.
VALUES_PER_QUERY = 200
# Floating-point error can push a dot product slightly above the product of the two norms.
NORM_TOLERANCE_FACTOR = 1 + 1e-9
N_REGIONS = 64
REGION_PASSES = 6
REGION_SAMPLE = 8192


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a top-k search.

    With ``cosine`` the score is the negative cosine distance, rounded to nine decimals so that
    vectors with the same direction tie. With ``skip_self`` a query never matches its own id.
    """

    k: int
    cosine: bool = False
    skip_self: bool = False
    block_size: int = BLOCK_SIZE

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")


def find_top_k_matches(
    queries: DataFrame,
    catalog: DataFrame,
    search: SearchConfig,
    excluded: DataFrame | None = None,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Return the top ``k`` catalog entries for each query.

    ``excluded`` lists ``(query, id)`` pairs that must not match. They are removed before the top-k
    limit is applied, so remaining entries fill their slots. Pass the row counts as ``sizes`` to
    avoid counting the two tables; upper bounds are enough, as they only determine the tiling.
    """
    spark = queries.sparkSession
    n_queries, n_catalog = sizes or run_concurrently(
        spark, [queries.count, catalog.count]
    )
    grid = Grid.sized(
        spark, n_queries, n_catalog, search.k + VALUES_PER_QUERY, search.block_size
    )
    has_high_replication = grid.lanes * n_catalog > search.block_size + n_queries
    if grid.lanes > 1 and (grid.blocks > 1 or has_high_replication):
        # Shuffling tiles would replicate the catalog per query batch and emit a list per query and block.
        return _scan_catalog(queries, catalog, search, excluded, n_queries, n_catalog)
    entries = catalog.select("id", "features", grid.catalog_tiles("id"))
    if excluded is not None:
        grouped_exclusions = excluded.groupBy("query", grid.shared_tile("query", "id"))
        exclusion_sets = grouped_exclusions.agg(F.collect_set("id").alias("struck"))
        entries = entries.unionByName(exclusion_sets, allowMissingColumns=True)
    tiled_queries = queries.select("id", "features", grid.query_tiles("id"))
    results = search_tiles(tiled_queries, entries, grid.n_tiles, search)
    return (
        results
        if grid.blocks == 1
        else merge_matches(results, search.k, n_queries * grid.blocks)
    )


def explode_matches(results: DataFrame, query_col: str, match_col: str) -> DataFrame:
    """Explode search results into ``(query_col, match_col, rank, score)`` rows."""
    exploded = results.select("id", F.posexplode(F.arrays_zip("matches", "scores")))
    return exploded.select(
        F.col("id").alias(query_col),
        F.col("col.matches").alias(match_col),
        (F.col("pos") + 1).alias("rank"),
        F.col("col.scores").alias("score"),
    )


def find_match_ranks(
    queries: DataFrame,
    catalog: DataFrame,
    search: SearchConfig,
    target_pairs: DataFrame,
    sizes: Sequence[int],
) -> DataFrame:
    """Return ``(query, id, rank)`` for the ``(query, id)`` target pairs that ``find_top_k_matches`` would return.

    The pairs are co-partitioned with their queries, so match lists are never shuffled. The lists
    are merged and then joined only when the catalog is too large for a single scan.
    """
    spark, (n_queries, n_catalog) = queries.sparkSession, sizes
    n_blocks = max(1, ceil(2 * n_catalog / search.block_size))
    if get_scan_task_count(n_blocks) > 1:
        match_lists = find_top_k_matches(queries, catalog, search, sizes=sizes).select(
            F.col("id").alias("query"), "matches"
        )
        rank = F.array_position("matches", F.col("id")).cast("int")
        ranks = (
            join_lookup_table(target_pairs, match_lists, "query")
            .withColumn("rank", rank)
            .filter("rank > 0")
        )
    else:
        n_batches = max(
            1,
            ceil(
                n_queries
                / compute_query_batch_size(
                    spark, n_queries, search.k + VALUES_PER_QUERY
                )
            ),
        )
        target_sets = target_pairs.groupBy("query", hash_bucket(n_blocks, "id")).agg(
            F.collect_set("id").alias("wanted")
        )
        query_rows = queries.select("id", "features").unionByName(
            target_sets.select("query", "wanted"), allowMissingColumns=True
        )
        query_rows = query_rows.withColumn(
            "tile", hash_bucket(n_batches, F.coalesce("id", "query"))
        )
        entries = catalog.select(
            "id", "features", hash_bucket(n_blocks, "id").alias("tile")
        )
        tile_rdds = run_concurrently(
            spark,
            [
                partial(store_tiles, query_rows, n_batches),
                partial(store_tiles, entries, n_blocks),
            ],
        )
        schema = f"query {dict(queries.dtypes)['id']}, id {dict(catalog.dtypes)['id']}, rank int"
        ranks = scan(
            spark, *tile_rdds, partial(_rank_query_batch, search=search), schema
        )
    return ranks.groupBy("query", "id").agg(F.min("rank").alias("rank"))


def search_tiles(
    queries: DataFrame, entries: DataFrame, n_tiles: int, search: SearchConfig
) -> DataFrame:
    """Return each query's top matches among the entries in the same ``tile``.

    If the queries have a ``cells`` column, only entries whose ``cell`` is listed there are searched.
    """
    return cogroup_tiles(
        queries,
        entries,
        n_tiles,
        partial(_search_tile, search=search),
        _build_result_schema(queries, entries),
    )


def search_blocks(
    queries: DataFrame,
    entries: DataFrame,
    n_queries: int,
    n_blocks: int,
    search: SearchConfig,
    excluded: DataFrame | None = None,
    store: Callable[[DataFrame, int], RDD] = store_tiles,
) -> DataFrame:
    """Return each query's top matches among all entries, which ``store`` partitions into blocks (by ``tile`` by default).

    Each task maintains a running top-k across blocks, so no partial results are written per block.
    """
    spark = queries.sparkSession
    n_scans = get_scan_task_count(n_blocks)
    n_batches = ceil(
        n_queries
        / compute_query_batch_size(
            spark, n_queries * n_scans, search.k + VALUES_PER_QUERY
        )
    )
    query_rows = queries.withColumn("tile", hash_bucket(n_batches, "id"))
    if excluded is not None:
        exclusion_sets = excluded.groupBy("query", hash_bucket(n_blocks, "id")).agg(
            F.collect_set("id").alias("struck")
        )
        tiled_exclusions = exclusion_sets.select(
            "query", "struck", hash_bucket(n_batches, "query").alias("tile")
        )
        query_rows = query_rows.unionByName(tiled_exclusions, allowMissingColumns=True)
    # A placeholder row with no vector guarantees at least one block, so every query gets a result row.
    padded = entries.unionByName(
        create_small_df(spark, [(0,)], "tile int"), allowMissingColumns=True
    )
    query_batches, blocks = run_concurrently(
        spark,
        [partial(store_tiles, query_rows, n_batches), partial(store, padded, n_blocks)],
    )
    results = scan(
        spark,
        query_batches,
        blocks,
        partial(_search_lane, search=search),
        _build_result_schema(queries, entries),
        n_scans,
    )
    return (
        results
        if n_scans == 1
        else merge_matches(results, search.k, n_queries * n_scans)
    )


def merge_matches(match_lists: DataFrame, k: int, n_lists: int) -> DataFrame:
    """Merge ``n_lists`` partial results, several per query, into each query's top ``k``."""
    n_tiles = compute_task_count(
        match_lists.sparkSession,
        n_lists * k,
        MIN_RESULTS_PER_MERGE_TASK,
        RESULTS_PER_TILE,
    )
    tiles = group_by_tile(
        match_lists.withColumn("tile", hash_bucket(n_tiles, "id")), n_tiles
    )
    return tiles.applyInArrow(
        lambda table: _merge_tile_matches(table, k), match_lists.schema
    )


def _build_result_schema(queries: DataFrame, entries: DataFrame) -> str:
    id_type = dict(queries.dtypes)["id"]
    match_type = dict(entries.dtypes)["id"]
    return f"id {id_type}, matches array<{match_type}>, scores array<double>"


def _scan_catalog(
    queries: DataFrame,
    catalog: DataFrame,
    search: SearchConfig,
    excluded: DataFrame | None,
    n_queries: int,
    n_catalog: int,
) -> DataFrame:
    """Search the catalog in shards, one per scan, passing each shard only its own exclusions."""
    # Use half-size blocks because a task receives the next block while the previous one is still in memory.
    n_half_blocks = ceil(2 * n_catalog / search.block_size)
    n_shards = get_scan_task_count(n_half_blocks)
    if queries is catalog and excluded is None and n_shards == 1:
        return _scan_self_join(catalog, search, n_catalog)
    n_blocks = ceil(n_half_blocks / n_shards)
    shard_results = []
    # High-norm vectors give the largest dot products, so scanning them first prunes more of the later blocks.
    store = (
        store_tiles
        if search.cosine or n_blocks == 1
        else partial(store_ranges, key=-l2_norm("features"))
    )
    queries = queries.select("id", "features")
    for shard in range(n_shards):
        is_in_shard = (
            hash_bucket(n_shards, F.lit("part"), "id") == shard
            if n_shards > 1
            else F.lit(True)
        )
        entries = catalog.filter(is_in_shard).select(
            "id", "features", hash_bucket(n_blocks, "id").alias("tile")
        )
        shard_exclusions = None if excluded is None else excluded.filter(is_in_shard)
        shard_results.append(
            search_blocks(
                queries, entries, n_queries, n_blocks, search, shard_exclusions, store
            )
        )
    results = reduce(DataFrame.unionByName, shard_results)
    return (
        results
        if n_shards == 1
        else merge_matches(results, search.k, n_queries * n_shards)
    )


def _scan_self_join(
    points: DataFrame, search: SearchConfig, n_points: int
) -> DataFrame:
    """Search a table against itself. It is stored once, and each task concatenates the streamed batches into blocks.

    Similar points share a batch, which is searched first so that its high scores prune more candidates later.
    """
    spark = points.sparkSession
    batch_size = compute_query_batch_size(spark, n_points, search.k + VALUES_PER_QUERY)
    n_batches = ceil(n_points / batch_size)
    batches_per_block = max(1, search.block_size // (2 * batch_size))

    def search_query_batch(
        lane: NamedArrays, all_batches: Iterator[NamedArrays]
    ) -> pa.Table:
        other_batches = (
            batch for batch in all_batches if batch["tile"][0] != lane["tile"][0]
        )
        blocks = (
            columns_of(pa.concat_tables(map(pa.table, group)))
            for group in batched(other_batches, batches_per_block)
        )
        return _search_lane(lane, chain([lane], blocks), search)

    query_batches = store_ranges(
        points.select("id", "features"),
        n_batches,
        _build_locality_key(points, n_points),
    )
    return scan(
        spark,
        query_batches,
        query_batches,
        search_query_batch,
        _build_result_schema(points, points),
    )


def _build_locality_key(points: DataFrame, n_points: int) -> Column:
    """Return a cluster id that groups points by direction. The sample affects only pruning, not the results."""
    sample = (
        points.select("features")
        .sample(min(0.25, REGION_SAMPLE / n_points), seed=0)
        .toArrow()
    )
    if not len(sample):
        return F.lit(0)
    centroids = fit_spherical_kmeans(
        to_matrix(sample["features"]), N_REGIONS, REGION_PASSES
    )
    # Unlike BLAS, einsum rounds identically in every Arrow batch, so a retried task assigns a point to the same query batch.
    return apply_matrix_udf(
        lambda vectors: np.einsum("ij,kj->ik", vectors, centroids).argmax(axis=1),
        "bigint",
        "features",
    )


def _cumcount(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group."""
    sizes = np.bincount(group_ids)
    positions = np.empty(len(group_ids), np.int64)
    group_offsets = np.repeat(np.cumsum(sizes) - sizes, sizes)
    positions[np.argsort(group_ids, kind="stable")] = (
        np.arange(len(group_ids)) - group_offsets
    )
    return positions


def _merge_tile_matches(match_lists: pa.Table, k: int) -> pa.Table:
    ids = to_contiguous_array(match_lists["id"]).dictionary_encode()
    return _build_top_k_lists(
        ids.dictionary, _flatten_match_lists(ids.indices.to_numpy(), match_lists), k
    )


def _flatten_match_lists(query_indices: np.ndarray, match_lists: pa.Table) -> pa.Table:
    """Flatten match lists into ``(query, score, match)`` rows, where ``query`` is the list's query index."""
    matches = to_contiguous_array(match_lists["matches"])
    scores = to_contiguous_array(match_lists["scores"])
    queries = np.repeat(query_indices, matches.value_lengths())
    return pa.table(
        {"query": queries, "score": scores.flatten(), "match": matches.flatten()}
    )


def _filter_top_k_entries(entries: pa.Table, k: int) -> pa.Table:
    entries = entries.combine_chunks()
    entries = entries.sort_by(
        [("query", "ascending"), ("score", "descending"), ("match", "ascending")]
    )
    return entries.filter(_cumcount(entries["query"].to_numpy()) < k)


def _build_top_k_lists(ids: ArrowColumn, entries: pa.Table, k: int) -> pa.Table:
    top_k = _filter_top_k_entries(entries, k)
    lengths = np.bincount(top_k["query"].to_numpy(), minlength=len(ids))
    return _build_result_table(
        ids, to_contiguous_array(top_k["match"]), top_k["score"].to_numpy(), lengths
    )


def _build_result_table(
    ids: ArrowColumn, matches: pa.Array, scores: np.ndarray, lengths: Sequence[int]
) -> pa.Table:
    list_columns = {
        "matches": to_list_array(matches, lengths),
        "scores": to_list_array(scores, lengths),
    }
    return pa.table({"id": ids, **list_columns})


def _search_lane(
    lane: NamedArrays, blocks: Iterator[NamedArrays], search: SearchConfig
) -> pa.Table:
    """Search each block for one query batch, keeping matches that reach a query's running ``k``-th best score."""
    query_rows, k = pa.table(lane), search.k
    queries = query_rows.filter(query_rows["features"].is_valid())
    exclusions = (
        [query_rows.select(["query", "struck"]).drop_null()] if "struck" in lane else []
    )
    # The right half holds each query's top k scores, with the minimum first; the left half buffers a block's new scores.
    top_scores = np.full((len(queries), 2 * k), -np.inf)
    candidates = None
    query_norms = NORM_TOLERANCE_FACTOR * _compute_norms(queries["features"])
    for block in blocks:
        upper_bounds = (
            0.0
            if search.cosine
            else query_norms * _compute_norms(block["features"]).max(initial=0)
        )
        active_indices = np.flatnonzero(upper_bounds >= top_scores[:, k])
        if candidates is not None and not len(active_indices):
            continue
        entries = pa.concat_tables(
            [pa.table(block), *exclusions], promote_options="default"
        )
        block_matches = _flatten_match_lists(
            active_indices,
            _search_tile(
                queries.take(active_indices),
                entries,
                search,
                top_scores[active_indices, k],
            ),
        )
        query_indices = block_matches["query"].to_numpy()
        top_scores[query_indices, _cumcount(query_indices)] = block_matches[
            "score"
        ].to_numpy()
        top_scores.partition(k, axis=1)
        candidates = (
            block_matches
            if candidates is None
            else pa.concat_tables([candidates, block_matches])
        )
        candidates = candidates.filter(
            candidates["score"].to_numpy()
            >= top_scores[candidates["query"].to_numpy(), k]
        )
        if len(candidates) > top_scores.size:
            candidates = _filter_top_k_entries(candidates, k)
    return _build_top_k_lists(queries["id"], candidates, k)


def _compute_norms(features: ArrowColumn) -> np.ndarray:
    vectors = to_matrix(features.drop_null())
    return np.sqrt(row_dots(vectors, vectors))


def _rank_query_batch(
    lane: NamedArrays, blocks: Iterator[NamedArrays], search: SearchConfig
) -> pa.Table:
    match_lists = _search_lane(lane, blocks, search)
    matches = to_contiguous_array(match_lists["matches"])
    query_indices = matches.value_parent_indices().to_numpy()
    ranked_matches = pa.table(
        {
            "owner": query_indices,
            "id": matches.flatten(),
            "rank": _cumcount(query_indices) + 1,
        }
    )
    target_query_indices, target_rows = join_indices(
        to_contiguous_array(match_lists["id"]), lane["query"]
    )
    target_sets = lane["wanted"].take(target_rows)
    target_pairs = pa.table(
        {
            "owner": target_query_indices[
                target_sets.value_parent_indices().to_numpy()
            ],
            "id": target_sets.flatten(),
        }
    )
    hits = ranked_matches.join(
        target_pairs, ["owner", "id"], join_type="left semi", use_threads=False
    )
    return pa.table(
        {
            "query": match_lists["id"].take(hits["owner"]),
            "id": hits["id"],
            "rank": hits["rank"],
        }
    )


def _search_tile(
    queries: pa.Table,
    entries: pa.Table,
    search: SearchConfig,
    floors: np.ndarray | float = -np.inf,
) -> pa.Table:
    """Return each query's top matches in one tile. Matches below the query's threshold in ``floors`` may be omitted."""
    catalog = entries.filter(entries["features"].is_valid()).sort_by("id")
    if not len(queries) or not len(catalog):
        empty_matches = to_contiguous_array(catalog["id"]).slice(0, 0)
        return _build_result_table(
            queries["id"], empty_matches, np.empty(0), np.zeros(len(queries), int)
        )

    query_matrix = to_matrix(queries["features"])
    catalog_matrix = to_matrix(catalog["features"])
    if search.cosine:
        query_matrix = normalize_rows(query_matrix)
        catalog_matrix = normalize_rows(catalog_matrix)
        floors = 1 + floors - 10.0**-DISTANCE_DECIMALS
    excluded_queries, excluded_rows = _get_excluded_pair_indices(
        queries, entries, catalog, search.skip_self
    )
    candidate_filter = CandidateFilter(query_matrix, catalog_matrix, search.k, floors)
    if "cells" in queries.column_names:
        self_rows = np.full(len(queries), -1)
        self_rows[excluded_queries] = excluded_rows
        candidates = candidate_filter.within(
            catalog["cell"].to_numpy(), to_matrix(queries["cells"], None), self_rows
        )
    else:
        candidates = candidate_filter.everywhere(excluded_queries, excluded_rows)

    prior_duplicates = _count_prior_duplicates(to_matrix(catalog["features"], None))
    exclusion_counts = np.bincount(excluded_queries, minlength=len(queries))
    selected_rows, scores = [], [np.empty(0)]
    for query, rows, n_excluded in zip(query_matrix, candidates, exclusion_counts):
        if not len(rows):
            selected_rows.append(rows)
            continue
        # Among guaranteed ties (duplicate vectors or a zero query), only the lowest ids can reach the top k.
        rows = (
            rows[prior_duplicates[rows] < search.k + n_excluded]
            if query.any()
            else rows[: search.k]
        )
        exact_scores = _compute_exact_scores(
            query, catalog_matrix.take(rows, axis=0), search.cosine
        )
        top_indices = np.argsort(-exact_scores, kind="stable")[: search.k]
        selected_rows.append(rows[top_indices])
        scores.append(exact_scores[top_indices])
    matches = to_contiguous_array(catalog["id"]).take(np.concatenate(selected_rows))
    return _build_result_table(
        queries["id"],
        matches,
        np.concatenate(scores),
        [len(rows) for rows in selected_rows],
    )


def _compute_exact_scores(
    query: np.ndarray, vectors: np.ndarray, cosine: bool
) -> np.ndarray:
    """Score vectors against a query. Unlike BLAS, this sums every row in the same order, so equal vectors tie exactly."""
    products = np.einsum("ij,j->i", vectors, query)
    return -np.maximum(1 - products, 0).round(DISTANCE_DECIMALS) if cosine else products


def _get_excluded_pair_indices(
    queries: pa.Table, entries: pa.Table, catalog: pa.Table, skip_self: bool
) -> np.ndarray:
    """Return the query and catalog row indices of this tile's excluded pairs, sorted by query index."""

    def get_row_indices(ids: ArrowColumn, table: pa.Table) -> np.ndarray:
        return pc.index_in(ids, table["id"]).fill_null(-1).to_numpy()

    pair_chunks = [np.empty((2, 0), np.int32)]
    if skip_self:
        pair_chunks.append(
            np.stack(
                [
                    get_row_indices(queries["id"], queries),
                    get_row_indices(queries["id"], catalog),
                ]
            )
        )
    if "struck" in entries.column_names:
        exclusion_sets = to_contiguous_array(entries["struck"])
        query_indices = get_row_indices(entries["query"], queries)[
            exclusion_sets.value_parent_indices().to_numpy()
        ]
        pair_chunks.append(
            np.stack(
                [query_indices, get_row_indices(exclusion_sets.flatten(), catalog)]
            )
        )
    pairs = np.hstack(pair_chunks)
    valid_pairs = pairs[:, (pairs >= 0).all(axis=0)]
    return valid_pairs[:, np.argsort(valid_pairs[0])]


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    row_bytes = pa.Array.from_buffers(
        pa.binary(vectors[0].nbytes), len(vectors), [None, pa.py_buffer(vectors)]
    )
    return _cumcount(row_bytes.dictionary_encode().indices.to_numpy())
