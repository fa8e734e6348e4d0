from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from earshot.functions import screening
from earshot.functions.matrices import from_matrix, to_matrix, unpack
from earshot.operators import scans, tiles
from earshot.operators.plays import union_with_label
from earshot.operators.search import (
    SearchConfig,
    _search_lane,
    _search_tile,
    find_top_k_matches,
)
from tests.helpers import (
    assert_rows_equal,
    make_clusters,
    collect_sorted_rows,
    stage_totals,
    normalize_rows,
    make_vectors_df,
)


def brute_force_search(queries, catalog, search, excluded=frozenset()):
    if search.cosine:
        queries = normalize_rows(queries)
        catalog = normalize_rows(catalog)
    for query_id, vector in enumerate(queries):
        scores = (catalog * vector).sum(axis=1)
        scores = -np.abs(np.round(1 - scores, 9)) if search.cosine else scores
        order = np.argsort(-scores, kind="stable").tolist()
        allowed = [
            n
            for n in order
            if (query_id, n) not in excluded
            and not (search.skip_self and n == query_id)
        ]
        yield query_id, allowed[: search.k], scores[allowed[: search.k]].tolist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    size=st.sampled_from([1, 5, 300, 3000]),
    k=st.sampled_from([1, 7, 400]),
    shape=st.sampled_from(
        ["plain", "copies", "near copies", "whole numbers", "wild lengths"]
    ),
    cosine=st.booleans(),
)
def test_screening_preserves_top_k_matches(seed, size, k, shape, cosine):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(size + 6, 9))
    if shape == "copies":
        vectors[rng.random(len(vectors)) < 0.4] = vectors[0]
    elif shape == "near copies":
        vectors = vectors[0] + 1e-6 * vectors
    elif shape == "whole numbers":
        vectors = np.sign(vectors)
    elif shape == "wild lengths":
        vectors *= 10.0 ** rng.integers(-30, 30, size=(len(vectors), 1))
    queries, catalog = np.split(vectors.astype(np.float32).astype(np.float64), [6])
    queries[1] *= cosine
    excluded_ids = np.flatnonzero(rng.random(size) < 0.9).tolist()

    def to_arrow_table(matrix):
        return pa.table({"id": np.arange(len(matrix)), "features": from_matrix(matrix)})

    exclusions = pa.table(
        {"query": [0], "struck": pa.array([excluded_ids], pa.list_(pa.int64()))}
    )
    entries = pa.concat_tables(
        [to_arrow_table(catalog), exclusions], promote_options="default"
    )
    search = SearchConfig(k, cosine)
    result = _search_tile(
        to_arrow_table(queries), entries.take(rng.permutation(size + 1)), search
    )
    assert_rows_equal(
        result,
        brute_force_search(
            queries, catalog, search, {(0, item_id) for item_id in excluded_ids}
        ),
    )


@pytest.mark.parametrize(
    "search",
    [SearchConfig(9, block_size=40), SearchConfig(9, True, True, block_size=40)],
)
def test_results_do_not_depend_on_tiling(spark, search):
    points, _ = make_clusters(150, 4, 12, noise=0.5)
    points[::3] = points[0]
    excluded = (
        {(0, item_id) for item_id in range(147)}
        | {(1, item_id) for item_id in range(150)}
        | {(999, 1)}
    )
    df = make_vectors_df(spark, points)
    result_df = find_top_k_matches(
        df, df, search, spark.createDataFrame(list(excluded), "query long, id long")
    )
    assert_rows_equal(result_df, brute_force_search(points, points, search, excluded))


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize("k", [1, 7, 400])
@pytest.mark.parametrize(
    "shape", ["plain", "copies", "near copies", "whole numbers", "wild lengths"]
)
def test_blockwise_search_matches_single_tile_search(shape, k, cosine):
    rng = np.random.default_rng(k)
    base = rng.normal(size=(900, 9))
    vectors = {
        "plain": base,
        "copies": base[rng.integers(2, size=900)],
        "near copies": base[0] + 1e-5 * base,
        "whole numbers": np.sign(base),
        "wild lengths": base * 10.0 ** rng.integers(-30, 30, size=(900, 1)),
    }[shape].astype(np.float32)
    vectors[1] *= cosine
    table = pa.table({"id": rng.permutation(900), "features": from_matrix(vectors)})
    search = SearchConfig(k, cosine, cosine)
    blocks = (scans.columns_of(table.slice(start, 70)) for start in range(0, 900, 70))
    result = _search_lane(scans.columns_of(table[:30]), blocks, search)
    assert result.to_pylist() == _search_tile(table[:30], table, search).to_pylist()


@pytest.mark.parametrize("blocks_per_scan", [2, 128])
def test_scans_preserve_all_matches_and_queries(spark, monkeypatch, blocks_per_scan):
    monkeypatch.setattr(tiles, "QUERIES_PER_TILE", 50)
    monkeypatch.setattr(scans, "BLOCKS_PER_SCAN", blocks_per_scan)
    points = make_clusters(150, 4, 12, noise=0.5)[0]
    search = SearchConfig(9, block_size=80)
    points[::3] = points[0]
    excluded = (
        {(0, item_id) for item_id in range(147)}
        | {(1, item_id) for item_id in range(150)}
        | {(999, 1)}
    )
    df = make_vectors_df(spark, points)
    excluded_df = spark.createDataFrame(list(excluded), "query long, id long")
    assert_rows_equal(
        find_top_k_matches(df, df, search, excluded_df),
        brute_force_search(points, points, search, excluded),
    )
    assert_rows_equal(
        find_top_k_matches(df, df.limit(0), search, sizes=(150, 150)),
        [(n, [], []) for n in range(150)],
    )
    assert_rows_equal(
        find_top_k_matches(df.limit(0), df, search, excluded_df, sizes=(150, 150)), []
    )


def test_large_catalog_is_not_shuffled_per_query_partition(spark, monkeypatch):
    monkeypatch.setattr(tiles, "QUERIES_PER_TILE", 50)
    df = make_vectors_df(spark, make_clusters(300, 4, 12, noise=0.5)[0])
    with stage_totals(spark) as shuffle_metrics:
        assert (
            len(
                collect_sorted_rows(
                    find_top_k_matches(
                        df, df, SearchConfig(9, block_size=80), sizes=(300, 300)
                    )
                )
            )
            == 300
        )
    assert 0 < shuffle_metrics["rows"] <= 601


def test_queries_per_task_are_bounded_for_small_k(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    queries_df = spark.range(60_000).selectExpr("id", "array(1F, 0F) AS features")
    result_df = find_top_k_matches(
        queries_df, make_vectors_df(spark, np.eye(2)), SearchConfig(1)
    )
    partition_sizes = dict(
        collect_sorted_rows(
            result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    )
    assert (
        sum(partition_sizes.values()) == 60_000
        and max(partition_sizes.values()) < 21_000
    )


def test_empty_catalog_returns_empty_lists(spark):
    df = make_vectors_df(spark, np.eye(2), ["a", "b"])
    assert collect_sorted_rows(
        find_top_k_matches(df, df.limit(0), SearchConfig(3))
    ) == [("a", [], []), ("b", [], [])]
    assert (
        collect_sorted_rows(find_top_k_matches(df.limit(0), df, SearchConfig(3))) == []
    )


def test_single_block_catalog_is_not_shuffled_per_query_partition(spark, monkeypatch):
    monkeypatch.setattr(tiles, "QUERIES_PER_TILE", 50)
    points = make_clusters(300, 4, 12, noise=0.5)[0]
    search = SearchConfig(9, block_size=400)
    df = make_vectors_df(spark, points)
    excluded_df = spark.createDataFrame([(0, 0)], "query long, id long")
    with stage_totals(spark) as shuffle_metrics:
        result_df = find_top_k_matches(df, df, search, excluded_df, sizes=(300, 300))
        assert_rows_equal(
            result_df, brute_force_search(points, points, search, {(0, 0)})
        )
    assert 0 < shuffle_metrics["rows"] <= 603


def iter_blocks(table, block_size):
    return (
        scans.columns_of(table.slice(start, block_size))
        for start in range(0, len(table), block_size)
    )


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize("width", [2, 30])
@pytest.mark.parametrize(
    "shape",
    ["plain", "copies", "near copies", "whole numbers", "wild lengths", "growing"],
)
def test_pruning_preserves_top_k_matches_and_ties(monkeypatch, shape, width, cosine):
    monkeypatch.setattr(screening, "FEWEST_QUERIES_TO_PRUNE", 1)
    monkeypatch.setattr(screening, "FEWEST_GROUPS_PER_MATCH", 0)
    rng = np.random.default_rng(0)
    base = make_clusters(2401, 20, width, noise=0.5)[0]
    vectors = {
        "plain": base,
        "copies": base[rng.integers(100, size=2401) * (rng.random(2401) < 0.6)],
        "near copies": base[rng.integers(100, size=2401)] + 1e-6 * base,
        "whole numbers": np.sign(base),
        "wild lengths": base * 10.0 ** rng.integers(-30, 30, size=(2401, 1)),
        "growing": base * np.linspace(1, 9, 2401)[:, None],
    }[shape].astype(np.float32)
    vectors[1] *= cosine
    table = pa.table({"id": np.arange(2401), "features": from_matrix(vectors)})
    search = SearchConfig(5, cosine, cosine)
    vectors_f64 = vectors.astype(np.float64)
    excluded_ids = [
        matches[::2]
        for _, matches, _ in brute_force_search(vectors_f64[:600], vectors_f64, search)
    ]
    queries = pa.concat_tables(
        [table[:600], pa.table({"query": range(600), "struck": excluded_ids})],
        promote_options="default",
    )
    catalog = table if shape == "growing" else table.take(rng.permutation(2401))
    excluded = {
        (query_id, item_id)
        for query_id, item_ids in enumerate(excluded_ids)
        for item_id in item_ids
    }
    result = _search_lane(scans.columns_of(queries), iter_blocks(catalog, 600), search)
    assert_rows_equal(
        result, brute_force_search(vectors_f64[:600], vectors_f64, search, excluded)
    )


def test_pruning_skips_most_dot_products_once_top_k_is_full(monkeypatch):
    points = make_clusters(16_000, 20, 40, noise=0.5)[0]
    pair_counts = []
    original_matmul = np.matmul

    def matmul_spy(left, right, **kwargs):
        pair_counts.append(len(left) * right.shape[1])
        return original_matmul(left, right, **kwargs)

    table = pa.table({"id": np.arange(len(points)), "features": from_matrix(points)})
    expected = _search_tile(table[:1200], table, SearchConfig(3))
    monkeypatch.setattr(np, "matmul", matmul_spy)
    assert _search_lane(
        scans.columns_of(table[:1200]), iter_blocks(table, 2000), SearchConfig(3)
    ).equals(expected)
    assert 1200 * 2000 < sum(pair_counts) < 1200 * len(points) / 3


@pytest.fixture
def scanned(monkeypatch):
    """Record the vectors of each block scanned during a test, as one matrix per block."""
    matrices = []

    def scan_spy(spark, query_partitions, blocks, *args):
        matrices.extend(
            to_matrix(unpack(block)["features"].drop_null())
            for block in blocks.collect()
        )
        return scans.scan(spark, query_partitions, blocks, *args)

    monkeypatch.setattr(tiles, "QUERIES_PER_TILE", 50)
    monkeypatch.setattr("earshot.operators.search.scan", scan_spy)
    return matrices


def test_blocks_are_ordered_by_descending_norm_and_balanced_on_ties(spark, scanned):
    points = make_clusters(300, 4, 12, noise=0.5)[0]
    search = SearchConfig(9, block_size=80)
    points[::2] = points[0]
    result_df = find_top_k_matches(
        make_vectors_df(spark, points[:150]), make_vectors_df(spark, points), search
    )
    assert_rows_equal(result_df, brute_force_search(points[:150], points, search))
    norms = [np.linalg.norm(block, axis=1) for block in scanned if len(block)]
    assert sum(map(len, norms)) == 300 and max(map(len, norms)) <= 50
    assert all(earlier.min() >= later.max() for earlier, later in zip(norms, norms[1:]))


def test_norm_bound_skips_queries_that_a_block_cannot_improve(monkeypatch):
    catalog = np.array([[9, 0, 0], [1, 1, 1], [1, 1, 1], [0.5, 0, 0]], np.float32)
    queries = np.array([[1, 0, 0], [-1, 5, 5], [0, 0, 0]], np.float32)
    searched_query_ids = []
    table = pa.table({"id": [3, 2, 1, 0], "features": from_matrix(catalog)})

    def search_tile_spy(active_queries, *args):
        searched_query_ids.append(active_queries["id"].to_pylist())
        return _search_tile(active_queries, *args)

    def find_best_matches(vectors, catalog_table):
        query_columns = {
            "id": pa.array(range(len(vectors))),
            "features": from_matrix(vectors),
        }
        return _search_lane(
            query_columns, iter_blocks(catalog_table, 1), SearchConfig(1)
        )["matches"].to_pylist()

    monkeypatch.setattr("earshot.operators.search._search_tile", search_tile_spy)
    assert find_best_matches(queries, table) == [[3], [1], [0]]
    assert searched_query_ids == [[0, 1, 2], [1, 2], [1, 2], [2]]
    # In floating point sqrt(3) ** 2 < 3, but the norm bound must not prune the tie.
    assert find_best_matches(catalog[1:2], table[1:]) == [[1]]
    assert searched_query_ids[4:] == [[0], [0]]


def test_first_searched_block_contains_most_neighbours(spark, scanned, monkeypatch):
    def search_first_block(query_columns, blocks, search):
        return _search_tile(pa.table(query_columns), pa.table(list(blocks)[0]), search)

    points = make_clusters(400, 20, 30, noise=0.2)[0]
    search = SearchConfig(5, True, True, block_size=100)
    df = make_vectors_df(spark, points)
    expected = list(brute_force_search(points, points, search))
    assert_rows_equal(find_top_k_matches(df, df, search), expected)
    assert sum(map(len, scanned)) == 400 and max(map(len, scanned)) <= 60
    monkeypatch.setattr("earshot.operators.search._search_lane", search_first_block)
    first_block_rows = collect_sorted_rows(find_top_k_matches(df, df, search))
    assert (
        sum(
            len(set(approx[1]) & set(exact[1]))
            for approx, exact in zip(first_block_rows, expected, strict=True)
        )
        > 0.6 * 400 * 5
    )


@pytest.mark.parametrize("sample_size", [0, 1000])
def test_duplicate_vectors_do_not_skew_partitions_for_any_sample_size(
    spark, scanned, monkeypatch, sample_size
):
    monkeypatch.setattr("earshot.operators.search.REGION_SAMPLE", sample_size)
    points = make_clusters(400, 4, 12, noise=0.5)[0]
    search = SearchConfig(9, True, True, block_size=200)
    points[::2] = points[0]
    df = make_vectors_df(spark, points)
    assert_rows_equal(
        find_top_k_matches(df, df, search), brute_force_search(points, points, search)
    )
    assert sum(map(len, scanned)) == 400 and max(map(len, scanned)) <= 60
