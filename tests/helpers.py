"""Assertion helpers and brute-force reference implementations of the library's distributed algorithms."""

import math
import time
import uuid
from collections import Counter
from contextlib import contextmanager, suppress
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from earshot.session import run_concurrently, create_small_df
from earshot.sources import schemas
from earshot.sources.dataset import TABLES

# Simulate cluster-scale plans on small data: disable auto-broadcast and lower the AQE size thresholds.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def make_plays_df(spark, rows):
    return create_small_df(spark, rows, schemas.PLAYS)


def make_vectors_df(spark, matrix, ids=None):
    ids = range(len(matrix)) if ids is None else ids
    id_type = "string" if isinstance(next(iter(ids), 0), str) else "bigint"
    return create_small_df(
        spark, list(zip(ids, matrix.tolist())), f"id {id_type}, features array<float>"
    )


def collect_sorted_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def run_queries(spark, cases):
    """Collect the rows of each ``(query, data_dir)`` case, concurrently since one query leaves most cores idle."""

    def run_query(query, data_dir):
        return collect_sorted_rows(query(spark, data_dir))

    return dict(
        zip(
            cases,
            run_concurrently(
                spark, [partial(run_query, *case) for case in cases], at_once=5
            ),
        )
    )


def read_stored_rows(data_dir, table_name):
    return collect_sorted_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, dict):
        return _sort_key(tuple(value.values()))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (0,) if value is None else (2, value)


def _is_close(left, right):
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return False


def assert_rows_equal(df, expected):
    actual, expected = collect_sorted_rows(df), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _is_close(*pair)][:3] == []


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_sorted_rows(expected))


def get_physical_plan(df):
    """Return a DataFrame's physical plan, which is the final AQE plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list filled on exit with the final plans run in the block, including checkpoints and writes."""
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id, plans = get_last_execution_id(), []
    yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def stage_totals(spark):
    """Yield a counter filled on exit with the shuffle write ``bytes`` and ``rows`` of the block's stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            totals.update(
                bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
            )


@contextmanager
def checkpointed_bytes(spark):
    """Yield a list filled on exit with the sizes of the checkpoint files left by the block."""
    list_checkpoint_files = partial(
        Path(spark.conf.get("spark.checkpoint.dir")).glob, "*/rdd-*/part-*"
    )
    existing_files = set(list_checkpoint_files())
    sizes = []
    yield sizes
    for path in set(list_checkpoint_files()) - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(path.stat().st_size)


def wait_until(condition, seconds=10):
    """Poll for an asynchronous Spark side effect and return whether ``condition`` held before the timeout."""
    deadline = time.monotonic() + seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


def fail(*_args, **_kwargs):
    """Always raise. Patch this over a step to simulate a crash or to assert that it is never called."""
    raise RuntimeError("stopped")


def sum_plays_by_pair(rows):
    play_totals = Counter()
    for user, track, count, *_ in rows:
        if user is not None and track is not None:
            play_totals[user, track] += count or 0
    return play_totals


def load_valid_vectors(data_dir, side):
    """Load the saved factor vectors that have exactly 100 finite values, keyed by model ID."""
    return {
        model_id: np.array(vector)
        for model_id, vector in read_stored_rows(data_dir, f"{side}_factors")
        if len(vector) == 100 and None not in vector and np.isfinite(vector).all()
    }


def load_vectors_by_raw_id(data_dir, side):
    vectors = load_valid_vectors(data_dir, side)
    return {
        raw_id: vectors[model_id]
        for model_id, raw_id in read_stored_rows(data_dir, f"{side}_codes")
        if model_id in vectors
    }


def build_count_matrix(play_totals, users, tracks):
    """Build a dense user-by-track matrix of total play counts, clipping negative totals to zero."""
    user_index, track_index = (
        {raw_id: index for index, raw_id in enumerate(ids)} for ids in (users, tracks)
    )
    matrix = np.zeros((len(user_index), len(track_index)))
    for (user, track), plays in play_totals.items():
        if user in user_index and track in track_index:
            matrix[user_index[user], track_index[track]] = max(plays, 0)
    return matrix


def solve_als_half_step(counts, fixed_factors, alpha=20.0, reg=0.1):
    """Solve one ALS half-step exactly from the normal equations. ``reg`` may be a scalar or per-row."""
    gram = fixed_factors.T @ fixed_factors
    identity = np.eye(fixed_factors.shape[1])
    solved_factors = []
    for row, row_reg in zip(counts, np.broadcast_to(reg, len(counts))):
        observed_factors = fixed_factors[row > 0]
        extra_confidence = alpha * row[row > 0]
        normal_matrix = (
            gram
            + (observed_factors.T * extra_confidence) @ observed_factors
            + row_reg * identity
        )
        solved_factors.append(
            np.linalg.solve(normal_matrix, (1 + extra_confidence) @ observed_factors)
        )
    return np.array(solved_factors)


def implicit_loss(counts, scores, alpha=20.0):
    return ((1 + alpha * counts) * ((counts > 0) - scores) ** 2).sum()


def average_precision(tracks, relevant):
    hit_ranks = [
        rank for rank, track in enumerate(tracks, start=1) if track in relevant
    ]
    return sum(hits / rank for hits, rank in enumerate(hit_ranks, start=1)) / len(
        relevant
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest(distances, k):
    return np.argsort(
        distances + np.diag(np.full(len(distances), np.inf)), axis=1, kind="stable"
    )[:, :k]


def pairwise_distances(points):
    return np.linalg.norm(points[:, None] - points[None], axis=2)


def make_clusters(n_points, n_clusters, n_dims, noise, seed=0):
    """Return points sampled around random centroids, rounded to float32 precision, and their cluster labels."""
    rng = np.random.default_rng(seed)
    labels = np.arange(n_points) % n_clusters
    points = rng.normal(size=(n_clusters, n_dims))[labels] + noise * rng.normal(
        size=(n_points, n_dims)
    )
    return points.astype(np.float32).astype(np.float64), labels
