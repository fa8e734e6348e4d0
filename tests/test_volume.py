"""Test that jobs over all plays shuffle each user ID or vector about once rather than once per row."""

import pytest

from earshot.functions.vectors import random_vector
from earshot.operators import skew
from earshot.operators.components import find_listening_components
from earshot.operators.explanations import explain_recommendations
from earshot.operators.indexing import fit_codes
from earshot.operators.plays import listeners, pair_plays, union_with_label
from earshot.operators.ranking import compute_ranked_prefixes
from earshot.operators.splitting import split_plays
from earshot.plans.merging import merge_log
from earshot.queries import preparation
from earshot.session import overridden
from earshot.sources.models import FactorModel
from tests.helpers import (
    SCALED_DOWN_CONF,
    make_plays_df,
    collect_sorted_rows,
    stage_totals,
)

N_USERS, N_ROWS, ID_BYTES = 400, 12_000, 1024
TOTAL_ID_BYTES = N_ROWS * ID_BYTES


@pytest.fixture
def plays(spark):
    """Yield synthetic plays with 30 distinct tracks per user and long, incompressible user IDs."""
    hash_exprs = ", ".join(
        f"sha2(concat(id DIV 30, '-{part}'), 512)" for part in range(ID_BYTES // 128)
    )
    df = spark.range(N_ROWS, numPartitions=4)
    with overridden(spark, SCALED_DOWN_CONF):
        yield df.selectExpr(
            f"concat({hash_exprs}) AS user_id",
            "string(id * 7 % 401) AS track_id",
            "1L AS play_count",
        )


def test_encoding_does_not_shuffle_user_ids_by_track(spark, plays, tmp_path):
    for split, split_df in {
        "train": plays,
        "validation": plays.limit(0),
        "test": plays.limit(0),
    }.items():
        split_df.write.parquet(f"{tmp_path}/plays_{split}.parquet")
    with stage_totals(spark) as shuffle_metrics:
        encoded_df = preparation.encode_play_splits(spark, str(tmp_path))
    assert collect_sorted_rows(encoded_df.select(plays.columns)) == collect_sorted_rows(
        plays
    )
    assert 0 < shuffle_metrics["bytes"] < TOTAL_ID_BYTES / 2


def test_explanations_do_not_shuffle_a_vector_per_recommendation(spark, plays):
    plays = plays.withColumn("user_id", plays.user_id.substr(1, 8))
    tracks_df = spark.range(401).selectExpr("string(id) AS track_id")
    vectors_df = tracks_df.withColumn(
        "features", random_vector(0, "track_id", 100).cast("array<float>")
    )
    with stage_totals(spark) as shuffle_metrics:
        assert (
            len(
                collect_sorted_rows(
                    explain_recommendations(plays, plays, vectors_df, 100)
                )
            )
            == N_USERS * 20 * 3
        )
    assert 0 < shuffle_metrics["bytes"] < N_USERS * 20 * 400 + N_ROWS * 100


def test_connected_components_do_not_shuffle_a_user_id_per_edge(spark, plays):
    with stage_totals(spark) as shuffle_metrics:
        rows = collect_sorted_rows(find_listening_components(plays))
    assert [row[1:] for row in rows] == [(rows[0][0], N_USERS, 401)] * N_USERS
    assert 0 < shuffle_metrics["bytes"] < TOTAL_ID_BYTES


def test_aggregation_by_user_splits_only_hot_users_across_partitions(
    spark, plays, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_ROWS_TOGETHER", 100)
    skewed_df = plays.union(
        spark.range(10_000).selectExpr(
            "'heavy'", "string(id % 9000)", "nullif(id % 3, 0)"
        )
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_sorted_rows(
            pair_plays(skewed_df, by_user=True).selectExpr("*", "spark_partition_id()")
        )
    assert [row[:3] for row in rows] == collect_sorted_rows(pair_plays(skewed_df))
    partition_users = [user for user, _ in {(row[0], row[3]) for row in rows}]
    assert (
        partition_users.count("heavy") > 1
        and len(partition_users) - partition_users.count("heavy") == N_USERS
    )


def test_merge_colocates_counts_by_user(spark, plays, tmp_path):
    timestamp_exprs = (
        "timestamp_seconds(0) AS played_at",
        "timestamp_seconds(1) AS received_at",
    )
    events_df = make_plays_df(spark, [tuple(plays.first())]).selectExpr(
        "1L AS event_id", "user_id", "track_id", *timestamp_exprs
    )
    with stage_totals(spark) as shuffle_metrics:
        counts = [
            row[2]
            for row in collect_sorted_rows(
                merge_log(plays, events_df, f"{tmp_path}/store")
            )
        ]
    assert (len(counts), sum(counts)) == (N_ROWS, N_ROWS + 1)
    assert 0 < shuffle_metrics["bytes"] < TOTAL_ID_BYTES / 2


def test_split_colocates_pairs_by_user(spark, plays):
    with stage_totals(spark) as shuffle_metrics:
        split_names = [row[3] for row in collect_sorted_rows(split_plays(plays))]
    assert (
        len(split_names),
        split_names.count("validation"),
        split_names.count("test"),
    ) == (N_ROWS, 24 * 15, 72 * 15)
    assert 0 < shuffle_metrics["bytes"] < TOTAL_ID_BYTES / 2


def make_random_model(spark, n_users, n_tracks):
    """Build a factor model with random vectors and long, incompressible track IDs."""
    users_df = spark.range(n_users, numPartitions=2).selectExpr(
        "id", "string(id) AS user_id"
    )
    tracks_df = spark.range(n_tracks, numPartitions=2).selectExpr(
        "id", "sha2(string(id), 512) AS track_id"
    )
    features = random_vector(0, "id", 6).cast("array<float>").alias("features")
    return FactorModel(
        users_df.select("id", features),
        tracks_df.select("id", features),
        users_df,
        tracks_df,
        6,
    )


def test_ranked_prefixes_per_task_fit_one_parquet_dictionary(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    struct_expr = (
        "named_struct('track_id', sha2(concat(id, '-', i), 512), 'rating', float(i))"
    )
    recommendations_df = spark.range(4000, numPartitions=2).selectExpr(
        "id", f"transform(sequence(1, 20), i -> {struct_expr})"
    )
    prefixes_df = compute_ranked_prefixes(
        recommendations_df.toDF("id", "recommendations"), ["id"]
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            prefixes_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert (
        sum(partition_sizes) == 4000 * 20 and max(partition_sizes) * (128 + 4) < 2**20
    )
