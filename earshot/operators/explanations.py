"""Recommendation explanations: decompose a score into contributions from the user's played tracks.

A folded-in user's vector is ``W`` times the confidence-weighted sum of their tracks' vectors,
where ``W`` is the inverse of the user's normal-equation matrix. Every score is therefore a sum with
one term per played track (Hu, Koren and Volinsky, ICDM 2008, section 5).
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.functions.lists import collect_sorted_list
from earshot.functions.matrices import join_indices, to_contiguous_array, to_matrix
from earshot.operators.als import fold_in_users
from earshot.operators.least_squares import LeastSquares
from earshot.operators.linalg import gram_matrix
from earshot.operators.plays import PAIR_COLUMNS, pair_plays, filter_by_users
from earshot.operators.ranking import top_k_per_group
from earshot.operators.scans import NamedArrays, scan, persist_blocks, store_tiles
from earshot.operators.search import SearchConfig, find_top_k_matches, explode_matches
from earshot.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_lookup_table,
    repartition_for_parallelism,
    add_shard_column,
)
from earshot.operators.tiles import BLOCK_SIZE
from earshot.session import (
    materialize,
    materialize_all,
    run_concurrently,
    compute_task_count,
)

TRACKS_PER_SHARD = 20_000
FEWEST_ROWS_PER_LANE = 10_000
ROWS_PER_LANE = 250_000
DECIMALS = 9
REASONS_SCHEMA = "array<array<struct<because_track_id: string, contribution: double>>>"
EXPLANATION_SCHEMA = (
    "user_id string, track_id string, rank int, score double, "
    "because_track_id string, reason_rank int, contribution double"
)


def explain_recommendations(
    plays: DataFrame,
    users: DataFrame,
    track_vectors: DataFrame,
    rank: int,
    k: int = 20,
    n_reasons: int = 3,
    objective: LeastSquares = LeastSquares(),
) -> DataFrame:
    """Return each user's top ``k`` unheard tracks, each with the ``n_reasons`` played tracks that contribute most.

    The rows are ``(user_id, track_id, rank, score, because_track_id, reason_rank, contribution)``,
    with ties broken by track id. Long histories are processed in shards, and ``W`` is never shuffled.
    """
    tracks, heard = materialize_all(
        track_vectors.select("track_id", "features"),
        pair_plays(filter_by_users(plays, users)),
    )
    played = heard.filter("plays > 0")
    gram = gram_matrix(tracks, rank)
    user_vectors = (
        fold_in_users(played, tracks, gram, objective)
        .select("user_id", "features")
        .toDF("id", "features")
    )
    matches = find_top_k_matches(
        user_vectors,
        tracks.toDF("id", "features"),
        SearchConfig(k),
        heard.select(PAIR_COLUMNS).toDF("query", "id"),
    )
    recs = explode_matches(
        materialize(matches, drop_shuffles=True), "user_id", "track_id"
    )
    weighted_plays = played.select(
        *PAIR_COLUMNS, (objective.alpha * F.col("plays")).alias("boost")
    )
    heavy_users = broadcast_if_small(find_hot_keys(played, "user_id", TRACKS_PER_SHARD))

    recs_and_plays = recs.unionByName(weighted_plays, allowMissingColumns=True)
    short_explanations = _explain_short_histories(
        join_lookup_table(recs_and_plays, heavy_users, "user_id", "left_anti"),
        tracks,
        gram,
        n_reasons,
        objective,
    )
    if heavy_users.isEmpty():
        return short_explanations
    recs, weighted_plays = (
        join_lookup_table(df, heavy_users, "user_id", "left_semi")
        for df in (recs, weighted_plays)
    )
    sharded_plays = add_shard_column(
        weighted_plays, heavy_users, "track_id", TRACKS_PER_SHARD
    )
    return short_explanations.union(
        _explain_long_histories(recs, sharded_plays, tracks, gram, n_reasons, objective)
    )


def _explain_short_histories(
    recs_and_plays: DataFrame,
    tracks: DataFrame,
    gram: np.ndarray,
    n_reasons: int,
    objective: LeastSquares,
) -> DataFrame:
    """Partition recommended and played tracks by user, then stream the stored vectors through each partition."""
    spark = recs_and_plays.sparkSession
    n_rows, n_tracks = run_concurrently(spark, [recs_and_plays.count, tracks.count])
    n_lanes = compute_task_count(spark, n_rows, FEWEST_ROWS_PER_LANE, ROWS_PER_LANE)
    lanes = store_tiles(
        recs_and_plays.withColumn("tile", hash_bucket(n_lanes, "user_id")), n_lanes
    )
    blocks = persist_blocks(tracks, n_tracks, max(1, ceil(2 * n_tracks / BLOCK_SIZE)))
    return scan(
        spark,
        lanes,
        blocks,
        partial(_explain_partition, gram, n_reasons, objective),
        EXPLANATION_SCHEMA,
    )


def _explain_partition(
    gram: np.ndarray,
    n_reasons: int,
    objective: LeastSquares,
    lane: NamedArrays,
    blocks: Iterator[NamedArrays],
) -> pa.Table:
    track_ids = pc.unique(lane["track_id"])
    tracks = pa.concat_tables(
        pa.table(block).filter(pc.is_in(block["track_id"], track_ids))
        for block in blocks
    )
    matched_rows, vector_indices = join_indices(lane["track_id"], tracks["track_id"])
    rows = (
        pa.table(lane)
        .take(matched_rows)
        .append_column("place", pa.array(vector_indices))
    )
    rows = rows.sort_by([(key, "ascending") for key in PAIR_COLUMNS])
    vectors = to_matrix(tracks["features"], None)
    vector_indices = rows["place"].to_numpy()
    boosts = rows["boost"].to_numpy()
    user_indices = to_contiguous_array(rows["user_id"]).dictionary_encode().indices
    is_rec = rows["rank"].is_valid().to_numpy()

    index_chunks = [np.empty((3, 0), int)]
    contributions = [np.empty(0)]
    for user_rows in np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(user_indices)) + 1
    ):
        rec_rows = user_rows[is_rec[user_rows]]
        history_rows = user_rows[~is_rec[user_rows]]
        if not len(rec_rows):
            continue
        played_vectors = vectors[vector_indices[history_rows]].astype(np.float64)
        boost = boosts[history_rows]
        penalty = objective.penalties(np.array([len(history_rows)]))
        normal_matrix = (
            gram
            + (played_vectors.T * boost) @ played_vectors
            + penalty * np.eye(len(gram))
        )
        weighted_targets = np.ascontiguousarray(
            np.linalg.solve(normal_matrix, vectors[vector_indices[rec_rows]].T).T
        )
        top_indices, terms = _top_contributions(
            weighted_targets, played_vectors, boost, n_reasons
        )
        rec_idx, reason_idx = np.indices(top_indices.shape)
        index_chunks.append(
            np.stack(
                [rec_rows[rec_idx], history_rows[top_indices], reason_idx + 1]
            ).reshape(3, -1)
        )
        contributions.append(terms.ravel())
    explained_rows, reason_rows, reason_ranks = np.hstack(index_chunks)
    rec_columns = {
        name: rows[name].take(explained_rows)
        for name in (*PAIR_COLUMNS, "rank", "score")
    }
    reason_columns = {
        "because_track_id": rows["track_id"].take(reason_rows),
        "reason_rank": reason_ranks,
    }
    return pa.table(
        {**rec_columns, **reason_columns, "contribution": np.concatenate(contributions)}
    )


def _explain_long_histories(
    recs: DataFrame,
    sharded_plays: DataFrame,
    tracks: DataFrame,
    gram: np.ndarray,
    n_reasons: int,
    objective: LeastSquares,
) -> DataFrame:
    """Aggregate each user's normal equations across history shards, then merge each shard's top contributions."""
    rank = len(gram)
    user_recs = (
        join_lookup_table(recs, tracks, "track_id")
        .groupBy("user_id")
        .agg(
            collect_sorted_list(F.struct("track_id", "rank", "score"), "rank").alias(
                "picks"
            ),
            collect_sorted_list("features", "rank").alias("targets"),
        )
    )

    history_entry = F.struct("track_id", "boost", "features")
    grouped = repartition_for_parallelism(
        join_lookup_table(sharded_plays, tracks, "track_id"), "user_id", "shard"
    ).groupBy("user_id", "shard")
    shards = materialize(
        grouped.agg(collect_sorted_list(history_entry, "track_id").alias("history"))
    )
    gram_factors = (
        shards.withColumn(
            "root", F.arrow_udf(_compute_gram_factors, "array<double>")("history")
        )
        .groupBy("user_id")
        .agg(
            F.flatten(collect_sorted_list("root", "shard")).alias("roots"),
            F.sum(F.size("history")).alias("n_tracks"),
        )
    )

    def solve(
        stacked_factors: pa.Array, n_tracks: pa.Array, targets: pa.Array
    ) -> pa.Array:
        solutions = []
        for flat_factors, penalty, user_targets in zip(
            stacked_factors, objective.penalties(n_tracks.to_numpy()), targets
        ):
            factor = flat_factors.values.to_numpy().reshape(-1, rank)
            normal_matrix = gram + factor.T @ factor + penalty * np.eye(rank)
            solutions.append(
                np.linalg.solve(
                    normal_matrix, to_matrix(user_targets.values).T
                ).T.ravel()
            )
        return pa.array(solutions, pa.list_(pa.float64()))

    def compute_reasons(histories: pa.Array, weighted_targets: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.list_(
                pa.struct(
                    {"because_track_id": pa.string(), "contribution": pa.float64()}
                )
            )
        )
        targets = (
            flat_targets.values.to_numpy().reshape(-1, rank)
            for flat_targets in weighted_targets
        )
        return pa.array(
            [
                _compute_shard_reasons(history.values, matrix, n_reasons)
                for history, matrix in zip(histories, targets)
            ],
            result_type,
        )

    weighted_col = F.arrow_udf(solve, "array<double>")(
        "roots", "n_tracks", "targets"
    ).alias("weighted")
    joined = join_lookup_table(
        shards,
        user_recs.join(gram_factors, "user_id").select(
            "user_id", "picks", weighted_col
        ),
        "user_id",
    )
    with_reasons = joined.withColumn(
        "reasons", F.arrow_udf(compute_reasons, REASONS_SCHEMA)("history", "weighted")
    )
    per_rec = with_reasons.select("user_id", F.inline(F.arrays_zip("picks", "reasons")))
    candidates = per_rec.select(
        "user_id", "picks.*", F.inline("reasons")
    ).withColumnRenamed("rank", "place")
    top_reasons = top_k_per_group(
        candidates,
        PAIR_COLUMNS,
        [F.round("contribution", DECIMALS).desc(), "because_track_id"],
        n_reasons,
    )
    return top_reasons.selectExpr(
        *PAIR_COLUMNS,
        "place AS rank",
        "score",
        "because_track_id",
        "rank AS reason_rank",
        "contribution",
    )


def _compute_gram_factors(histories: pa.Array) -> pa.Array:
    """Return each shard's QR factor ``R``, at most square, where ``R'R`` is its term in the normal equations."""
    factors = []
    for history in (shard.values for shard in histories):
        scaled = (
            to_matrix(history.field("features"))
            * np.sqrt(history.field("boost"))[:, None]
        )
        factors.append(np.linalg.qr(scaled, mode="r").ravel())
    return pa.array(factors, pa.list_(pa.float64()))


def _compute_shard_reasons(
    history: pa.StructArray, targets: np.ndarray, n: int
) -> list[list[tuple[str, float]]]:
    """Return one shard's top ``n`` contributions for each recommended vector, already multiplied by ``W``."""
    boost = history.field("boost").to_numpy()
    track_ids = history.field("track_id").to_pylist()
    top_indices, terms = _top_contributions(
        targets, to_matrix(history.field("features")), boost, n
    )
    return [
        [(track_ids[idx], term) for idx, term in zip(indices, row)]
        for indices, row in zip(top_indices, terms)
    ]


def _top_contributions(
    targets: np.ndarray, played_vectors: np.ndarray, boost: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``played_vectors`` row indices and values of the top ``n`` contributions to each target's score."""
    terms = np.einsum("ik,jk->ij", targets, played_vectors) * (1 + boost)
    top_indices = np.argsort(-terms.round(DECIMALS), axis=1, kind="stable")[:, :n]
    return top_indices, np.take_along_axis(terms, top_indices, axis=1)
