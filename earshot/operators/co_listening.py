"""Item-to-item recommendation: tracks are similar if they share listeners.

Interactions are distinct ``(user, track)`` pairs of integer indices. Similarities are fixed-point
integers (``points``), a billion for a cosine of 1, so that sums are exact in any order. Each neighbor
in ``awards`` is packed into one integer, with the similarity in the high bits and the inverted track
index in the low bits, so a descending sort ranks by similarity and breaks ties by track.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.operators.plays import get_distinct_pairs
from earshot.operators.ranking import add_row_numbers, top_k_per_group
from earshot.operators.scans import NamedArrays, scan, get_scan_task_count, store_tiles
from earshot.operators.skew import join_lookup_table
from earshot.operators.tiles import cogroup_tiles
from earshot.session import materialize, run_concurrently, compute_task_count

N_SIMILAR = 200
SIMILARITY_SCALE = 10**9
TRACK_BITS = 33
TRACK_MASK = 2**TRACK_BITS - 1
PAIRS_PER_SHARD = 1_000_000
PAIRS_PER_TASK = 20_000_000
FEWEST_LINKS_PER_LANE = 20_000
LINKS_PER_LANE = 500_000
LINKS_PER_BLOCK = 4_000_000
INT64_LIST_TYPE = pa.list_(pa.int64())


def recommend_by_co_listening(
    plays: DataFrame, users: DataFrame, k: int, n_similar: int = N_SIMILAR
) -> DataFrame:
    """Return the top ``k`` unheard tracks for each distinct user as ``(user_id, track_id, rank, score)``.

    Every track that a user has a row for adds its similarity to the scores of its ``n_similar``
    nearest neighbors. Play counts are ignored, and all ties are broken by track id.
    """
    materialize_df = partial(materialize, drop_shuffles=True)
    pairs = materialize_df(get_distinct_pairs(plays))
    track_index = add_row_numbers(
        pairs.select("track_id").distinct(), ["track_id"], "track"
    )
    user_index = add_row_numbers(
        pairs.groupBy("user_id").count(), [F.desc("count"), "user_id"], "user"
    )
    indexed_pairs = join_lookup_table(
        join_lookup_table(pairs, user_index, "user_id"), track_index, "track_id"
    )
    interactions = materialize_df(indexed_pairs.select("user", "track"))

    target_users = user_index.join(users, "user_id", "left_semi")
    is_long = (F.col("count") * n_similar > PAIRS_PER_SHARD).alias("is_long")
    heard = materialize_df(
        join_lookup_table(interactions, target_users.select("user", is_long), "user")
    )
    similar = materialize_df(find_similar_tracks(interactions, n_similar))
    row_counts = dict(heard.groupBy("is_long").count().collect())
    n_short_tasks, n_long_tasks = (
        compute_task_count(
            plays.sparkSession,
            row_counts.get(long_history, 0) * n_similar,
            PAIRS_PER_SHARD,
            PAIRS_PER_TASK,
        )
        for long_history in (False, True)
    )
    top_k = _rank_short_histories(
        heard.filter("NOT is_long"), similar, k, n_short_tasks
    )
    if True in row_counts:
        top_k = top_k.unionByName(
            _rank_long_histories(heard.filter("is_long"), similar, k, n_long_tasks)
        )
    decoded = join_lookup_table(
        join_lookup_table(top_k, track_index, "track"), target_users, "user"
    )
    return decoded.select(
        "user_id",
        "track_id",
        "rank",
        (F.col("points") / SIMILARITY_SCALE).alias("score"),
    )


def find_similar_tracks(interactions: DataFrame, n: int) -> DataFrame:
    """Return ``(track, awards)``: each track's ``n`` nearest neighbors by listener-set cosine, unordered.

    Track pairs are generated, counted and pruned within a task, so only interactions are shuffled.

    Similar tracks must share at least two listeners, which allows a lossless optimization. Pair
    generation skips a user who is the lowest-indexed listener of both tracks, and that user is added
    back to the counts of pairs generated by other users. With heavy users indexed first, an account
    that has played nearly everything therefore generates no pairs at all.
    """
    spark = interactions.sparkSession
    n_interactions = interactions.count()
    n_lanes = compute_task_count(
        spark, n_interactions, FEWEST_LINKS_PER_LANE, LINKS_PER_LANE
    )
    n_blocks = max(1, ceil(n_interactions / LINKS_PER_BLOCK))
    store_jobs = [
        partial(
            store_tiles,
            interactions.withColumn("tile", hash_bucket(n_tiles, "track")),
            n_tiles,
            partial(_index, by=by),
        )
        for n_tiles, by in ((n_lanes, "places"), (n_blocks, "keys"))
    ]
    schema = "track bigint, awards array<bigint>"
    n_scans = get_scan_task_count(n_blocks)
    neighbors = scan(
        spark,
        *run_concurrently(spark, store_jobs),
        partial(_find_nearest_tracks, n=n),
        schema,
        n_scans,
    )
    if n_scans == 1:
        return neighbors
    sorted_neighbors = F.sort_array(F.flatten(F.collect_list("awards")), asc=False)
    return neighbors.groupBy("track").agg(
        F.slice(sorted_neighbors, 1, n).alias("awards")
    )


def _rank_short_histories(
    heard: DataFrame, similar: DataFrame, k: int, n_tasks: int
) -> DataFrame:
    """Return ``(user, track, points, rank)``, ranking each user in one task. A task receives each neighbor list once."""
    bucketed = heard.select("user", "track", hash_bucket(n_tasks, "user").alias("tile"))
    tile_neighbors = join_lookup_table(
        bucketed.select("tile", "track").distinct(), similar, "track"
    )
    schema = "user bigint, track array<bigint>, points array<bigint>"
    lists = materialize(
        cogroup_tiles(
            bucketed, tile_neighbors, n_tasks, partial(_top_k_unheard, k=k), schema
        ),
        drop_shuffles=True,
    )
    exploded = lists.select("user", F.posexplode(F.arrays_zip("track", "points")))
    return exploded.select("user", "col.*", (F.col("pos") + 1).alias("rank"))


def _rank_long_histories(
    heard: DataFrame, similar: DataFrame, k: int, n_tasks: int
) -> DataFrame:
    """Return ``(user, track, points, rank)``, aggregating each user's scores across many tasks."""
    candidates = join_lookup_table(
        heard.repartition(n_tasks, "user", "track"), similar, "track"
    ).select("user", F.explode("awards"))
    track = F.bitwise_not("col").bitwiseAND(TRACK_MASK)
    similarity = F.shiftright("col", TRACK_BITS)
    scores = candidates.groupBy("user", track.alias("track")).agg(
        F.sum(similarity).alias("points")
    )
    unheard = scores.join(heard, ["user", "track"], "left_anti")
    return materialize(
        top_k_per_group(unheard, ["user"], [F.desc("points"), "track"], k),
        drop_shuffles=True,
    )


class _Index(NamedTuple):
    """An in-memory index of a subset of tracks and all their interactions."""

    tracks: np.ndarray
    listeners: np.ndarray
    patrons: np.ndarray
    places: np.ndarray  # Per interaction: the index of its track in tracks
    keys: (
        np.ndarray
    )  # Per interaction: 2 * user, plus 1 for the track's lowest-indexed listener (stored in patrons)

    @classmethod
    def of(cls, arrays: NamedArrays) -> "_Index":
        """Create an index from the Arrow arrays returned by ``_index``."""
        return cls(**{name: array.to_numpy() for name, array in arrays.items()})


def _index(rows: pa.Table, by: str) -> NamedArrays:
    """Build the arrays of an ``_Index``, with interactions sorted by ``"places"`` or ``"keys"``."""
    users = rows["user"].to_numpy().astype(np.int64)
    tracks, track_indices, listener_counts = np.unique(
        rows["track"].to_numpy(), return_inverse=True, return_counts=True
    )
    min_listeners = np.full(len(tracks), users.max())
    np.minimum.at(min_listeners, track_indices, users)
    interactions = {
        "places": track_indices.astype(np.int32),
        "keys": 2 * users + (users == min_listeners[track_indices]),
    }
    order = np.argsort(interactions[by])
    index = _Index(
        tracks.astype(np.int64),
        listener_counts,
        min_listeners,
        interactions["places"][order],
        interactions["keys"][order],
    )
    return {name: pa.array(values) for name, values in index._asdict().items()}


def _find_nearest_tracks(
    lane: NamedArrays, blocks: Iterator[NamedArrays], n: int
) -> pa.Table:
    left = _Index.of(lane)
    top_neighbors = [np.empty(0, np.int64)] * len(left.tracks)
    for right in map(_Index.of, blocks):
        for left_idx, right_idx, pair_counts in _count_cooccurrences(left, right):
            n_shared = pair_counts + (
                left.patrons[left_idx] == right.patrons[right_idx]
            )
            is_similar = (n_shared >= 2) & (
                left.tracks[left_idx] != right.tracks[right_idx]
            )
            left_idx = left_idx[is_similar]
            right_idx = right_idx[is_similar]
            cosine = n_shared[is_similar] / np.sqrt(
                left.listeners[left_idx] * right.listeners[right_idx]
            )
            scaled_cosine = np.floor(cosine * SIMILARITY_SCALE + 0.5).astype(np.int64)
            packed_neighbors = (scaled_cosine << TRACK_BITS) | (
                ~right.tracks[right_idx] & TRACK_MASK
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(left_idx, prepend=-1)), len(left_idx)]
            ):
                merged = np.concatenate(
                    [top_neighbors[left_idx[start]], packed_neighbors[start:end]]
                )
                top_neighbors[left_idx[start]] = (
                    merged if len(merged) <= n else -np.partition(-merged, n)[:n]
                )
    return pa.table(
        {"track": left.tracks, "awards": pa.array(top_neighbors, INT64_LIST_TYPE)}
    )


def _count_cooccurrences(
    left: _Index, right: _Index
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of track index pairs and shared listener counts, excluding the lowest-indexed listener of both."""
    match_starts = np.searchsorted(right.keys, left.keys & ~1)
    match_counts = np.searchsorted(right.keys, left.keys ^ 1, "right") - match_starts
    pair_offsets = np.cumsum(match_counts) - match_counts
    track_starts = np.cumsum(left.listeners) - left.listeners
    batch_starts = track_starts[
        np.unique(pair_offsets[track_starts] // PAIRS_PER_SHARD, return_index=True)[1]
    ]
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        shifts = np.repeat(
            match_starts[batch] - pair_offsets[batch] + pair_offsets[batch.start],
            match_counts[batch],
        )
        right_idx = right.places[shifts + np.arange(len(shifts))]
        left_bits = np.repeat(
            left.places[batch].astype(np.int64) << TRACK_BITS, match_counts[batch]
        )
        packed_pairs, pair_counts = np.unique(left_bits | right_idx, return_counts=True)
        yield packed_pairs >> TRACK_BITS, packed_pairs & TRACK_MASK, pair_counts


def _top_k_unheard(heard: pa.Table, similar: pa.Table, k: int) -> pa.Table:
    heard = heard.sort_by("user")
    no_neighbors = np.empty(0, np.int64)
    users, user_starts = np.unique(heard["user"].to_numpy(), return_index=True)
    neighbors_by_track = dict(
        zip(similar["track"].to_pylist(), similar["awards"].to_numpy())
    )
    columns = {"track": [], "points": []}
    for history in np.split(heard["track"].to_numpy(), user_starts)[1:]:
        packed_neighbors = np.concatenate(
            [neighbors_by_track.get(track, no_neighbors) for track in history.tolist()]
        )
        tracks, track_indices = np.unique(
            ~packed_neighbors & TRACK_MASK, return_inverse=True
        )
        scores = np.zeros(len(tracks), np.int64)
        np.add.at(scores, track_indices, packed_neighbors >> TRACK_BITS)
        unheard = np.flatnonzero(~np.isin(tracks, history, assume_unique=True))
        top_indices = unheard[np.argsort(-scores[unheard], kind="stable")[:k]]
        columns["track"].append(tracks[top_indices])
        columns["points"].append(scores[top_indices])
    return pa.table(
        {
            "user": users,
            **{
                name: pa.array(values, INT64_LIST_TYPE)
                for name, values in columns.items()
            },
        }
    )
