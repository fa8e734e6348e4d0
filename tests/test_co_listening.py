import numpy as np

from earshot.operators import co_listening, scans
from earshot.operators.plays import listeners
from earshot.session import create_small_df
from tests.helpers import (
    assert_rows_equal,
    make_plays_df,
    collect_sorted_rows,
    stage_totals,
)


def brute_force_recommendations(interactions, k, n_similar):
    cooccurrence = interactions.T.astype(int) @ interactions
    similarity = np.floor(
        cooccurrence / np.sqrt(np.outer(*[cooccurrence.diagonal()] * 2)) * 1e9 + 0.5
    ) * (cooccurrence >= 2)
    np.fill_diagonal(similarity, 0)
    np.put_along_axis(
        similarity,
        np.argsort(-similarity, axis=1, kind="stable")[:, n_similar:],
        0,
        axis=1,
    )
    for user, scores in enumerate(interactions @ similarity * ~interactions):
        for rank, track in enumerate(np.argsort(-scores, kind="stable")[:k], start=1):
            if scores[track]:
                yield f"u{user:02}", f"t{track:02}", rank, scores[track] / 1e9


def test_matches_brute_force_with_skewed_histories_across_blocks(spark, monkeypatch):
    for name, value in {
        "LINKS_PER_LANE": 150,
        "LINKS_PER_BLOCK": 100,
        "PAIRS_PER_SHARD": 60,
    }.items():
        monkeypatch.setattr(co_listening, name, value)
    monkeypatch.setattr(scans, "BLOCKS_PER_SCAN", 2)
    interactions = np.random.default_rng(0).random((40, 50)) < 0.18
    interactions[0, :40] = True
    plays_df = make_plays_df(
        spark,
        [
            (f"u{user:02}", f"t{track:02}", 1)
            for user, track in np.argwhere(interactions)
        ],
    )
    assert_rows_equal(
        co_listening.recommend_by_co_listening(plays_df, listeners(plays_df), 7, 6),
        brute_force_recommendations(interactions, 7, 6),
    )


def test_track_pairs_are_not_shuffled(spark):
    interactions_df = create_small_df(
        spark, list(np.ndindex(4, 100)), "user bigint, track bigint"
    )
    with stage_totals(spark) as shuffle_metrics:
        assert collect_sorted_rows(co_listening.find_similar_tracks(interactions_df, 5))
    assert 0 < shuffle_metrics["rows"] < 3 * 400
