import random

import pytest

from earshot.operators import popularity
from earshot.operators.ranking import collect_ranked_lists
from earshot.plans import publishing
from earshot.session import create_small_df
from earshot.sources.dataset import Dataset
from earshot.sources.readers import SplitPaths
from tests.helpers import assert_rows_equal, make_plays_df, collect_sorted_rows

# Ranked by total play count: d, a, then b and c (tied).
TRAIN = [("u1", "a", 5), ("u1", "b", 3), ("u2", "a", 4), ("u2", "c", 2)]
TRAIN += [("u3", "b", 2), ("u3", "c", 3), ("u3", "d", 20)]
HOLDOUT = [
    ("u1", "c", 1),
    ("u1", "x", 1),
    ("u1", "y", 1),
    ("u2", "b", 1),
    ("u8", "d", 1),
    ("u9", "c", 1),
]


@pytest.fixture(scope="module")
def splits(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("splits")
    make_plays_df(spark, TRAIN).write.parquet(f"{data_dir}/train")
    make_plays_df(spark, HOLDOUT).write.parquet(f"{data_dir}/holdout")
    return SplitPaths(f"{data_dir}/train", f"{data_dir}/holdout", f"{data_dir}/holdout")


def make_users_df(spark, user_ids):
    return create_small_df(
        spark, [(user_id,) for user_id in user_ids], "user_id string"
    )


@pytest.mark.parametrize(("keep_ties", "newcomer"), [(True, "dabc"), (False, "dab")])
def test_tie_handling_at_top_k_cutoff(spark, keep_ties, newcomer):
    users_df = make_users_df(spark, ["u1", "u8"])
    plays_df = make_plays_df(spark, TRAIN)
    recommendations_df = popularity.recommend_popular_unseen(
        users_df, plays_df, k=3, pool_size=4, keep_ties=keep_ties
    )
    assert collect_sorted_rows(collect_ranked_lists(recommendations_df)) == [
        ("u1", ["d", "c"]),
        ("u8", list(newcomer)),
    ]


@pytest.mark.parametrize("k", [1, 4])
def test_finds_top_unheard_tracks_at_any_rank(spark, k):
    rng = random.Random(k)
    ranked_tracks = [f"t{rank}" for rank in range(101)]
    histories = {f"random{n}": set(rng.sample(ranked_tracks, n)) for n in range(102)}
    histories |= {f"top{n}": set(ranked_tracks[:n]) for n in range(102)}
    plays_df = make_plays_df(
        spark,
        [(user, track, 0) for user, history in histories.items() for track in history],
    )
    ranks_df = create_small_df(
        spark, list(zip(ranked_tracks, range(101))), "track_id string, place bigint"
    )
    unheard_by_user = {
        user: [track for track in ranked_tracks if track not in history][:k]
        for user, history in histories.items()
    }
    expected = [
        (user, tracks, ranked_tracks.index(tracks[-1]) + 1 if tracks else None)
        for user, tracks in unheard_by_user.items()
    ]
    assert_rows_equal(
        popularity.add_top_unheard_tracks(
            make_users_df(spark, histories), plays_df, ranks_df, k
        ),
        expected,
    )


def test_new_snapshot_replaces_previous_only_when_complete(
    spark, tiny, splits, tmp_path
):
    table = publishing.get_published_lists_table(spark, str(tmp_path))
    table.replace(create_small_df(spark, [("gone", "model", ["a"])], table.schema))
    (tmp_path / "0000000001-snapshot").mkdir()
    assert collect_sorted_rows(table.read()) == [("gone", "model", ["a"])]
    publishing.publish_recommendations(
        spark, splits, Dataset(spark, tiny).model(), str(tmp_path), k=1
    )
    expected = {"u1": "d", "u2": "d", "u3": "a", "u8": "d", "u9": "d"}
    assert collect_sorted_rows(table.read()) == [
        (user, "popularity", [track]) for user, track in expected.items()
    ]
