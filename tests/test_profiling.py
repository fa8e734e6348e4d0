import random
from collections import Counter, defaultdict

import pytest

from earshot.operators.components import find_listening_components
from earshot.queries import profiling
from tests.helpers import (
    assert_rows_equal,
    sum_plays_by_pair,
    make_plays_df,
    collect_sorted_rows,
    read_stored_rows,
)


def brute_force_components(rows):
    adjacency = defaultdict(set)
    for (user, track), plays in sum_plays_by_pair(rows).items():
        if plays > 0:
            adjacency["user", user].add(("track", track))
            adjacency["track", track].add(("user", user))
    unvisited = set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        unvisited -= component
        users = [node_id for node_type, node_id in component if node_type == "user"]
        yield from (
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        )


def test_approx_listener_counts_are_within_tolerance(spark, typical):
    plays_by_pair = sum_plays_by_pair(read_stored_rows(typical, "plays_train"))
    listener_counts = Counter(track for _, track in plays_by_pair)
    play_counts = Counter()
    for (_, track), count in plays_by_pair.items():
        play_counts[track] += count
    rows = collect_sorted_rows(profiling.approx_track_listeners(spark, typical))
    assert {track: total for track, total, _ in rows} == dict(play_counts)
    out_of_tolerance = [
        row
        for row in rows
        if abs(row[2] - listener_counts[row[0]]) > max(2, 0.1 * listener_counts[row[0]])
    ]
    assert len(out_of_tolerance) <= 0.005 * len(rows)


def test_approx_quantiles_have_bounded_rank_error(spark, typical, empty):
    plays_by_pair = sum_plays_by_pair(read_stored_rows(typical, "plays_train"))
    values_by_measure = {
        "pair_plays": sorted(plays_by_pair.values()),
        "user_tracks": sorted(Counter(user for user, _ in plays_by_pair).values()),
        "track_users": sorted(Counter(track for _, track in plays_by_pair).values()),
    }
    rows = collect_sorted_rows(profiling.approx_play_quantiles(spark, typical))
    assert len(rows) == 15
    for measure, pct, n, estimate in rows:
        assert n == len(values_by_measure[measure])
        ranks = (
            i
            for i, value in enumerate(values_by_measure[measure], start=1)
            if value == estimate
        )
        assert any(abs(rank - n * pct / 100) <= 0.001 * n + 1 for rank in ranks)
    assert [
        row[2:]
        for row in collect_sorted_rows(profiling.approx_play_quantiles(spark, empty))
    ] == [(0, None)] * 15


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_connected_components_match_breadth_first_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = brute_force_components(read_stored_rows(data_dir, "plays_train"))
    assert_rows_equal(profiling.listening_graph_components(spark, data_dir), expected)


def test_connected_components_handle_long_chains_and_ignore_non_positive_edges(spark):
    rng = random.Random(1)
    rows = [(f"c{i}", f"c{i + step}", 1) for i in range(2000) for step in (0, 1)]
    rows += [
        (f"u{rng.randrange(400)}", f"u{rng.randrange(400)}", rng.choice([1, 1, 0]))
        for _ in range(600)
    ]
    rows += [("c700", "c701", -1), ("alone", "own", 1)]
    assert_rows_equal(
        find_listening_components(make_plays_df(spark, rows)),
        brute_force_components(rows),
    )
