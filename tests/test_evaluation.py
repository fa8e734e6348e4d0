import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator

from earshot.operators import evaluation
from earshot.operators.bootstrap import bootstrap_difference_intervals
from earshot.queries.evaluation import (
    USER_AVERAGE_PRECISION_SQL,
    map_difference_interval,
)
from earshot.session import create_small_df
from tests.helpers import assert_rows_equal, collect_sorted_rows, run_sql

LISTS_SCHEMA = "user_id string, tracks array<string>"
GROUND_TRUTH_SCHEMA = "user_id string, track_id string"


def test_average_precision_matches_hand_computed_values(spark):
    cases = {
        "basic": ("abc", "ac", (1 + 2 / 3) / 2),
        "divided by the truth size": ("ab", "abcd", 0.5),
        "miss first": ("za", "ag", 0.25),
        "empty list": ("", "a", 0.0),
        "repeats hit again": ("aa", "a", 2.0),
        "null keeps its place": ([None, "a"], "a", 0.5),
    }
    lists_df = create_small_df(
        spark, [(name, list(case[0])) for name, case in cases.items()], LISTS_SCHEMA
    )
    truth_df = create_small_df(
        spark,
        [(name, track) for name, case in cases.items() for track in case[1]],
        GROUND_TRUTH_SCHEMA,
    )
    scores_df = evaluation.score_lists(truth_df, lists_df).select("user_id", "ap")
    assert_rows_equal(scores_df, [(name, case[2]) for name, case in cases.items()])


def test_metrics_match_mllib(spark):
    rng = np.random.default_rng(0)
    users = [str(user) for user in range(40)]
    track_lists = [
        rng.permutation(30)[: rng.integers(1, 20)].astype(str).tolist()
        for _ in range(80)
    ]
    lists_df = create_small_df(
        spark, list(zip(users, track_lists)), LISTS_SCHEMA
    ).selectExpr("*", "'r' AS recommender")
    truth_df = create_small_df(
        spark,
        [
            (user, track)
            for user, tracks in zip(users, track_lists[40:])
            for track in tracks
        ],
        GROUND_TRUTH_SCHEMA,
    )
    joined_df = evaluation.join_ground_truth(lists_df, truth_df).selectExpr(
        "tracks::array<double> AS prediction", "relevant::array<double> AS label"
    )
    metric_names = "meanAveragePrecision", "precisionAtK", "recallAtK", "ndcgAtK"
    mllib_metrics = [
        RankingEvaluator(metricName=name, k=10).evaluate(joined_df)
        for name in metric_names
    ]
    mean_ap = evaluation.score_lists(truth_df, lists_df).agg({"ap": "avg"}).first()[0]
    at_k = evaluation.metrics_at_k(truth_df, lists_df, [10]).first()
    assert [
        mean_ap,
        at_k.mean_precision,
        at_k.mean_recall,
        at_k.mean_ndcg,
    ] == pytest.approx(mllib_metrics)


def test_join_optionally_keeps_users_without_recommendations(spark):
    lists_df = create_small_df(spark, [("u", ["a"])], LISTS_SCHEMA)
    truth_df = create_small_df(spark, [("v", "a")], GROUND_TRUTH_SCHEMA)
    assert collect_sorted_rows(evaluation.join_ground_truth(lists_df, truth_df)) == []
    assert collect_sorted_rows(
        evaluation.join_ground_truth(lists_df, truth_df, keep_unlisted=True)
    ) == [("v", ["a"], [])]


@pytest.mark.parametrize("users_per_shard", [7, 1000])
def test_bootstrap_matches_numpy_resampling(spark, users_per_shard):
    rng = np.random.default_rng(0)
    scores = {"a": rng.exponential(size=200), "b": rng.random(200), "c": np.ones(1)}
    rows = [
        (name, str(user), ap)
        for name, user_scores in scores.items()
        for user, ap in enumerate(user_scores)
    ]
    scores_df = create_small_df(
        spark,
        [*rows, ("d", "other", 1.0)],
        "recommender string, user_id string, ap double",
    )
    a_vs_b, a_vs_c, _ = collect_sorted_rows(
        bootstrap_difference_intervals(scores_df, users_per_shard=users_per_shard)
    )
    differences = scores["a"] - scores["b"]
    expected_bounds = np.percentile(
        rng.choice(differences, (20_000, 200)).mean(axis=1), [2.5, 97.5]
    )
    assert a_vs_b[:4] == ("a", "b", 200, pytest.approx(differences.mean()))
    assert a_vs_b[4:] == pytest.approx(
        expected_bounds, abs=0.3 * differences.std() / 200**0.5
    )
    assert a_vs_c == ("a", "c", 1, *[pytest.approx(scores["a"][0] - 1)] * 3)


def test_confidence_intervals_contain_exact_differences(spark, awkward):
    reference_sql = f"""
        WITH scores AS ({USER_AVERAGE_PRECISION_SQL})
        SELECT a.recommender AS one, b.recommender AS other, count(*), avg(a.ap - b.ap)
        FROM scores a JOIN scores b USING (user_id) WHERE one < other GROUP BY ALL"""
    rows = collect_sorted_rows(map_difference_interval(spark, awkward))
    assert [row[:4] for row in rows] == [
        pytest.approx(row)
        for row in collect_sorted_rows(run_sql(awkward, reference_sql))
    ]
    assert all(lower < difference < upper for *_, difference, lower, upper in rows)
