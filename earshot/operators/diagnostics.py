"""Recommender diagnostics: metrics by segment, popularity bias and cold-start analysis.

``lists`` holds ``(recommender, user_id, tracks)`` and ``truth`` holds distinct held-out pairs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.evaluation import find_first_positions, score_lists
from earshot.operators.plays import (
    PAIR_COLUMNS,
    get_distinct_pairs,
    listeners,
    get_played_tracks,
    filter_by_users,
)
from earshot.operators.popularity import (
    top_tracks,
    compute_track_scores,
    with_pool_rank,
)
from earshot.operators.skew import flag_members, join_lookup_table
from earshot.session import materialize

# Minimum number of distinct training tracks for a user to fall in each activity band.
ACTIVITY_BANDS = {"none": 0, "light": 1, "medium": 10, "heavy": 100}


def map_by_activity(
    truth: DataFrame,
    lists: DataFrame,
    plays: DataFrame,
    bands: Mapping[str, int] = ACTIVITY_BANDS,
) -> DataFrame:
    """Return MAP by user history length as ``(recommender, band, n_users, mean_ap)``."""
    history_sizes = (
        get_distinct_pairs(filter_by_users(plays, lists)).groupBy("user_id").count()
    )
    n_tracks = F.coalesce("count", F.lit(0))
    bands_desc = sorted(bands, key=bands.get, reverse=True)
    band = F.coalesce(*(F.when(n_tracks >= bands[name], name) for name in bands_desc))
    scores = score_lists(truth, lists, ["recommender"]).join(
        history_sizes, "user_id", "left"
    )
    return scores.groupBy("recommender", band.alias("band")).agg(
        F.count("*").alias("n_users"), F.avg("ap").alias("mean_ap")
    )


def compute_recall_by_genre(
    truth: DataFrame, lists: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return ``(recommender, genre, n_targets, n_found, recall)`` over the users that have a list."""
    truth_positions = find_first_positions(
        join_lookup_table(truth, tags, "track_id"), lists
    )
    counts = truth_positions.groupBy("recommender", "genre").agg(
        F.count("*").alias("n_targets"), F.count("position").alias("n_found")
    )
    return counts.withColumn("recall", F.col("n_found") / F.col("n_targets"))


def compute_popularity_bias(
    lists: DataFrame, plays: DataFrame, head_size: int
) -> DataFrame:
    """Return catalog concentration metrics as ``(recommender, n_lists, coverage, head_share, gini)``.

    A track's exposure is the number of lists that contain it. The Gini coefficient needs the tracks
    ordered by exposure, but tracks with equal exposure can be grouped, so only each
    recommender's distinct exposure values are sorted.
    """
    scores = materialize(compute_track_scores(plays))
    n_tracks = float(scores.count())
    catalog = with_pool_rank(scores.select("track_id"), top_tracks(scores, head_size))
    exploded = lists.select(
        "recommender", F.explode(F.array_distinct("tracks")).alias("track_id")
    )
    exposures = exploded.groupBy("recommender", "track_id").agg(
        F.count("*").alias("exposure")
    )
    histogram = (
        exposures.join(catalog, "track_id")
        .groupBy("recommender", "exposure")
        .agg(F.count("*").alias("n"), F.count("rank").alias("n_head"))
    )
    n, exposure = F.col("n"), F.col("exposure")
    cumulative_count = F.sum(n).over(
        Window.partitionBy("recommender").orderBy(F.desc("exposure"))
    )
    metrics = (
        histogram.withColumn("lean", n_tracks - 2 * cumulative_count + n)
        .groupBy("recommender")
        .agg(
            F.sum(n).alias("n_reached"),
            (F.sum(F.col("n_head") * exposure) / F.sum(n * exposure)).alias(
                "head_share"
            ),
            (
                F.sum(F.col("lean") * n * exposure) / F.sum(n * exposure) / n_tracks
            ).alias("gini"),
        )
    )
    coverage = F.try_divide(F.coalesce("n_reached", F.lit(0)), F.lit(n_tracks)).alias(
        "coverage"
    )
    list_counts = lists.groupBy("recommender").agg(F.count("*").alias("n_lists"))
    report = list_counts.join(metrics, "recommender", "left")
    return report.select("recommender", "n_lists", coverage, "head_share", "gini")


def build_cold_start_report(truth: DataFrame, plays: DataFrame) -> DataFrame:
    """Count held-out pairs by cold-start status as ``(split_name, status, n_pairs, n_users, n_tracks, share)``."""
    truth = materialize(truth)
    histories = materialize(get_distinct_pairs(filter_by_users(plays, truth)))
    flagged = flag_members(truth, listeners(histories), "knows_user")
    flagged = flag_members(flagged, get_played_tracks(plays), "knows_track")
    flagged = flagged.join(
        histories.withColumn("heard", F.lit(True)), PAIR_COLUMNS, "left"
    )
    status = (
        F.when(~F.col("knows_user") & ~F.col("knows_track"), "both_unknown")
        .when(~F.col("knows_user"), "unknown_user")
        .when(~F.col("knows_track"), "unknown_track")
        .when(F.col("heard"), "already_heard")
        .otherwise("reachable")
    )
    counts = flagged.groupBy("split_name", status.alias("status")).agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("track_id").alias("n_tracks"),
    )
    split_total = F.sum("n_pairs").over(Window.partitionBy("split_name"))
    return counts.withColumn("share", F.col("n_pairs") / split_total)
