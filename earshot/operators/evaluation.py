"""Evaluation of ranked lists against held-out plays.

``lists`` holds ``(user_id, tracks)`` and ``truth`` holds distinct ``(user_id, track_id)`` pairs. Either
may have grouping columns such as ``recommender`` or ``split_name``, given in ``by``. The ground truth
stays at one row per pair, so the metrics only collect the hit positions of one list per user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.lists import (
    average_precision,
    discounted_cumulative_gain,
    extract_array_field,
    coalesce_array,
    array_positions,
)
from earshot.operators.plays import PAIR_COLUMNS, get_distinct_pairs, filter_by_users
from earshot.operators.ranking import collect_ranked_lists
from earshot.operators.skew import flag_members, join_lookup_table
from earshot.session import materialize


def to_track_lists(submissions: DataFrame) -> DataFrame:
    """Replace the scored ``recommendations`` column with a ``tracks`` array of ids, preserving order."""
    tracks = extract_array_field("recommendations", "track_id")
    return submissions.withColumn("tracks", tracks).drop("recommendations")


def exclude_heard(
    lists: DataFrame, plays: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Remove from each list the tracks that its user has a play row for, preserving the order of the rest."""
    keys = [*by, "user_id"]
    exploded = lists.select(*keys, F.posexplode("tracks").alias("rank", "track_id"))
    unheard = exploded.join(
        get_distinct_pairs(filter_by_users(plays, lists)), PAIR_COLUMNS, "left_anti"
    )
    filtered_lists = lists.drop("tracks").join(
        collect_ranked_lists(unheard, *by), keys, "left"
    )
    return filtered_lists.withColumn("tracks", coalesce_array("tracks"))


def build_ground_truth_sets(truth: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each user's held-out tracks into a sorted array, as ``(*by, user_id, relevant)``.

    This is the format that MLlib's ``RankingEvaluator`` expects. The metrics here don't need it.
    """
    relevant = F.sort_array(F.collect_list("track_id")).alias("relevant")
    return truth.groupBy(*by, "user_id").agg(relevant)


def join_ground_truth(
    lists: DataFrame, truth: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Join each list with its user's ``relevant`` array.

    Held-out users without a list are dropped, or get an empty list if ``keep_unlisted`` is set.
    """
    selected_truth = truth if keep_unlisted else filter_by_users(truth, lists)
    joined = build_ground_truth_sets(selected_truth).join(lists, "user_id", "left")
    return joined.withColumn("tracks", coalesce_array("tracks"))


def collapse_unknown_ids(truth: DataFrame, *known_ids: DataFrame) -> DataFrame:
    """Replace ids not seen in training with null and deduplicate, merging them as encoding would.

    Each DataFrame in ``known_ids`` has one column of distinct ids, ``user_id`` or ``track_id``.
    """
    for ids in known_ids:
        (key,) = ids.columns
        flagged = flag_members(truth, ids, "_known")
        truth = flagged.withColumn(key, F.when(F.col("_known"), F.col(key))).drop(
            "_known"
        )
    return truth.distinct()


def find_first_positions(truth: DataFrame, lists: DataFrame) -> DataFrame:
    """Join each ground truth row to its user's lists and add the track's first ``position``, or null."""
    position = F.nullif(F.array_position("tracks", F.col("track_id")), F.lit(0))
    return (
        join_lookup_table(truth, lists, "user_id")
        .withColumn("position", position)
        .drop("tracks")
    )


def _aggregate_user_scores(
    truth_positions: DataFrame, hits: Column, by: Sequence[str]
) -> DataFrame:
    grouped = truth_positions.groupBy(*by, "user_id")
    user_hits = grouped.agg(
        F.count("*").alias("n_relevant"), F.sort_array(hits).alias("hits")
    )
    return user_hits.withColumn("ap", average_precision("hits", F.col("n_relevant")))


def score_positions(
    truth_positions: DataFrame, position: Column | str, by: Sequence[str]
) -> DataFrame:
    """Return ``(*by, user_id, n_relevant, hits, ap)`` from ground truth rows with precomputed list positions."""
    return _aggregate_user_scores(truth_positions, F.collect_list(position), by)


def score_lists(
    truth: DataFrame, lists: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, user_id, n_relevant, hits, ap)`` for every list of a held-out user.

    As in MLlib's ``RankingMetrics``, the full list is scored and a repeated track counts as another hit.
    """
    positions = array_positions(F.col("tracks"), F.col("track_id")).alias("positions")
    truth_positions = join_lookup_table(truth, lists, "user_id").select(
        *by, "user_id", positions
    )
    return _aggregate_user_scores(
        truth_positions, F.flatten(F.collect_list("positions")), by
    )


def score_distinct_lists(
    truth: DataFrame, lists: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``score_lists``, but count only a track's first occurrence as a hit, which is cheaper."""
    return score_positions(find_first_positions(truth, lists), "position", by)


def mean_ap(scores: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``n_users`` and ``mean_ap`` to every row of ``groups``, including those without scores."""
    combined = scores.select(*groups.columns, "ap").unionByName(
        groups, allowMissingColumns=True
    )
    return combined.groupBy(groups.columns).agg(
        F.count("ap").alias("n_users"), F.avg("ap").alias("mean_ap")
    )


def _cross_join_recommenders(
    lists: DataFrame, col_name: str, values: Sequence
) -> DataFrame:
    return (
        lists.select("recommender")
        .distinct()
        .withColumn(col_name, F.explode(F.lit(list(values))))
    )


def mean_average_precision(
    truth: DataFrame, lists: DataFrame, splits: Sequence[str]
) -> DataFrame:
    """Compute each recommender's mean average precision (MAP) on each split.

    ``map_scored`` excludes users without a list; ``map_all`` counts them as zero.
    """
    by = ["recommender", "split_name"]
    truth = materialize(truth)
    totals = score_lists(truth, lists, by).groupBy(by)
    totals = totals.agg(F.count("*").alias("n_scored"), F.sum("ap").alias("ap"))
    user_counts = truth.groupBy("split_name").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    report = _cross_join_recommenders(lists, "split_name", splits).join(
        totals, by, "left"
    )
    return (
        report.join(F.broadcast(user_counts), "split_name", "left")
        .fillna(0)
        .select(
            *by,
            "n_users",
            "n_scored",
            F.try_divide("ap", "n_scored").alias("map_scored"),
            F.try_divide("ap", "n_users").alias("map_all"),
        )
    )


def metrics_at_k(
    truth: DataFrame, lists: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute each recommender's mean precision, recall, NDCG and hit rate at each cutoff ``k``.

    Only the first occurrence of a track counts as a hit.
    """
    k = F.col("k")
    user_scores = score_distinct_lists(truth, lists, ["recommender"])
    hits_at_k = user_scores.withColumn("k", F.explode(F.lit(list(cutoffs)))).withColumn(
        "hits", F.filter("hits", lambda position: position <= k)
    )
    ideal_dcg = discounted_cumulative_gain(
        F.sequence(F.lit(1), F.least("n_relevant", k))
    )
    metrics = hits_at_k.groupBy("recommender", "k").agg(
        F.count("*").alias("n_users"),
        F.avg(F.size("hits") / k).alias("mean_precision"),
        F.avg(F.size("hits") / F.col("n_relevant")).alias("mean_recall"),
        F.avg(discounted_cumulative_gain("hits") / ideal_dcg).alias("mean_ndcg"),
        F.avg((F.size("hits") > 0).cast("double")).alias("hit_rate"),
    )
    report = _cross_join_recommenders(lists, "k", cutoffs).join(
        metrics, ["recommender", "k"], "left"
    )
    return report.fillna({"n_users": 0})
