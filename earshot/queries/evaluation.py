"""Evaluation metrics and diagnostics for submitted recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import diagnostics, evaluation
from earshot.operators.bootstrap import bootstrap_difference_intervals
from earshot.operators.plays import get_distinct_pairs, get_holdout_pairs
from earshot.operators.popularity import LIST_LENGTH
from earshot.operators.ranking import compute_ranked_prefixes
from earshot.queries import sql
from earshot.sources.dataset import Dataset
from earshot.sources.schemas import HOLDOUTS

_SCORED_LISTS_CTE = f"""{sql.HOLDOUT_CTE}, {sql.LISTS_CTE},
targets AS (SELECT recommender, held.* FROM held JOIN lists USING (user_id)),
{sql.build_average_precision_cte(
    "targets", "list_entries", "recommender, split_name, user_id", "recommender, user_id, track_id"
)}"""


def _load_submitted_lists(data: Dataset) -> DataFrame:
    return evaluation.to_track_lists(data.table("submitted_lists"))


def _load_test_ground_truth(data: Dataset) -> DataFrame:
    return get_distinct_pairs(data.plays("test"))


def _load_holdout_ground_truth(data: Dataset) -> DataFrame:
    return get_holdout_pairs(data.holdouts()).distinct()


def ground_truth_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the set of held-out tracks for each user in each holdout split."""
    ground_truth_df = evaluation.build_ground_truth_sets(
        _load_holdout_ground_truth(Dataset(spark, folder)), ["split_name"]
    )
    return ground_truth_df.withColumn("n_relevant", F.size("relevant").cast("bigint"))


TRUTH_SETS_SQL = f"""
WITH {sql.HOLDOUT_CTE}
SELECT split_name, user_id, list(track_id ORDER BY track_id) AS relevant, count(*) AS n_relevant
FROM held GROUP BY ALL"""


def pair_lists_with_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Join each recommendation list to its user's test tracks, as input for ranking metrics."""
    data = Dataset(spark, folder)
    joined_df = evaluation.join_ground_truth(
        _load_submitted_lists(data), _load_test_ground_truth(data)
    )
    return joined_df.select("recommender", "user_id", "tracks", "relevant")


LISTS_WITH_TRUTH_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.LISTS_CTE}
SELECT recommender, user_id, tracks, list(track_id ORDER BY track_id) AS relevant
FROM lists JOIN held USING (user_id) WHERE split_name = 'test' GROUP BY ALL"""


def unheard_submitted_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each user's training tracks from the submitted lists so all are scored consistently."""
    data = Dataset(spark, folder)
    return evaluation.exclude_heard(
        _load_submitted_lists(data), data.plays("train"), ["recommender"]
    )


UNHEARD_LISTS_SQL = f"""
WITH {sql.TRAIN_CTE}, {sql.LISTS_CTE},
histories AS (SELECT user_id, list(track_id) AS heard FROM train GROUP BY user_id)
SELECT recommender, user_id, [t FOR t IN tracks IF list_contains(heard, t) IS NOT true] AS tracks
FROM lists LEFT JOIN histories USING (user_id)"""


def running_list_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each list's entries by rating and collect the prefix of tracks rated at least as high."""
    lists_df = Dataset(spark, folder).table("submitted_lists")
    return compute_ranked_prefixes(lists_df, ["recommender", "user_id"])


LIST_PREFIXES_SQL = """
WITH entries AS (
    SELECT recommender, user_id, generate_subscripts(recommendations, 1)::INT AS pos,
           unnest(recommendations, recursive := true)
    FROM submitted_lists)
SELECT *, rank() OVER by_rating::INT AS rank,
       list(track_id ORDER BY rating DESC, track_id) OVER by_rating AS prefix
FROM entries WHERE track_id IS NOT NULL AND NOT isnan(rating)
WINDOW by_rating AS (PARTITION BY recommender, user_id ORDER BY rating DESC)"""


def user_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average precision of each submitted list against its user's test tracks."""
    data = Dataset(spark, folder)
    scores_df = evaluation.score_lists(
        _load_test_ground_truth(data), _load_submitted_lists(data), ["recommender"]
    )
    n_hits = F.size("hits").cast("bigint").alias("n_hits")
    return scores_df.select("recommender", "user_id", "n_relevant", n_hits, "ap")


USER_AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED_LISTS_CTE} SELECT * EXCLUDE (split_name) FROM aps WHERE split_name = 'test'"""


def mean_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommender's MAP per holdout split, including and excluding users with no list."""
    data = Dataset(spark, folder)
    return evaluation.mean_average_precision(
        _load_holdout_ground_truth(data), _load_submitted_lists(data), HOLDOUTS
    )


MEAN_AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED_LISTS_CTE},
sizes AS (
    SELECT split_name, count(DISTINCT user_id) AS n_users
    FROM (VALUES ('validation'), ('test')) splits(split_name)
    LEFT JOIN held USING (split_name) GROUP BY ALL)
SELECT recommender, split_name, n_users, count(ap) AS n_scored, avg(ap) AS map_scored,
       coalesce(sum(ap), 0) / nullif(n_users, 0) AS map_all
FROM (SELECT DISTINCT recommender, sizes.* FROM lists, sizes)
LEFT JOIN aps USING (recommender, split_name) GROUP BY recommender, split_name, n_users"""


def ranking_metrics_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Report each recommender's precision, recall, NDCG and hit rate at k = 10, 100 and 500."""
    data = Dataset(spark, folder)
    return evaluation.metrics_at_k(
        _load_test_ground_truth(data), _load_submitted_lists(data), (10, 100, 500)
    )


METRICS_AT_K_SQL = f"""
WITH {_SCORED_LISTS_CTE},
cutoffs(k) AS (VALUES (10), (100), (500)),
firsts AS (
    SELECT recommender, user_id, track_id, min(pos) AS pos
    FROM targets LEFT JOIN list_entries USING (recommender, user_id, track_id)
    WHERE split_name = 'test' GROUP BY ALL),
users AS (
    SELECT recommender, k, count(*) AS t, count(*) FILTER (pos <= k) AS h,
           coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= k), 0) AS gain
    FROM firsts, cutoffs GROUP BY recommender, k, user_id)
SELECT recommender, k, count(t) AS n_users, avg(h / k) AS mean_precision, avg(h / t) AS mean_recall,
       avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(t, k))])) AS mean_ndcg,
       avg((h > 0)::INT) AS hit_rate
FROM (SELECT DISTINCT recommender, k FROM lists, cutoffs)
LEFT JOIN users USING (recommender, k) GROUP BY ALL"""


def map_by_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommender's test MAP, with users bucketed by training history length."""
    data = Dataset(spark, folder)
    return diagnostics.map_by_activity(
        _load_test_ground_truth(data), _load_submitted_lists(data), data.plays("train")
    )


SCORES_BY_ACTIVITY_SQL = f"""
WITH {sql.TRAIN_CTE}, {_SCORED_LISTS_CTE}
SELECT recommender,
       CASE WHEN n >= 100 THEN 'heavy' WHEN n >= 10 THEN 'medium' WHEN n >= 1 THEN 'light'
            ELSE 'none' END AS band,
       count(*) AS n_users, avg(ap) AS mean_ap
FROM aps LEFT JOIN (SELECT user_id, count(*) AS n FROM pairs GROUP BY ALL) USING (user_id)
WHERE split_name = 'test' GROUP BY ALL"""


def recall_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommender's test recall per genre."""
    data = Dataset(spark, folder)
    return diagnostics.compute_recall_by_genre(
        _load_test_ground_truth(data), _load_submitted_lists(data), data.tags()
    )


GENRE_RECALL_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.LISTS_CTE}, {sql.TAGS_CTE}
SELECT recommender, genre, count(*) AS n_targets,
       count(*) FILTER (list_contains(tracks, track_id)) AS n_found, n_found / n_targets AS recall
FROM held JOIN lists USING (user_id) JOIN tags USING (track_id)
WHERE split_name = 'test' GROUP BY recommender, genre"""


def list_popularity_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each recommender's catalog coverage and popularity bias (head share and Gini index)."""
    data = Dataset(spark, folder)
    return diagnostics.compute_popularity_bias(
        _load_submitted_lists(data), data.plays("train"), LIST_LENGTH
    )


POPULARITY_BIAS_SQL = f"""
WITH {sql.TRAIN_CTE}, {sql.LISTS_CTE},
sizes AS (SELECT recommender, count(*) AS n_lists FROM lists GROUP BY ALL),
exposures AS (
    SELECT recommender, place, count(DISTINCT user_id) AS e,
           row_number() OVER (PARTITION BY recommender ORDER BY count(DISTINCT user_id)) AS i,
           count(*) OVER (PARTITION BY recommender) AS n
    FROM (SELECT * FROM sizes, chart) LEFT JOIN list_entries USING (recommender, track_id)
    GROUP BY recommender, place)
SELECT recommender, n_lists, avg((e > 0)::INT) AS coverage,
       sum(if(place <= 500, e, 0)) / nullif(sum(e), 0) AS head_share,
       sum((2 * i - n - 1) * e) / nullif(sum(n * e), 0) AS gini
FROM sizes LEFT JOIN exposures USING (recommender) GROUP BY ALL"""


def holdout_cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count held-out pairs by status: unknown user and/or track, already heard, or reachable."""
    data = Dataset(spark, folder)
    return diagnostics.build_cold_start_report(
        _load_holdout_ground_truth(data), data.plays("train")
    )


COLD_START_SQL = f"""
WITH {sql.TRAIN_CTE}, {sql.HOLDOUT_CTE},
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS knows_user,
           track_id IN (SELECT track_id FROM train) AS knows_track
    FROM held LEFT JOIN pairs USING (user_id, track_id))
SELECT split_name,
       CASE WHEN NOT knows_user AND NOT knows_track THEN 'both_unknown'
            WHEN NOT knows_user THEN 'unknown_user' WHEN NOT knows_track THEN 'unknown_track'
            WHEN plays IS NOT NULL THEN 'already_heard' ELSE 'reachable' END AS status,
       count(*) AS n_pairs, count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks,
       count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share
FROM flagged GROUP BY split_name, status"""


def map_difference_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% paired bootstrap confidence intervals for MAP differences between recommenders."""
    return bootstrap_difference_intervals(user_average_precision(spark, folder))
