"""Popularity baselines: recommend the most-played tracks, optionally excluding those already heard.

A *pool* is the bounded table ``(track_id, score, rank)`` returned by ``top_tracks``; it is the
only table broadcast here. A *chart* ranks every track and is unbounded in size. Users are never
cross joined with tracks and then filtered: each list is sliced from one shared array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.functions.lists import coalesce_array, collect_sorted_list
from earshot.operators.plays import has_ids, pair_plays, filter_by_users, total_plays
from earshot.operators.ranking import add_row_numbers, top_k_per_group, top_n
from earshot.operators.skew import (
    flag_members,
    join_lookup_table,
    repartition_for_parallelism,
)
from earshot.session import materialize

LIST_LENGTH = 500
POOL_SIZE = 1000
MAX_POOL_SIZE = 100_000


def compute_track_scores(plays: DataFrame) -> DataFrame:
    """Return ``(track_id, score)``, where the score is the total play count, not the listener count."""
    return plays.filter(has_ids()).groupBy("track_id").agg(total_plays().alias("score"))


def compute_popularity_signals(plays: DataFrame, damping: float = 100) -> DataFrame:
    """Compute three popularity metrics per track: ``(track_id, plays, listeners, damped_mean)``."""
    pairs_by_track = pair_plays(plays).groupBy("track_id")
    track_stats = pairs_by_track.agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners")
    )
    return track_stats.withColumn(
        "damped_mean", F.col("plays") / (F.col("listeners") + damping)
    )


def top_tracks(scores: DataFrame, n: int) -> DataFrame:
    """Return the pool of the top ``n`` tracks by descending score, breaking ties by track id."""
    if not 0 < n <= MAX_POOL_SIZE:
        raise ValueError(
            f"A pool is broadcast, so it must hold 1 to {MAX_POOL_SIZE} tracks, not {n}"
        )
    return top_n(scores, "score", "track_id", n)


def with_tie_rank(pool: DataFrame) -> DataFrame:
    """Add ``tie_rank``, the minimum rank among pool tracks with the same score."""
    return pool.withColumn("tie_rank", F.min("rank").over(Window.partitionBy("score")))


def pool_to_array(pool: DataFrame, column: str) -> Column:
    """Return a scalar subquery that collects a pool column into an array in rank order."""
    return pool.agg(collect_sorted_list(column, "rank")).scalar()


def recommend_popular(users: DataFrame, pool: DataFrame) -> DataFrame:
    """Recommend the entire pool to every user as ``tracks``, including tracks already heard."""
    return users.withColumn("tracks", pool_to_array(pool, "track_id"))


def with_pool_rank(df: DataFrame, pool: DataFrame) -> DataFrame:
    """Add the pool's rank columns for each row's track, or null if the track is not in the pool."""
    return df.join(F.broadcast(pool.drop("score")), "track_id", "left")


def collect_heard_pool_tracks(
    plays: DataFrame, pool: DataFrame, column: str
) -> DataFrame:
    """Return ``(user_id, heard)`` for every listener, collecting ``column`` over the pool tracks in their history."""
    ranked_plays = with_pool_rank(plays.filter(has_ids()), pool)
    return ranked_plays.groupBy("user_id").agg(
        F.collect_set(F.when(F.col("rank").isNotNull(), F.col(column))).alias("heard")
    )


def rank_among_unheard(rank_col: str) -> Column:
    """Return the pool rank minus the number of better ranks in the row's ``heard`` array."""
    return F.col(rank_col) - F.size(
        F.filter(
            coalesce_array("heard"), lambda heard_rank: heard_rank < F.col(rank_col)
        )
    )


def recommend_popular_unseen(
    users: DataFrame, plays: DataFrame, k: int, pool_size: int, keep_ties: bool = True
) -> DataFrame:
    """Return each user's top ``k`` unheard pool tracks as ``(user_id, track_id, score, rank)``.

    With ``keep_ties``, tracks with equal scores share a rank, and ties at the cutoff make a list
    longer than ``k``. A user who has heard most of the pool gets a shorter list.
    """
    pool = materialize(
        with_tie_rank(top_tracks(compute_track_scores(plays), pool_size))
    )
    heard_ranks = collect_heard_pool_tracks(filter_by_users(plays, users), pool, "rank")
    histories = repartition_for_parallelism(
        users.join(heard_ranks, "user_id", "left"), "user_id"
    )
    # A list cannot extend past the last track tied with pool rank (k + number of heard tracks).
    tie_end_ranks = pool_to_array(
        pool.withColumn("end", F.max("rank").over(Window.partitionBy("score"))), "end"
    )
    max_rank = F.array_max(
        F.slice(tie_end_ranks, 1, k + F.size(coalesce_array("heard")))
    )
    unheard_rank = F.explode(
        F.array_except(F.sequence(F.lit(1), max_rank), coalesce_array("heard"))
    )
    candidates = histories.withColumn("rank", unheard_rank).join(
        F.broadcast(pool), "rank"
    )
    rank = rank_among_unheard("tie_rank" if keep_ties else "rank").alias("rank")
    return candidates.select("user_id", "track_id", "score", rank).filter(
        F.col("rank") <= k
    )


def locate_in_unseen_lists(
    holdout: DataFrame, plays: DataFrame, k: int, pool_size: int, keep_ties: bool = True
) -> DataFrame:
    """Return the distinct holdout pairs with their ``position`` in the ``recommend_popular_unseen`` list.

    The lists are never built: a position is the pool rank minus the number of heard tracks ranked
    above it. User and track ids missing from ``plays`` are set to null before deduplication, and
    users whose list would be empty are dropped.
    """
    scores = materialize(compute_track_scores(plays))
    pool = with_tie_rank(top_tracks(scores, pool_size))
    heard_ranks = collect_heard_pool_tracks(
        filter_by_users(plays, holdout), pool, "rank"
    )
    pairs = flag_members(
        with_pool_rank(holdout, pool), scores.select("track_id"), "known"
    )
    pairs = join_lookup_table(pairs, heard_ranks, "user_id", "left")

    has_recommendations = (
        F.size(coalesce_array("heard")) < pool.agg(F.count("*")).scalar()
    )
    is_candidate = F.col("rank").isNotNull() & ~F.array_contains(
        coalesce_array("heard"), F.col("rank")
    )
    is_in_top_k = rank_among_unheard("tie_rank" if keep_ties else "rank") <= k
    positions = pairs.filter(has_recommendations).withColumns(
        {
            "user_id": F.when(F.col("heard").isNotNull(), F.col("user_id")),
            "track_id": F.when(F.col("known"), F.col("track_id")),
            "position": F.when(is_candidate & is_in_top_k, rank_among_unheard("rank")),
        }
    )
    return positions.select(*holdout.columns, "position").distinct()


def rank_all_tracks(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, track_id, place)``, ranking each group's tracks from 0 by descending score, then track id."""
    numbered = add_row_numbers(scores, [*by, F.desc("score"), "track_id"], "place")
    if not by:
        return numbered.select("track_id", "place")
    group_offsets = numbered.groupBy(*by).agg(F.min("place").alias("start"))
    group_position = (F.col("place") - F.col("start")).alias("place")
    return join_lookup_table(numbered, group_offsets, by).select(
        *by, "track_id", group_position
    )


def add_top_unheard_tracks(
    users: DataFrame, plays: DataFrame, chart: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each user's top ``k`` unheard ``tracks``, searching the entire chart if necessary.

    ``depth`` is the 1-based chart position of the last track. With ``by``, each user is matched
    to the chart of their own group.

    The chart and the histories are split into pages of ``2k`` positions, which bounds the size of
    every aggregation group. Nearly every list fits in the first page, so that page is salted with
    one replica per core. Only the remaining lists are shuffled to concatenate their pages.
    """
    page_size = 2 * k
    n_salts = users.sparkSession.sparkContext.defaultParallelism
    paged_chart = chart.withColumn("page", F.floor(F.col("place") / page_size))
    histories = join_lookup_table(
        plays.filter(has_ids()), users.select("user_id", *by), "user_id"
    )
    heard_by_page = join_lookup_table(
        histories, paged_chart, [*by, "track_id"]
    ).groupBy("user_id", "page")
    user_pages = _add_required_pages(
        users,
        materialize(heard_by_page.agg(F.collect_set("track_id").alias("heard"))),
        k,
    )

    salt_count = F.when(F.col("page") == 0, n_salts).otherwise(1)
    pages = paged_chart.groupBy(*by, "page").agg(
        collect_sorted_list("track_id", "place").alias("content")
    )
    joined = join_lookup_table(
        user_pages.withColumn("copy", hash_bucket(salt_count, "user_id")),
        pages.withColumn("copy", F.explode(F.sequence(F.lit(0), salt_count - 1))),
        [*by, "page", "copy"],
        "left",
    )
    candidates = F.slice(coalesce_array("content"), 1, F.col("room") + F.size("heard"))
    joined = joined.withColumn(
        "free", F.slice(F.array_except(candidates, "heard"), 1, F.col("room"))
    )
    last_position = F.array_position("content", F.try_element_at("free", F.lit(-1)))
    fits_first_page = (F.col("page") == 0) & (F.size("heard") <= k)
    merged_lists = (
        joined.filter(~fits_first_page)
        .groupBy(*users.columns)
        .agg(
            F.flatten(collect_sorted_list("free", "page")).alias("tracks"),
            F.max(F.col("page") * page_size + last_position).alias("depth"),
        )
    )
    return merged_lists.union(
        joined.filter(fits_first_page).select(*users.columns, "free", last_position)
    )


def _add_required_pages(
    users: DataFrame, heard_by_page: DataFrame, k: int
) -> DataFrame:
    """Return a row per user and required ``page``, with its ``heard`` tracks and the remaining list slots (``room``).

    One page is enough to fill a list unless more than half of it has been heard, so the number of
    such pages is an upper bound on the last page index that a user needs.
    """
    mostly_heard_counts = (
        heard_by_page.filter(F.size("heard") > k).groupBy("user_id").count()
    )
    page_index = F.explode(F.sequence(F.lit(0), F.coalesce("count", F.lit(0)))).alias(
        "page"
    )
    user_pages = users.join(mostly_heard_counts, "user_id", "left").select(
        *users.columns, page_index
    )
    user_pages = join_lookup_table(
        user_pages, heard_by_page, ["user_id", "page"], "left"
    ).withColumn("heard", coalesce_array("heard"))
    n_unheard = 2 * k - F.size("heard")
    # Each page with an unheard track contributes at least one, so k such pages are enough.
    candidate_pages = top_k_per_group(
        user_pages.filter(n_unheard > 0), ["user_id"], ["page"], k
    )
    n_filled = (
        F.sum(n_unheard).over(Window.partitionBy("user_id").orderBy("page")) - n_unheard
    )
    return (
        repartition_for_parallelism(candidate_pages, "user_id")
        .withColumn("room", (k - n_filled).cast("int"))
        .filter("room > 0")
    )
