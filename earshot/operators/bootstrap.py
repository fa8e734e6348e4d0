"""Paired bootstrap confidence intervals for the difference between two recommenders' mean scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.functions.lists import collect_sorted_list
from earshot.operators.skew import join_lookup_table
from earshot.session import materialize, compute_task_count

USERS_PER_SHARD = 50_000
MIN_USERS_PER_TASK = 5_000
MAX_USERS_PER_TASK = 2_000_000
RECOMMENDER_PAIR_COLUMNS = ["recommender_a", "recommender_b"]


def bootstrap_difference_intervals(
    scores: DataFrame,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    users_per_shard: int = USERS_PER_SHARD,
) -> DataFrame:
    """Compare each pair of recommenders on their common users, given ``(recommender, user_id, ap)`` rows.

    Returns the user count ``n_users``, the mean score ``difference`` (a minus b), and its
    percentile interval from ``lower_bound`` to ``upper_bound``.

    Users are resampled with replacement in two stages, which together are exact. All shards of a pair
    derive the same per-shard draw counts from the seed; each shard then samples its own users.
    """
    scores = scores.select("user_id", "recommender", "ap")
    left, right = (scores.toDF("user_id", f"recommender_{side}", side) for side in "ab")
    paired_scores = left.join(right, "user_id").filter(
        F.col("recommender_a") < F.col("recommender_b")
    )
    differences = materialize(
        paired_scores.select(
            *RECOMMENDER_PAIR_COLUMNS, "user_id", (F.col("a") - F.col("b")).alias("gap")
        )
    )
    pair_stats = differences.groupBy(RECOMMENDER_PAIR_COLUMNS).agg(
        F.count("*").alias("n_users"), F.avg("gap").alias("difference")
    )

    shard = hash_bucket(F.ceil(F.col("n_users") / users_per_shard), "user_id").alias(
        "shard"
    )
    by_shard = join_lookup_table(
        differences, pair_stats, RECOMMENDER_PAIR_COLUMNS
    ).groupBy(*RECOMMENDER_PAIR_COLUMNS, shard)
    shard_sizes = (
        by_shard.count()
        .groupBy(RECOMMENDER_PAIR_COLUMNS)
        .agg(
            collect_sorted_list("shard", "shard").alias("shards"),
            collect_sorted_list("count", "shard").alias("sizes"),
        )
    )
    shard_differences = by_shard.agg(F.sort_array(F.collect_list("gap")).alias("gaps"))

    @F.arrow_udf("array<double>")
    def resample_shards(
        differences: pa.Array, shard_sizes: pa.Array, shard_indices: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (differences, shard_sizes, shard_indices)
            )
        )
        return pa.array(
            [_compute_partial_means(*row, n_resamples, seed) for row in rows],
            pa.list_(pa.float64()),
        )

    shard_index = F.array_position("shards", F.col("shard")) - 1
    n_tasks = compute_task_count(
        scores.sparkSession, differences.count(), MIN_USERS_PER_TASK, MAX_USERS_PER_TASK
    )
    shard_inputs = join_lookup_table(
        shard_differences, shard_sizes, RECOMMENDER_PAIR_COLUMNS
    ).repartition(n_tasks, *RECOMMENDER_PAIR_COLUMNS, "shard")
    partial_means = shard_inputs.select(
        *RECOMMENDER_PAIR_COLUMNS,
        F.posexplode(resample_shards("gaps", "sizes", shard_index)),
    )
    resample_means = partial_means.groupBy(*RECOMMENDER_PAIR_COLUMNS, "pos").agg(
        F.sum("col").alias("mean")
    )
    tail_probability = (1 - confidence) / 2
    bounds = resample_means.groupBy(RECOMMENDER_PAIR_COLUMNS).agg(
        F.percentile("mean", tail_probability).alias("lower_bound"),
        F.percentile("mean", 1 - tail_probability).alias("upper_bound"),
    )
    return pair_stats.join(bounds, RECOMMENDER_PAIR_COLUMNS)


def _compute_partial_means(
    differences: np.ndarray,
    shard_sizes: np.ndarray,
    shard_index: int,
    n_resamples: int,
    seed: int,
) -> np.ndarray:
    """Return one shard's contribution to the mean of each resample."""
    n_users = shard_sizes.sum()
    shared_rng = np.random.default_rng([seed])
    shard_rng = np.random.default_rng([seed, 1, shard_index])
    draw_counts = (
        shared_rng.multinomial(n_users, shard_sizes / n_users)[shard_index]
        for _ in range(n_resamples)
    )
    return (
        np.array(
            [
                differences[shard_rng.integers(len(differences), size=n)].sum()
                for n in draw_counts
            ]
        )
        / n_users
    )
