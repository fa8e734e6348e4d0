"""Deterministic random splitting of play counts into training, validation and test sets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_uniform
from earshot.operators.plays import PAIR_COLUMNS, pair_plays
from earshot.operators.ranking import add_row_numbers, add_running_totals
from earshot.operators.sampling import exact_sample_size
from earshot.operators.skew import join_lookup_table
from earshot.session import materialize


@dataclass(frozen=True)
class SplitSettings:
    """Fractions of eligible users (those with at least two tracks) to sample for each holdout."""

    validation_share: float = 0.06
    test_share: float = 0.18
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.validation_share, self.test_share) < 0
            or self.validation_share + self.test_share > 1
        ):
            raise ValueError(
                f"The shares can't be negative or add up to more than 1: {self}"
            )


def split_plays(
    plays: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return one ``(user_id, track_id, play_count, split_name)`` row per pair, with play counts summed.

    Half of each sampled user's tracks, rounded down, are held out. No user is in both holdouts, and
    each keeps some training history. All sizes are exact, and hot users are spread across tasks.
    """
    pairs = materialize(
        pair_plays(plays, by_user=True).withColumnRenamed("plays", "play_count"),
        drop_shuffles=True,
    )
    eligible_users = (
        pairs.groupBy("user_id")
        .agg(F.count("*").alias("n_tracks"))
        .filter("n_tracks >= 2")
    )
    ranked_users = add_row_numbers(
        eligible_users, [hash_uniform(settings.seed, "user_id"), "user_id"], "turn"
    )
    n_users = ranked_users.count()
    n_validation, n_test = (
        exact_sample_size(fraction, n_users)
        for fraction in (settings.validation_share, settings.test_share)
    )
    holdout_users = ranked_users.filter(F.col("turn") < n_validation + n_test)

    order_by = [hash_uniform(settings.seed, *PAIR_COLUMNS), "track_id"]
    ranked_pairs = add_running_totals(
        join_lookup_table(pairs, holdout_users, "user_id"),
        ["user_id"],
        order_by,
        F.lit(1),
        "place",
    )
    split_name = (
        F.when(2 * F.col("place") > F.col("n_tracks"), "train")
        .when(F.col("turn") < n_validation, "validation")
        .otherwise("test")
    )
    train_only_pairs = join_lookup_table(
        pairs, holdout_users.select("user_id"), "user_id", "left_anti"
    ).withColumn("split_name", F.lit("train"))
    return train_only_pairs.union(ranked_pairs.select(*pairs.columns, split_name))
