"""Transformations on play records ``(user_id, track_id, play_count)``.

All play count aggregations ignore rows with a null user or track, sum duplicate rows and treat
a null count as 0.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.operators.skew import aggregate_within_partition_key, join_lookup_table

PAIR_COLUMNS = ["user_id", "track_id"]
PLAY_COLUMNS = [*PAIR_COLUMNS, "play_count"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[object, DataFrame], label_col: str = "split_name"
) -> DataFrame:
    """Union named DataFrames, adding each DataFrame's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def has_ids() -> Column:
    """Return a condition that is true when both ``user_id`` and ``track_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("track_id").isNotNull()


def get_holdout_pairs(holdouts: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(split_name, user_id, track_id)`` for each split's rows with non-null ids, keeping duplicates."""
    return union_with_label(
        {
            name: split.filter(has_ids()).select(PAIR_COLUMNS)
            for name, split in holdouts.items()
        }
    )


def total_plays() -> Column:
    """Return an aggregate expression that sums ``play_count``, treating nulls as 0."""
    return F.sum(F.coalesce("play_count", F.lit(0)))


def pair_plays(plays: DataFrame, *by: str, by_user: bool = False) -> DataFrame:
    """Sum the play counts of each user-track pair, returning ``(*by, user_id, track_id, plays)``.

    With ``by_user``, each user's pairs are colocated. This costs an extra scan but improves compression.
    """
    valid_plays = plays.filter(has_ids())
    plays_sum = total_plays().alias("plays")
    if by_user:
        return aggregate_within_partition_key(
            valid_plays, "user_id", [*by, *PAIR_COLUMNS], plays_sum
        )
    return valid_plays.groupBy(*by, *PAIR_COLUMNS).agg(plays_sum)


def get_played_pairs(plays: DataFrame, *by: str, by_user: bool = False) -> DataFrame:
    """Return the pairs with a positive total play count, as only those indicate a preference."""
    return pair_plays(plays, *by, by_user=by_user).filter(F.col("plays") > 0)


def get_distinct_pairs(plays: DataFrame, *by: str) -> DataFrame:
    """Return the distinct ``(*by, user_id, track_id)`` rows with non-null ids, regardless of play count."""
    return plays.filter(has_ids()).select(*by, *PAIR_COLUMNS).distinct()


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return df.filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def listeners(plays: DataFrame) -> DataFrame:
    """Return the distinct users that have at least one row with a non-null track."""
    return get_distinct_users(plays.filter(has_ids()))


def get_played_tracks(plays: DataFrame) -> DataFrame:
    """Return the distinct tracks that have at least one row with a non-null user."""
    return plays.filter(has_ids()).select("track_id").distinct()


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose user appears in ``users``, preserving duplicates.

    A shuffle hash join holds only the users in memory. A sort-merge join would sort all rows of a heavy user.
    """
    return join_lookup_table(
        df, get_distinct_users(users).hint("shuffle_hash"), "user_id", "left_semi"
    )


def get_split_membership(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per user, with their row count in each split as ``<split>_rows``."""
    row_counts = [
        F.count_if(F.col("split_name") == name).alias(f"{name}_rows") for name in splits
    ]
    users = union_with_label(
        {name: split.select("user_id") for name, split in splits.items()}
    )
    return (
        users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*row_counts)
    )


def with_validation_status(plays: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first validation check that the row fails, or ``accepted``."""
    status = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("track_id").isNull(), "null_track")
        .when(F.col("play_count").isNull() | (F.col("play_count") < 0), "bad_count")
        .otherwise("accepted")
    )
    return plays.withColumn("status", status)


def partition_by_pair(plays: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``part_no``, a hash bucket of user and track, and rebalance the rows by it.

    Hashing both ids spreads a heavy user or a popular track across all buckets. A bucket that is
    too large for one task is split across several.
    """
    return plays.withColumn("part_no", hash_bucket(n_partitions, *PAIR_COLUMNS)).hint(
        "rebalance", "part_no"
    )
