"""Deterministic sampling of rows and users.

Random draws are hashes of the seed and the data. Unlike ``DataFrame.sample``, they don't depend on row
order or file layout, and samples with the same seed are nested: a smaller one is a subset of a larger one.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_uniform
from earshot.operators.plays import get_distinct_users, filter_by_users
from earshot.operators.ranking import add_row_numbers
from earshot.operators.skew import (
    broadcast_if_small,
    join_lookup_table,
    repartition_for_parallelism,
)
from earshot.session import materialize

COPIES_PER_CHUNK = 100_000
HISTOGRAM_BINS = 1024


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction must be between 0 and 1, not {fraction}")


def _row_hash_uniform(rows: DataFrame, seed: int) -> Column:
    return hash_uniform(seed, *sorted(rows.columns))


def _with_random_draws(rows: DataFrame, seed: int) -> DataFrame:
    """Add an independent uniform ``_draw`` to every row, including each copy of a duplicate row.

    Duplicates are detected by counting row hashes, which avoids shuffling the unique rows. They are
    aggregated to a count, then expanded into numbered copies in chunks that are spread across tasks.
    """
    hashed = rows.withColumn("_draw", _row_hash_uniform(rows, seed))
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("_draw").count().filter("count > 1").select("_draw")
    )
    duplicate_counts = (
        join_lookup_table(hashed, duplicate_hashes, "_draw", "left_semi")
        .groupBy(hashed.columns)
        .agg(F.count("*").alias("_n"))
    )
    chunks = duplicate_counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_n", F.lit(COPIES_PER_CHUNK)))
    )
    copy_numbers = F.sequence(
        "_first", F.least("_n", F.col("_first") + COPIES_PER_CHUNK - 1)
    )
    copies = repartition_for_parallelism(chunks, "_draw", "_first").withColumn(
        "_copy", F.explode(copy_numbers)
    )
    rehashed = copies.withColumn("_draw", hash_uniform(seed, "_draw", "_copy")).select(
        hashed.columns
    )
    return join_lookup_table(hashed, duplicate_hashes, "_draw", "left_anti").union(
        rehashed
    )


def sample_rows(
    rows: DataFrame, fraction: float, seed: int, stable: bool = True
) -> DataFrame:
    """Keep each row with probability ``fraction``. Duplicate rows are sampled independently.

    With ``stable=False``, use ``DataFrame.sample``, which needs only one scan but depends on the file layout.
    """
    _check_fraction(fraction)
    if not stable:
        return rows.sample(float(fraction), seed)
    return (
        _with_random_draws(rows, seed).filter(F.col("_draw") < fraction).drop("_draw")
    )


def sample_nested_tiers(
    rows: DataFrame, fractions: Sequence[float], seed: int
) -> DataFrame:
    """Take nested samples using one draw per row. ``tier`` is the smallest fraction whose sample contains the row."""
    for fraction in fractions:
        _check_fraction(fraction)
    draw = F.col("_draw")
    tier = F.coalesce(
        *(F.when(draw < fraction, float(fraction)) for fraction in sorted(fractions))
    )
    return (
        _with_random_draws(rows, seed)
        .filter(draw < max(fractions))
        .withColumn("tier", tier)
        .drop("_draw")
    )


def exact_sample_size(fraction: float, n: int) -> int:
    """Return ``floor(fraction * n)``, treating the fraction as an exact decimal to avoid floating-point error."""
    _check_fraction(fraction)
    return math.floor(Fraction(str(fraction)) * n)


def sample_keys(keys: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Uniformly sample exactly ``floor(fraction * n)`` of ``n`` distinct rows.

    The rows with the lowest draws are selected. A histogram locates the cutoff, so only one bin is sorted.
    """
    keys, draw = materialize(keys), _row_hash_uniform(keys, seed)
    bin_index = F.floor(draw * HISTOGRAM_BINS)
    bin_counts = dict(keys.groupBy(bin_index).count().collect())
    bin_offsets = list(
        accumulate((bin_counts.get(i, 0) for i in range(HISTOGRAM_BINS)), initial=0)
    )
    sample_size = exact_sample_size(fraction, bin_offsets[-1])
    cutoff_bin = bisect_right(bin_offsets, sample_size) - 1
    cutoff_bin_keys = add_row_numbers(
        keys.filter(bin_index == cutoff_bin), [draw, *keys.columns], "_place"
    )
    cutoff_bin_sample = cutoff_bin_keys.filter(
        F.col("_place") < sample_size - bin_offsets[cutoff_bin]
    ).drop("_place")
    return keys.filter(bin_index < cutoff_bin).union(cutoff_bin_sample)


def downsample_users(
    train: DataFrame, holdout: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Keep the full training histories of all holdout users and of an exact fraction of the other users."""
    holdout_users = get_distinct_users(holdout)
    train_only_users = get_distinct_users(train).join(
        holdout_users, "user_id", "left_anti"
    )
    return filter_by_users(
        train, holdout_users.unionByName(sample_keys(train_only_users, fraction, seed))
    )
