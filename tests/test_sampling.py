import math
from collections import Counter
from itertools import pairwise

import pytest

from earshot.operators.sampling import downsample_users, sample_keys, sample_rows
from earshot.operators.splitting import SplitSettings, split_plays
from earshot.plans.sampling import SampleSettings, write_samples
from earshot.queries import sampling
from earshot.sources.dataset import Dataset
from tests.helpers import (
    sum_plays_by_pair,
    get_physical_plan,
    collect_sorted_rows,
    read_stored_rows,
)

NESTED_SAMPLE_NAMES = [
    "train_0001",
    "train_001",
    "train_01",
    "train_10",
    "train_25",
    "train_50",
]


def is_within_sampling_tolerance(sample_size, fraction, n):
    return abs(sample_size - fraction * n) <= 4 * math.sqrt(fraction * n) + 2


def test_samples_depend_on_seed_but_not_partitioning(spark, tiny):
    dataset = Dataset(spark, tiny)
    train_df = dataset.plays("train")
    validation_df = dataset.plays("validation")
    repartitioned_df = train_df.repartition(5).sortWithinPartitions("play_count")
    sample = collect_sorted_rows(sample_rows(train_df, 0.1, seed=1))
    assert (
        sample
        == collect_sorted_rows(sample_rows(repartitioned_df, 0.1, seed=1))
        != collect_sorted_rows(sample_rows(train_df, 0.1, seed=2))
    )
    user_sample = collect_sorted_rows(
        downsample_users(train_df, validation_df, 0.1, seed=1)
    )
    assert user_sample == collect_sorted_rows(
        downsample_users(repartitioned_df, validation_df, 0.1, seed=1)
    )


@pytest.mark.parametrize(
    ("n", "fraction", "size"), [(100, 0.29, 29), (39, 0.1, 3), (9, 0.1, 0), (0, 1, 0)]
)
def test_key_sample_has_exact_size(spark, n, fraction, size):
    assert sample_keys(spark.range(n), fraction, seed=3).distinct().count() == size


def test_unstable_sample_has_unique_rows_and_approximate_size(spark):
    sample = collect_sorted_rows(
        sample_rows(spark.range(5000), 0.1, seed=1, stable=False)
    )
    assert len(set(sample)) == len(sample) and is_within_sampling_tolerance(
        len(sample), 0.1, 5000
    )


def test_rejects_invalid_fractions(spark):
    with pytest.raises(ValueError):
        sample_rows(spark.range(3), 10, seed=1)
    with pytest.raises(ValueError):
        SampleSettings(train_fractions=(0.5, 25))


def test_nested_tiers_match_row_samples_and_support_partition_pruning(spark, typical):
    tiered_df = sampling.sample_train_ladder(spark, typical)
    train_df = Dataset(spark, typical).plays("train")
    tier_counts = Counter(row[-1] for row in collect_sorted_rows(tiered_df))
    n_rows = train_df.count()
    for fraction in SampleSettings().train_fractions:
        assert is_within_sampling_tolerance(
            sum(size for tier, size in tier_counts.items() if tier <= fraction),
            fraction,
            n_rows,
        )
    sample_df = tiered_df.filter("tier <= 0.01D").drop("tier")
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sample_rows(train_df, 0.01, seed=123)
    )
    assert "PartitionFilters: [isnotnull(tier" in get_physical_plan(sample_df)


def test_holdout_samples_are_subsets_of_their_splits(spark, typical):
    rows = collect_sorted_rows(sampling.sample_holdout_rows(spark, typical))
    for split in ("validation", "test"):
        source = Counter(read_stored_rows(typical, f"plays_{split}"))
        sample = Counter(row[1:] for row in rows if row[0] == split)
        assert sample <= source and is_within_sampling_tolerance(
            sample.total(), 0.01, source.total()
        )


@pytest.mark.parametrize("data", ["tiny", "awkward"])
def test_downsample_preserves_full_user_histories(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train_rows = read_stored_rows(data_dir, "plays_train")
    sample = collect_sorted_rows(sampling.downsample_train_by_user(spark, data_dir))
    train_users = {row[0] for row in train_rows} - {None}
    sampled_users = {row[0] for row in sample} - {None}
    validation_users = train_users & {
        row[0] for row in read_stored_rows(data_dir, "plays_validation")
    }
    assert (
        validation_users <= sampled_users
        and len(sampled_users - validation_users)
        == len(train_users - validation_users) // 10
    )
    assert sample == [row for row in train_rows if row[0] in sampled_users]


def test_job_reports_row_counts_and_rerun_preserves_only_holdouts(
    spark, typical, tmp_path
):
    def read_sample(name):
        return Counter(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}")))

    splits = Dataset(spark, typical).split_paths()
    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(write_samples(spark, splits, str(tmp_path)))
    }
    assert set(report) == {
        *NESTED_SAMPLE_NAMES,
        "train_users_10",
        "validation_01",
        "test_01",
    }
    initial_samples = {name: read_sample(name) for name in report}
    for name, (fraction, source_rows, n_rows) in report.items():
        assert initial_samples[name].total() == n_rows
        assert name == "train_users_10" or is_within_sampling_tolerance(
            n_rows, fraction, source_rows
        )
    assert all(
        initial_samples[smaller] <= initial_samples[larger]
        for smaller, larger in pairwise(NESTED_SAMPLE_NAMES)
    )

    write_samples(
        spark, splits, str(tmp_path), SampleSettings(train_seed=1, holdout_seed=1)
    )
    assert {name for name in report if read_sample(name) == initial_samples[name]} == {
        "validation_01",
        "test_01",
    }


def test_empty_samples_are_reported(spark, empty):
    assert [
        row[2:] for row in collect_sorted_rows(sampling.sampling_job(spark, empty))
    ] == [(0, 0)] * 9


@pytest.mark.parametrize("data", ["typical", "awkward", "empty"])
def test_splits_hold_out_half_of_tracks_for_exact_user_fractions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    plays_by_pair = sum_plays_by_pair(
        row
        for split in ("train", "validation", "test")
        for row in read_stored_rows(data_dir, f"plays_{split}")
    )
    rows = collect_sorted_rows(sampling.make_play_splits_job(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*pair, plays) for pair, plays in plays_by_pair.items()
    )

    history_lengths = Counter(user for user, _ in plays_by_pair)
    holdout_counts = Counter(
        (user, split) for user, _, _, split in rows if split != "train"
    )
    n_eligible = sum(length >= 2 for length in history_lengths.values())
    expected_user_counts = Counter(
        validation=6 * n_eligible // 100, test=18 * n_eligible // 100
    )
    assert Counter(
        split for _, split in holdout_counts
    ) == expected_user_counts and len({user for user, _ in holdout_counts}) == len(
        holdout_counts
    )
    assert all(
        n == history_lengths[user] // 2 for (user, _), n in holdout_counts.items()
    )


def test_splits_depend_on_seed_but_not_partitioning(spark, tiny):
    plays_df = Dataset(spark, tiny).plays("train")
    assignments = collect_sorted_rows(split_plays(plays_df))
    assert (
        assignments
        == collect_sorted_rows(split_plays(plays_df.repartition(5)))
        != collect_sorted_rows(split_plays(plays_df, SplitSettings(seed=1)))
    )
