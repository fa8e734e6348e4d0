"""Queries that sample the play splits for development."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.plays import (
    PLAY_COLUMNS,
    filter_by_users,
    get_split_membership,
    union_with_label,
)
from earshot.operators.sampling import downsample_users, sample_nested_tiers
from earshot.plans.sampling import (
    SampleSettings,
    keep_row_sample,
    write_samples,
    write_splits,
)
from earshot.queries import sql
from earshot.session import run_concurrently, make_scratch_path
from earshot.sources.dataset import Dataset
from earshot.sources.schemas import SPLITS
from earshot.sources.sinks import write_overwrite

DEFAULT_SAMPLE_SETTINGS = SampleSettings()


def sampling_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all development samples of the three splits and report their sizes."""
    return write_samples(
        spark,
        Dataset(spark, folder).split_paths(),
        out or make_scratch_path(spark, "samples"),
    )


def make_play_splits_job(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Combine all play counts and write new splits, holding out half the tracks of 6% and 18% of users."""
    source_paths = [Dataset(spark, folder).path(f"plays_{split}") for split in SPLITS]
    return write_splits(spark, source_paths, out or make_scratch_path(spark, "splits"))


def sample_holdout_rows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write a reproducible 1% row sample of each holdout split."""
    holdouts, out = Dataset(spark, folder).holdouts(), out or make_scratch_path(
        spark, "holdout-samples"
    )
    write_actions = [
        partial(
            keep_row_sample,
            holdout_df,
            f"{out}/{split}",
            DEFAULT_SAMPLE_SETTINGS.holdout_fraction,
            DEFAULT_SAMPLE_SETTINGS.holdout_seed,
        )
        for split, holdout_df in holdouts.items()
    ]
    return union_with_label(dict(zip(holdouts, run_concurrently(spark, write_actions))))


def sample_train_ladder(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write six nested training samples as one table; filter on ``tier <= f`` to read sample ``f``."""
    train_df = Dataset(spark, folder).plays("train")
    tiered_df = sample_nested_tiers(
        train_df,
        DEFAULT_SAMPLE_SETTINGS.train_fractions,
        DEFAULT_SAMPLE_SETTINGS.train_seed,
    )
    return write_overwrite(
        tiered_df, out or make_scratch_path(spark, "ladder"), ["tier"]
    )


def downsample_train_by_user(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the full training histories of all validation users and exactly 10% of the other users."""
    data = Dataset(spark, folder)
    sample_df = downsample_users(
        data.plays("train"),
        data.plays("validation"),
        DEFAULT_SAMPLE_SETTINGS.user_fraction,
        DEFAULT_SAMPLE_SETTINGS.train_seed,
    )
    return write_overwrite(sample_df, out or make_scratch_path(spark, "user-sample"))


def restrict_train_to_validation_users(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the training rows to users present in the validation split."""
    data = Dataset(spark, folder)
    return filter_by_users(
        data.plays("train").select(PLAY_COLUMNS), data.plays("validation")
    )


VALIDATION_USER_HISTORIES_SQL = """
SELECT user_id, track_id, play_count FROM plays_train SEMI JOIN plays_validation USING (user_id)"""


def user_split_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's rows per split and flag the users that downsampling may drop."""
    is_droppable = (F.col("train_rows") > 0) & (F.col("validation_rows") == 0)
    return get_split_membership(Dataset(spark, folder).splits()).withColumn(
        "droppable", is_droppable
    )


SPLIT_MEMBERSHIP_SQL = f"""
WITH {sql.SPLIT_ROWS_CTE}
SELECT user_id,
       count(*) FILTER (split_name = 'train') AS train_rows,
       count(*) FILTER (split_name = 'validation') AS validation_rows,
       count(*) FILTER (split_name = 'test') AS test_rows,
       train_rows > 0 AND validation_rows = 0 AS droppable
FROM split_rows WHERE user_id IS NOT NULL GROUP BY user_id"""
