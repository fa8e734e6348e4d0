"""Jobs that write the play splits and small, reproducible samples of them for development."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.plays import PLAY_COLUMNS, union_with_label, union_all
from earshot.operators.sampling import (
    downsample_users,
    sample_nested_tiers,
    sample_rows,
)
from earshot.operators.splitting import SplitSettings, split_plays
from earshot.session import materialize, run_concurrently, create_small_df
from earshot.sources import files
from earshot.sources.readers import SplitPaths, read_plays
from earshot.sources.schemas import HOLDOUTS, SPLITS
from earshot.sources.sinks import write_if_absent, write_new, write_overwrite

REPORT_SCHEMA = "sample_name string, fraction double, source_rows bigint, n_rows bigint"


@dataclass(frozen=True)
class SampleSettings:
    """Sampling fractions and random seeds."""

    train_fractions: Sequence[float] = (0.0001, 0.001, 0.01, 0.1, 0.25, 0.5)
    train_seed: int = 123
    holdout_fraction: float = 0.01
    holdout_seed: int = 44
    user_fraction: float = 0.1

    def __post_init__(self) -> None:
        fractions = [*self.train_fractions, self.holdout_fraction, self.user_fraction]
        if not all(0 < fraction < 1 for fraction in fractions):
            raise ValueError(f"Sample fractions must lie between 0 and 1: {fractions}")


@dataclass(frozen=True)
class _Sample:
    name: str
    split: str
    fraction: float
    rows: DataFrame


def sample_name(prefix: str, fraction: float) -> str:
    """Build a sample name from the fraction's decimal digits: ``train_01`` is 1%, ``train_50`` is 50%."""
    return f"{prefix}_{f'{fraction:.15f}'[2:].rstrip('0').ljust(2, '0')}"


def keep_row_sample(
    rows: DataFrame, path: str, fraction: float, seed: int
) -> DataFrame:
    """Write a row sample unless it already exists. Reruns reuse it so that metrics stay comparable."""
    return write_if_absent(
        rows.sparkSession, path, partial(sample_rows, rows, fraction, seed)
    )


def write_samples(
    spark: SparkSession,
    splits: SplitPaths,
    out: str,
    settings: SampleSettings = SampleSettings(),
) -> DataFrame:
    """Write each sample to its own directory under ``out`` and return a report of row counts.

    The training split gets nested row samples and one user-level sample of full histories that includes
    every validation user; reruns overwrite these. Each holdout gets one row sample, which reruns reuse.
    """
    split_dfs = splits.read(spark)

    def write_nested_samples() -> list[_Sample]:
        fractions = sorted(set(settings.train_fractions), reverse=True)
        tiers = materialize(
            sample_nested_tiers(split_dfs["train"], fractions, settings.train_seed)
        )
        return run_concurrently(
            spark,
            [partial(write_tier_sample, tiers, fraction) for fraction in fractions],
        )

    def write_tier_sample(tiers: DataFrame, fraction: float) -> _Sample:
        name = sample_name("train", fraction)
        rows = tiers.filter(tiers["tier"] <= fraction).drop("tier")
        return _Sample(name, "train", fraction, write_overwrite(rows, f"{out}/{name}"))

    def write_user_sample() -> list[_Sample]:
        fraction = settings.user_fraction
        name = sample_name("train_users", fraction)
        rows = downsample_users(
            split_dfs["train"], split_dfs["validation"], fraction, settings.train_seed
        )
        return [
            _Sample(name, "train", fraction, write_overwrite(rows, f"{out}/{name}"))
        ]

    def write_holdout_sample(split: str) -> list[_Sample]:
        fraction = settings.holdout_fraction
        name = sample_name(split, fraction)
        rows = keep_row_sample(
            split_dfs[split], f"{out}/{name}", fraction, settings.holdout_seed
        )
        return [_Sample(name, split, fraction, rows)]

    sample_groups = run_concurrently(
        spark,
        [
            write_nested_samples,
            write_user_sample,
            *(partial(write_holdout_sample, split) for split in HOLDOUTS),
        ],
    )
    samples = [sample for group in sample_groups for sample in group]
    tables = split_dfs | {sample.name: sample.rows for sample in samples}
    labeled_rows = union_with_label(
        {name: table.select() for name, table in tables.items()}, "name"
    )
    row_counts = dict(labeled_rows.groupBy("name").count().collect())
    report = [
        (s.name, s.fraction, row_counts.get(s.split, 0), row_counts.get(s.name, 0))
        for s in samples
    ]
    return create_small_df(spark, report, REPORT_SCHEMA)


def write_splits(
    spark: SparkSession,
    sources: Sequence[str],
    out: str,
    settings: SplitSettings = SplitSettings(),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union play count tables and generate new splits. Returns all pairs with their ``split_name``.

    Writes ``train``, ``validation`` and ``test`` under ``out``, which must not exist.
    """
    all_plays = union_all(
        read_plays(spark, path, renames).select(PLAY_COLUMNS) for path in sources
    )
    files.require_absent(spark, out)
    assigned = materialize(split_plays(all_plays, settings))
    writes = [
        partial(
            write_new,
            assigned.filter(assigned["split_name"] == name).select(PLAY_COLUMNS),
            f"{out}/{name}",
        )
        for name in SPLITS
    ]
    return union_with_label(dict(zip(SPLITS, run_concurrently(spark, writes)))).select(
        assigned.columns
    )
