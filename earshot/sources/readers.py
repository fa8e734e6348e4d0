"""Readers that validate a table's schema before any processing starts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.session import run_concurrently
from earshot.sources import schemas


def read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read Parquet and validate its schema. ``renames`` maps stored column names to declared ones."""
    df = spark.read.parquet(path)
    return schemas.enforce_schema(
        df.withColumnsRenamed(dict(renames or {})), schema, path
    )


def read_plays(
    spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``(user_id, track_id, play_count)`` rows, keeping any extra columns."""
    return read_table(spark, path, schemas.PLAYS, renames)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(id, features)`` from the factor directory of a saved model or an MLlib ``ALSModel``."""
    return read_table(spark, path, schemas.FACTORS).select("id", "features")


def read_codes(spark: SparkSession, path: str, side: str) -> DataFrame:
    """Read the ``"user"`` or ``"track"`` mapping between encoded IDs and raw IDs."""
    return read_table(spark, path, schemas.CODES[side]).select("id", f"{side}_id")


@dataclass(frozen=True)
class SplitPaths:
    """Paths of the play splits. A job only needs paths for the splits it reads."""

    train: str | None = None
    validation: str | None = None
    test: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *names: str) -> dict[str, DataFrame]:
        """Read and validate the named splits, or all three by default."""
        paths = {name: getattr(self, name) for name in names or schemas.SPLITS}
        if missing := [name for name, path in paths.items() if path is None]:
            raise ValueError(f"No path was given for: {', '.join(missing)}")
        read_tasks = [
            partial(read_plays, spark, path, self.renames) for path in paths.values()
        ]
        return dict(zip(paths, run_concurrently(spark, read_tasks)))
