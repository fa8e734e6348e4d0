"""Standard dataset directory layout: one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earshot.sources import files, schemas
from earshot.sources.genres import get_distinct_tags, parse_genre_lines
from earshot.sources.models import TABLES as MODEL_TABLES
from earshot.sources.models import FactorModel, join_vectors_with_raw_ids
from earshot.sources.readers import SplitPaths, read_table

SAVED_RANK = 100

TABLES = {
    "plays_train": schemas.EXPORTED_PLAYS,
    "plays_validation": schemas.EXPORTED_PLAYS,
    "plays_test": schemas.EXPORTED_PLAYS,
    "genre_lines": schemas.GENRE_LINES,
    "user_factors": schemas.FACTORS,
    "track_factors": schemas.FACTORS,
    "user_codes": schemas.CODES["user"],
    "track_codes": schemas.CODES["track"],
    "submitted_lists": schemas.SUBMITTED_LISTS,
    "play_log": schemas.PLAY_LOG,
}


@dataclass(frozen=True)
class Dataset:
    """The play splits, genre lines, saved model, submitted lists and play log in one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def size(self, name: str) -> int:
        """Return the size of a table in bytes."""
        return files.get_total_bytes(self.spark, self.path(name))

    def check(self) -> None:
        """Validate each table present in the directory against its declared schema."""
        for name, schema in TABLES.items():
            if files.exists(self.spark, self.path(name)):
                read_table(self.spark, self.path(name), schema)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def plays(self, split: str) -> DataFrame:
        """Read the ``"train"``, ``"validation"`` or ``"test"`` split."""
        return self.table(f"plays_{split}")

    def splits(self) -> dict[str, DataFrame]:
        """Return all three play splits, keyed by name."""
        return {split: self.plays(split) for split in schemas.SPLITS}

    def holdouts(self) -> dict[str, DataFrame]:
        """Return the validation and test splits, keyed by name."""
        return {split: self.plays(split) for split in schemas.HOLDOUTS}

    def split_paths(self) -> SplitPaths:
        """Return the play split paths, for jobs that read and validate the splits themselves."""
        return SplitPaths(*(self.path(f"plays_{split}") for split in schemas.SPLITS))

    def tags(self) -> DataFrame:
        """Return the distinct ``(track_id, genre)`` pairs parsed from the genre lines."""
        return get_distinct_tags(parse_genre_lines(self.table("genre_lines")))

    def vectors(self, side: str) -> DataFrame:
        """Return the saved model's valid ``"user"`` or ``"track"`` vectors with encoded and raw IDs."""
        return join_vectors_with_raw_ids(
            self.table(f"{side}_factors"), self.table(f"{side}_codes"), SAVED_RANK
        )

    def model(self) -> FactorModel:
        """Load the saved model."""
        return FactorModel(
            *(self.table(name) for name in MODEL_TABLES), rank=SAVED_RANK
        )
