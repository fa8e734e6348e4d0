"""Saving, loading and deploying a factor model together with its ID mappings.

Encoded IDs are only meaningful with the mappings used in training, so factors and mappings are
always stored together. A model directory contains ``metadata.json`` and four plain Parquet tables.

A *service directory* contains numbered versions of a model, and the latest complete version is
the one served. It is accepted anywhere a model directory is.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.vectors import is_valid_vector
from earshot.session import run_concurrently
from earshot.sources import files
from earshot.sources.readers import read_codes, read_factors
from earshot.sources.schemas import SIDES
from earshot.sources.sinks import write_overwrite

METADATA_FILE = "metadata.json"
VERSION_PATTERN = re.compile(r"\d{10}")
TABLES = ("user_factors", "track_factors", "user_codes", "track_codes")


class IncompleteModelError(ValueError):
    """Raised when a directory does not contain a fully saved model."""


def join_vectors_with_raw_ids(
    factors_df: DataFrame, codes_df: DataFrame, rank: int
) -> DataFrame:
    """Inner-join valid vectors to their ID mapping, returning ``id``, ``features`` and the raw ID."""
    return factors_df.filter(is_valid_vector("features", rank)).join(codes_df, "id")


@dataclass(frozen=True)
class FactorModel:
    """User and track factor vectors whose dot product predicts preference.

    Factors are ``(id, features)``; ID mappings are ``(id, user_id)`` and ``(id, track_id)``.
    """

    user_factors: DataFrame
    track_factors: DataFrame
    user_codes: DataFrame
    track_codes: DataFrame
    rank: int
    settings: Mapping[str, object] = field(default_factory=dict)

    def factors(self, side: str) -> DataFrame:
        """Return the stored ``"user"`` or ``"track"`` factors."""
        return getattr(self, f"{side}_factors")

    def codes(self, side: str) -> DataFrame:
        """Return the ``"user"`` or ``"track"`` ID mapping."""
        return getattr(self, f"{side}_codes")

    def vectors(self, side: str) -> DataFrame:
        """Return ``(user_id or track_id, features)`` for every user or track the model can score."""
        vectors_df = join_vectors_with_raw_ids(
            self.factors(side), self.codes(side), self.rank
        )
        return vectors_df.select(f"{side}_id", "features")


def save_model(model: FactorModel, path: str, overwrite: bool = False) -> FactorModel:
    """Save a model and return the saved copy. Fail if ``path`` exists, unless ``overwrite`` is set."""
    spark = model.user_factors.sparkSession
    if not overwrite:
        files.require_absent(spark, path)
    elif any(files.reads_from(getattr(model, name), path) for name in TABLES):
        raise ValueError(
            f"The model is read from {path}, so it can't overwrite that folder"
        )
    # Invalidate the old metadata first so an interrupted overwrite can't load as a mix of two models.
    files.write_json(spark, f"{path}/{METADATA_FILE}", {"complete": False})
    write_tasks = [
        partial(write_overwrite, getattr(model, name), f"{path}/{name}")
        for name in TABLES
    ]
    saved_dfs = run_concurrently(spark, write_tasks)
    metadata = {"complete": True, "rank": model.rank, "settings": dict(model.settings)}
    files.write_json(spark, f"{path}/{METADATA_FILE}", metadata)
    return FactorModel(*saved_dfs, model.rank, model.settings)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains a fully saved model."""
    metadata = files.read_json(spark, f"{path}/{METADATA_FILE}") or {}
    return metadata.get("complete", False) and all(
        files.is_committed(spark, f"{path}/{name}") for name in TABLES
    )


def deploy_model(model: FactorModel, service: str) -> str:
    """Save a model as the next version in a service directory and return its path. Older versions are kept."""
    names = files.list_names(model.user_factors.sparkSession, service)
    if not all(map(VERSION_PATTERN.fullmatch, names)):
        raise FileExistsError(f"{service} is not a service folder")
    path = f"{service}/{max(map(int, names), default=0) + 1:010d}"
    save_model(model, path)
    return path


def resolve_model_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it contains a model, otherwise the latest complete version under it."""
    versions = filter(
        VERSION_PATTERN.fullmatch, reversed(files.list_names(spark, path))
    )
    for candidate_path in (path, *(f"{path}/{name}" for name in versions)):
        if is_saved(spark, candidate_path):
            return candidate_path
    raise IncompleteModelError(f"{path} does not hold a complete model")


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a saved model, checking that it is complete and that its tables match their schemas."""
    path = resolve_model_path(spark, path)
    metadata = files.read_json(spark, f"{path}/{METADATA_FILE}")
    return FactorModel(
        *(read_factors(spark, f"{path}/{side}_factors") for side in SIDES),
        *(read_codes(spark, f"{path}/{side}_codes", side) for side in SIDES),
        metadata["rank"],
        metadata["settings"],
    )
