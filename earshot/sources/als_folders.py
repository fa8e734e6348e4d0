"""Import and export models in MLlib's ``ALSModel`` directory format, for use with other Spark programs.

The format stores only integer ids, so the user and track id mappings are stored separately.
"""

import json
import time
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from earshot.operators.ranking import add_row_numbers
from earshot.session import run_concurrently, create_small_df
from earshot.sources import files
from earshot.sources.models import (
    FactorModel,
    IncompleteModelError,
    join_vectors_with_raw_ids,
)
from earshot.sources.readers import read_codes, read_factors
from earshot.sources.schemas import SIDES
from earshot.sources.sinks import write_new

MODEL_CLASS = "org.apache.spark.ml.recommendation.ALSModel"
FACTOR_TABLES = {"user": "userFactors", "track": "itemFactors"}


@dataclass(frozen=True)
class AlsFolder:
    """Paths to a saved ``ALSModel`` and its ``(id, user_id)`` and ``(id, track_id)`` mappings."""

    folder: str
    user_codes: str
    track_codes: str

    @classmethod
    def under(cls, parent_dir: str) -> "AlsFolder":
        """Build the paths for the model and both id mappings under ``parent_dir``."""
        return cls(
            f"{parent_dir}/model",
            f"{parent_dir}/user_codes",
            f"{parent_dir}/track_codes",
        )

    def factors(self, side: str) -> str:
        """Return the path of the ``"user"`` or ``"track"`` factors."""
        return f"{self.folder}/{FACTOR_TABLES[side]}"

    def codes(self, side: str) -> str:
        """Return the path of the ``"user"`` or ``"track"`` id mapping."""
        return getattr(self, f"{side}_codes")


def load_als_folder(spark: SparkSession, paths: AlsFolder) -> FactorModel:
    """Load a saved ``ALSModel`` and its id mappings as a ``FactorModel``, without modifying the files."""
    required_paths = [f"{paths.folder}/metadata", *map(paths.factors, SIDES)]
    if missing_paths := [
        path for path in required_paths if not files.get_total_bytes(spark, path)
    ]:
        raise IncompleteModelError(f"The model lacks {' and '.join(missing_paths)}")
    metadata = json.loads(spark.read.text(required_paths[0]).first().value)
    if "rank" not in metadata:
        raise IncompleteModelError(f"{required_paths[0]} gives no rank")
    return FactorModel(
        *(read_factors(spark, paths.factors(side)) for side in SIDES),
        *(read_codes(spark, paths.codes(side), side) for side in SIDES),
        metadata["rank"],
        {"imported_from": paths.folder},
    )


def save_als_folder(model: FactorModel, paths: AlsFolder) -> None:
    """Write the model's valid vectors in the format ``ALSModel.load`` reads. Fails if any path exists.

    MLlib uses 32-bit ids, so users and tracks are each reindexed from 0 in their original id order.
    """
    spark = model.user_factors.sparkSession
    for path in (paths.folder, paths.user_codes, paths.track_codes):
        files.require_absent(spark, path)

    def write_factors_and_mapping(side: str) -> None:
        vectors_df = add_row_numbers(
            join_vectors_with_raw_ids(
                model.factors(side), model.codes(side), model.rank
            ),
            ["id"],
            "number",
        )
        write_new(
            vectors_df.selectExpr(
                "int(number) AS id", "CAST(features AS array<float>)"
            ),
            paths.factors(side),
        )
        write_new(
            vectors_df.selectExpr("number AS id", f"{side}_id"), paths.codes(side)
        )

    run_concurrently(
        spark, [partial(write_factors_and_mapping, side) for side in SIDES]
    )
    metadata = {
        "class": MODEL_CLASS,
        "timestamp": round(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": f"ALS_{uuid.uuid4().hex[:12]}",
        "paramMap": {},
        "defaultParamMap": {
            "userCol": "user",
            "itemCol": "item",
            "coldStartStrategy": "nan",
        },
        "rank": model.rank,
    }
    create_small_df(spark, [(json.dumps(metadata),)], "value string").coalesce(
        1
    ).write.text(f"{paths.folder}/metadata")
