"""Jobs that ingest and encode the raw play splits for downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.indexing import encode_plays, fit_codes, index_new_ids
from earshot.operators.plays import (
    PLAY_COLUMNS,
    union_with_label,
    total_plays,
    with_validation_status,
)
from earshot.session import run_concurrently
from earshot.sources import files, schemas
from earshot.sources.readers import SplitPaths
from earshot.sources.sinks import write_new
from earshot.sources.versioned import VersionedTable


def ingest_splits(spark: SparkSession, splits: SplitPaths, out: str) -> DataFrame:
    """Write the valid rows of each split and quarantine the rest, in one scan and one commit.

    Writes ``area=accepted`` and ``area=quarantine`` under ``out``, each partitioned by split, and
    fails if ``out`` exists. Returns a ``(split_name, status, n_rows, total_plays)`` summary of the output.
    """
    plays = union_with_label(
        {name: split.select(PLAY_COLUMNS) for name, split in splits.read(spark).items()}
    )
    area = F.when(F.col("status") == "accepted", "accepted").otherwise("quarantine")
    written_plays = write_new(
        with_validation_status(plays).withColumn("area", area),
        out,
        ["area", "split_name"],
    )
    return written_plays.groupBy("split_name", "status").agg(
        F.count("*").alias("n_rows"), total_plays().alias("total_plays")
    )


def encode_splits(spark: SparkSession, splits: SplitPaths, out: str) -> DataFrame:
    """Encode all three splits with id mappings fitted on the training split only, and return the encoded rows.

    Writes ``user_codes``, ``track_codes`` and ``plays`` under ``out``, which must not exist.
    """
    split_dfs = {
        name: split.select(PLAY_COLUMNS) for name, split in splits.read(spark).items()
    }
    files.require_absent(spark, out)

    def write_id_mapping(side: str) -> DataFrame:
        return write_new(
            fit_codes(split_dfs["train"], f"{side}_id"), f"{out}/{side}_codes"
        )

    id_mappings = run_concurrently(
        spark, [partial(write_id_mapping, side) for side in schemas.SIDES]
    )
    encoded = encode_plays(
        union_with_label(split_dfs), *id_mappings, by_user=True
    ).drop("cold_start")
    return write_new(encoded, f"{out}/plays", ["split_name"])


def extend_dictionary(
    id_mapping: DataFrame, plays: DataFrame, side: str, path: str
) -> DataFrame:
    """Add the new users or tracks in ``plays`` to the id mapping stored at ``path``.

    The stored mapping is initialized from ``id_mapping``. Existing entries keep their indices, so the
    model's vectors stay valid, and a rerun on the same plays writes nothing.
    """
    key = f"{side}_id"
    table = VersionedTable(id_mapping.sparkSession, path, schemas.CODES[side], [key])
    if table.version() < 0:
        table.replace(id_mapping.select("id", key))
    new_entries = index_new_ids(table.read(), plays, key)
    if not new_entries.isEmpty():
        table.upsert(new_entries)
    return table.read()
