"""Validation, ingestion and id encoding of the play splits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import indexing
from earshot.operators.plays import PLAY_COLUMNS, partition_by_pair, union_with_label
from earshot.operators.skew import flag_members
from earshot.plans import merging, preparation
from earshot.queries import sql
from earshot.session import run_concurrently, make_scratch_path
from earshot.sources.dataset import Dataset
from earshot.sources.schemas import SIDES
from earshot.sources.sinks import write_new


def ingest_play_splits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write valid play rows, quarantine invalid ones, and return counts by split and status."""
    split_paths = Dataset(spark, folder).split_paths()
    return preparation.ingest_splits(
        spark, split_paths, out or make_scratch_path(spark, "ingested")
    )


INGESTED_COUNTS_SQL = f"""
WITH {sql.SPLIT_ROWS_CTE}
SELECT split_name,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN track_id IS NULL THEN 'null_track'
            WHEN play_count IS NULL OR play_count < 0 THEN 'bad_count'
            ELSE 'accepted' END AS status,
       count(*) AS n_rows, coalesce(sum(play_count), 0)::BIGINT AS total_plays
FROM split_rows GROUP BY ALL"""


def partition_plays_by_pair(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the training rows to 32 balanced partitions, keyed by user-track pair."""
    partitioned_df = partition_by_pair(
        Dataset(spark, folder).plays("train").select(PLAY_COLUMNS), 32
    )
    return write_new(
        partitioned_df, out or make_scratch_path(spark, "parts"), ["part_no"]
    )


def fit_user_index(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the mapping from training user ids to integer indices, most frequent user first."""
    index_df = indexing.fit_index(Dataset(spark, folder).plays("train"), "user_id")
    user_index_df = index_df.select("user_id", F.col("id").alias("user_idx"), "n_rows")
    return write_new(user_index_df, out or make_scratch_path(spark, "user-index"))


USER_INDEX_SQL = (
    f"WITH {sql.INDEXES_CTE} SELECT user_id, user_idx, n_rows FROM user_index"
)


def build_track_catalog(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write every training track with its index, row count and total plays."""
    catalog_df = indexing.track_catalog(Dataset(spark, folder).plays("train"))
    return write_new(catalog_df, out or make_scratch_path(spark, "catalog"))


TRACK_CATALOG_SQL = f"WITH {sql.INDEXES_CTE} SELECT * FROM track_index"


def encode_play_splits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write all splits encoded with the training id mappings, with unknown ids in one extra bucket."""
    split_paths = Dataset(spark, folder).split_paths()
    return preparation.encode_splits(
        spark, split_paths, out or make_scratch_path(spark, "encoded")
    )


ENCODED_SPLITS_SQL = f"""
WITH {sql.SPLIT_ROWS_CTE}, {sql.INDEXES_CTE}
SELECT split_name, user_id, track_id, play_count,
       coalesce(user_idx, (SELECT count(*) FROM user_index)) AS user_idx,
       coalesce(track_idx, (SELECT count(*) FROM track_index)) AS track_idx
FROM split_rows LEFT JOIN user_index USING (user_id) LEFT JOIN track_index USING (track_id)"""


def extend_model_dictionaries(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Add new users and tracks to stored copies of the model's id mappings, keeping existing indices."""
    data, out = Dataset(spark, folder), out or make_scratch_path(spark, "dictionaries")

    def extend_mapping(side: str) -> DataFrame:
        saved_df = data.table(f"{side}_codes")
        extended_df = preparation.extend_dictionary(
            saved_df, data.plays("train"), side, f"{out}/{side}"
        )
        flagged_df = flag_members(extended_df, saved_df.select("id"), "is_old")
        return flagged_df.select(
            F.col(f"{side}_id").alias("raw_id"),
            "id",
            (~F.col("is_old")).alias("is_new"),
        )

    mapping_dfs = run_concurrently(
        spark, [partial(extend_mapping, side) for side in SIDES]
    )
    return union_with_label(dict(zip(SIDES, mapping_dfs)), "side")


EXTENDED_DICTIONARIES_SQL = f"WITH {sql.INDEXES_CTE}" + " UNION ALL".join(f"""
SELECT '{side}' AS side, {side}_id AS raw_id, id, false AS is_new FROM {side}_codes
UNION ALL
SELECT '{side}', {side}_id,
       (SELECT coalesce(max(id), -1) FROM {side}_codes) + row_number() OVER (ORDER BY {side}_idx), true
FROM {side}_index ANTI JOIN {side}_codes USING ({side}_id)""" for side in SIDES)


def track_index_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift between the saved model's track id mapping and one fitted on the current data."""
    data = Dataset(spark, folder)
    current_mapping_df = indexing.fit_codes(data.plays("train"), "track_id")
    return indexing.detect_index_drift(
        data.table("track_codes"), current_mapping_df, "track_id"
    )


INDEX_DRIFT_SQL = f"""
WITH {sql.INDEXES_CTE}
SELECT coalesce(saved.track_id, fresh.track_id) AS track_id, saved.id AS saved_id,
       track_idx AS fresh_idx,
       CASE WHEN saved.id IS NULL THEN 'new' WHEN track_idx IS NULL THEN 'gone'
            WHEN saved.id = track_idx THEN 'same' ELSE 'moved' END AS status,
       nullif(other.track_id, fresh.track_id) AS mistaken_for
FROM track_codes saved FULL JOIN track_index fresh ON saved.track_id = fresh.track_id
LEFT JOIN track_codes other ON other.id = track_idx"""


def merge_log_into_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the training play counts and upsert the play log into them in batches."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "counts")
    return merging.merge_log(data.plays("train"), data.table("play_log"), out)


MERGED_COUNTS_SQL = f"""
WITH {sql.TRAIN_CTE}, {sql.EVENTS_CTE}
SELECT user_id, track_id, sum(play_count)::BIGINT AS play_count, max(played_at) AS last_played_at
FROM (SELECT user_id, track_id, 1 AS play_count, played_at FROM plays
      UNION ALL SELECT user_id, track_id, play_count, NULL FROM train)
GROUP BY ALL"""
