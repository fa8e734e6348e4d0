"""Mappings from raw user and track ids to dense integer indices, most frequent first.

The ordering matches MLlib's ``StringIndexer``, but a mapping stays a distributed table
``(id, <raw id column>)`` and is applied with a join, so it can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.plays import total_plays
from earshot.operators.ranking import add_row_numbers
from earshot.operators.skew import (
    MOST_ROWS_TOGETHER,
    broadcast_if_small,
    flag_members,
    find_hot_keys,
    join_lookup_table,
)


def _count_rows_by_key(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    non_null = df.filter(F.col(key).isNotNull())
    return non_null.groupBy(key).agg(F.count("*").alias("n_rows"), *extra_aggs)


def _index_by_frequency(counts: DataFrame, key: str) -> DataFrame:
    return add_row_numbers(counts, [F.desc("n_rows"), key], "id")


def _next_id(mapping: DataFrame) -> Column:
    return mapping.agg(F.coalesce(F.max("id") + 1, F.lit(0))).scalar()


def fit_index(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n_rows, id)``, indexing non-null ids from 0 by descending row count, then by raw id."""
    return _index_by_frequency(_count_rows_by_key(df, key), key)


def fit_codes(df: DataFrame, key: str) -> DataFrame:
    """Return the ``(id, key)`` mapping from ``fit_index``, in the format stored with a model."""
    return fit_index(df, key).select("id", key)


def track_catalog(plays: DataFrame) -> DataFrame:
    """Return the track index with play totals as ``(track_id, track_idx, n_rows, total_plays)``."""
    counts = _count_rows_by_key(plays, "track_id", total_plays().alias("total_plays"))
    indexed = _index_by_frequency(counts, "track_id")
    return indexed.select(
        "track_id", F.col("id").alias("track_idx"), "n_rows", "total_plays"
    )


def apply_index(
    df: DataFrame,
    mapping: DataFrame,
    key: str,
    output_col: str,
    flag_col: str | None = None,
) -> DataFrame:
    """Add the index of each row's ``key`` as the column ``output_col``.

    Null and unknown ids share one extra index, the mapping's maximum plus one. If
    ``flag_col`` is given, a boolean column of that name marks them.
    """
    joined = join_lookup_table(
        df, mapping.select(key, F.col("id").alias(output_col)), key, "left"
    )
    flagged = (
        joined.withColumn(flag_col, F.col(output_col).isNull()) if flag_col else joined
    )
    return flagged.withColumn(output_col, F.coalesce(output_col, _next_id(mapping)))


def encode_plays(
    df: DataFrame,
    user_mapping: DataFrame,
    track_mapping: DataFrame,
    by_user: bool = False,
) -> DataFrame:
    """Add ``user_idx``, ``track_idx`` and ``cold_start``, which marks an unknown user or track.

    With ``by_user``, rows are clustered by user, so that output files store each user id about once.
    This requires the indices in ``user_mapping`` to be unique.
    """
    if by_user:
        encoded = _encode_by_user(df, user_mapping, track_mapping)
    else:
        with_user_idx = apply_index(
            df, user_mapping, "user_id", "user_idx", "_new_user"
        )
        encoded = apply_index(
            with_user_idx, track_mapping, "track_id", "track_idx", "_new_track"
        )
    cold_start = F.col("_new_user") | F.col("_new_track")
    return encoded.withColumn("cold_start", cold_start).drop("_new_user", "_new_track")


def _encode_by_user(
    df: DataFrame, user_mapping: DataFrame, track_mapping: DataFrame
) -> DataFrame:
    """Encode rows, carrying only the user index through the track join and restoring the raw id afterwards.

    Unknown users and heavy users keep their raw id instead, and stay partitioned by track.
    """
    heavy_users = broadcast_if_small(
        find_hot_keys(df, "user_id", MOST_ROWS_TOGETHER).select("user_id")
    )
    with_user_idx = apply_index(
        df, user_mapping.hint("shuffle_hash"), "user_id", "user_idx", "_new_user"
    )
    keeps_raw_id = F.col("_new_user") | F.col("_heavy")
    compact = flag_members(with_user_idx, heavy_users, "_heavy").withColumn(
        "user_id", F.when(keeps_raw_id, F.col("user_id"))
    )
    encoded = apply_index(
        compact,
        track_mapping.hint("shuffle_hash"),
        "track_id",
        "track_idx",
        "_new_track",
    )
    with_join_key = encoded.withColumn(
        "_home", F.when(keeps_raw_id, F.col("track_idx")).otherwise(F.col("user_idx"))
    )
    with_raw_id = join_lookup_table(
        with_join_key,
        user_mapping.select("id", "user_id").toDF("_home", "_name"),
        "_home",
        "left",
    )
    user_id = F.when(keeps_raw_id, F.col("user_id")).otherwise(F.col("_name"))
    return with_raw_id.withColumn("user_id", user_id).drop("_heavy", "_home", "_name")


def index_new_ids(mapping: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return ``(id, key)`` for the ids missing from ``mapping``, with indices continuing after its maximum."""
    missing = _count_rows_by_key(df, key).join(mapping, key, "left_anti")
    return _index_by_frequency(missing, key).select(
        (F.col("id") + _next_id(mapping)).alias("id"), key
    )


def detect_index_drift(saved: DataFrame, refitted: DataFrame, key: str) -> DataFrame:
    """Compare a refitted mapping with the one saved with a model.

    ``status`` is ``new``, ``gone``, ``same`` or ``moved``. ``mistaken_for`` is the other raw id
    whose vector would be returned if an id were looked up by its refitted index.
    """
    joined = saved.select(key, F.col("id").alias("saved_id")).join(
        refitted.select(key, F.col("id").alias("fresh_idx")).join(
            saved.select(F.col("id").alias("fresh_idx"), F.col(key).alias("owner")),
            "fresh_idx",
            "left",
        ),
        key,
        "full",
    )
    status = (
        F.when(F.col("saved_id").isNull(), "new")
        .when(F.col("fresh_idx").isNull(), "gone")
        .when(F.col("saved_id") == F.col("fresh_idx"), "same")
        .otherwise("moved")
    )
    mistaken_for = F.nullif(F.col("owner"), F.col(key)).alias("mistaken_for")
    return joined.select(
        key, "saved_id", "fresh_idx", status.alias("status"), mistaken_for
    )
