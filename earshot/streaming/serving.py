"""Streaming jobs that update a deployed recommender and monitor its hit metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.dates import to_utc_date
from earshot.functions.hashing import hash_bucket
from earshot.functions.lists import coalesce_array
from earshot.operators.als import fold_in_users
from earshot.operators.evaluation import find_first_positions
from earshot.operators.indexing import encode_plays
from earshot.operators.least_squares import LeastSquares
from earshot.operators.linalg import gram_matrix
from earshot.operators.plays import PAIR_COLUMNS, has_ids, filter_by_users
from earshot.operators.popularity import (
    LIST_LENGTH,
    POOL_SIZE,
    collect_heard_pool_tracks,
    pool_to_array,
    top_tracks,
    compute_track_scores,
)
from earshot.operators.skew import join_lookup_table, repartition_for_parallelism
from earshot.session import materialize, create_small_df
from earshot.sources.sinks import write_if_absent
from earshot.sources.versioned import PartitionedTable, VersionedTable
from earshot.streaming.runner import (
    StreamJob,
    StreamOptions,
    append_to_folder,
    deduplicate_events,
    start_query,
)

USER_BUCKETS = 32

HISTORIES_SCHEMA = "user_id string, track_id string, plays bigint"
VECTORS_SCHEMA = "user_id string, n_events bigint, features array<double>"
LISTS_SCHEMA = "user_id string, tracks array<string>, n_left int"
HITS_SCHEMA = (
    "recommender string, received_date date, "
    "n_events bigint, n_hits bigint, mean_reciprocal_rank double"
)


def encode_events(
    events: DataFrame,
    user_codes: DataFrame,
    track_codes: DataFrame,
    out: str,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Append each event to ``out/encoded`` with a model's encoded IDs, flagging cold-start events."""

    def encode_batch(batch_df: DataFrame) -> DataFrame:
        encoded_df = encode_plays(batch_df, user_codes, track_codes)
        return encoded_df.select(
            "event_id", "user_idx", "track_idx", "played_at", "cold_start"
        )

    return append_to_folder(
        deduplicate_events(events), out, "encoded", options, encode_batch
    )


def fold_in_arrivals(
    events: DataFrame,
    user_codes: DataFrame,
    track_vectors: DataFrame,
    rank: int,
    out: str,
    objective: LeastSquares = LeastSquares(),
    options: StreamOptions = StreamOptions(),
    n_buckets: int = USER_BUCKETS,
) -> StreamJob:
    """Maintain a vector in ``out/vectors`` for each user not in the model, folded in from all their plays.

    Each batch upserts into ``histories``, reads only the buckets containing its users, and solves
    only for those users. The first run persists the model's tracks and users, and fixes ``n_buckets``.
    """
    spark = events.sparkSession
    tracks_df = write_if_absent(
        spark, f"{out}/tracks", lambda: track_vectors.select("track_id", "features")
    )
    known_users_df = write_if_absent(
        spark, f"{out}/known_users", lambda: user_codes.select("user_id")
    )
    layout_df = write_if_absent(
        spark,
        f"{out}/layout",
        lambda: create_small_df(spark, [(n_buckets,)], "n_buckets int"),
    )
    bucket = hash_bucket(layout_df.first().n_buckets, "user_id")
    histories_table = PartitionedTable(
        spark,
        f"{out}/histories",
        HISTORIES_SCHEMA,
        PAIR_COLUMNS,
        {"plays": F.sum("plays")},
        partition=bucket,
    )
    vectors_table = PartitionedTable(
        spark, f"{out}/vectors", VECTORS_SCHEMA, ["user_id"], partition=bucket
    )
    gram = gram_matrix(tracks_df, rank)

    def update_vectors(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("plays"))
        cold_start_df = materialize(
            join_lookup_table(counts_df, known_users_df, "user_id", "left_anti")
        )
        histories_table.upsert(cold_start_df, batch_id)
        history_df = filter_by_users(
            histories_table.read_around(cold_start_df), cold_start_df
        )
        vectors_df = fold_in_users(history_df, tracks_df, gram, objective)
        vectors_table.upsert(
            vectors_df.select("user_id", F.col("plays").alias("n_events"), "features"),
            batch_id,
        )

    plays_df = deduplicate_events(
        events.filter(has_ids()).select("event_id", *PAIR_COLUMNS)
    )
    query = start_query(
        plays_df, update_vectors, f"{out}/checkpoints/vectors", "append", options
    )
    return StreamJob([query], vectors_table.read)


def refresh_unseen_lists(
    events: DataFrame,
    train: DataFrame,
    out: str,
    k: int = LIST_LENGTH,
    pool_size: int = POOL_SIZE,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain each active user's top ``k`` unheard tracks from the candidate pool in ``out/lists``.

    Per-user state is the set of pool tracks they have played, so it is bounded by the pool size and
    unaffected by redeliveries. The pool is built from ``train`` on the first run and stays fixed.
    """
    spark = events.sparkSession
    pool_df = write_if_absent(
        spark, f"{out}/pool", lambda: top_tracks(compute_track_scores(train), pool_size)
    )
    history_df = write_if_absent(
        spark,
        f"{out}/heard",
        lambda: collect_heard_pool_tracks(train, pool_df, "track_id"),
    )
    table = VersionedTable(spark, f"{out}/lists", LISTS_SCHEMA, ["user_id"])

    def update_lists(batch_df: DataFrame, batch_id: int) -> None:
        users_df = repartition_for_parallelism(batch_df, "user_id").join(
            history_df.toDF("user_id", "earlier"), "user_id", "left"
        )
        heard = F.array_union("heard", coalesce_array("earlier"))
        candidates = F.col("pool")
        tracks = F.slice(
            F.array_except(F.slice(candidates, 1, k + F.size(heard)), heard), 1, k
        )
        lists_df = users_df.withColumn(
            "pool", pool_to_array(pool_df, "track_id")
        ).select(
            "user_id",
            tracks.alias("tracks"),
            (F.size(candidates) - F.size(heard)).alias("n_left"),
        )
        table.upsert(lists_df, batch_id)

    heard_df = collect_heard_pool_tracks(events, pool_df, "track_id")
    query = start_query(
        heard_df, update_lists, f"{out}/checkpoints/lists", "update", options
    )
    return StreamJob([query], table.read)


def follow_list_hits(
    events: DataFrame,
    lists: DataFrame,
    out: str,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain hit counts and mean reciprocal rank per recommender and day in ``out/daily``.

    A hit is a play of a recommended track. ``lists`` is ``(recommender, user_id, tracks)``, and
    only users with a list are counted.
    """
    keys = ["recommender", "received_date"]
    n_events = F.col("n_events")
    merge_exprs = {
        "n_events": F.sum(n_events),
        "n_hits": F.sum("n_hits"),
        "mean_reciprocal_rank": F.sum(n_events * F.col("mean_reciprocal_rank"))
        / F.sum(n_events),
    }
    table = VersionedTable(
        events.sparkSession, f"{out}/daily", HITS_SCHEMA, keys, merge_exprs
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        dated_plays_df = batch_df.select(
            *PAIR_COLUMNS, to_utc_date("received_at").alias("received_date")
        )
        daily_metrics_df = (
            find_first_positions(dated_plays_df, lists)
            .groupBy(keys)
            .agg(
                F.count("*").alias("n_events"),
                F.count("position").alias("n_hits"),
                F.avg(F.coalesce(1 / F.col("position"), F.lit(0.0))).alias(
                    "mean_reciprocal_rank"
                ),
            )
        )
        table.upsert(daily_metrics_df, batch_id)

    plays_df = deduplicate_events(events.filter(has_ids()))
    query = start_query(
        plays_df, update_metrics, f"{out}/checkpoints/daily", "append", options
    )
    return StreamJob([query], table.read)
