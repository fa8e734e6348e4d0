"""Streaming play counts and top-track charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.dates import to_utc_date
from earshot.operators.plays import PAIR_COLUMNS, has_ids
from earshot.operators.popularity import LIST_LENGTH, top_tracks, compute_track_scores
from earshot.operators.ranking import top_k_per_group
from earshot.sources.versioned import PartitionedTable, VersionedTable
from earshot.streaming.runner import (
    StreamJob,
    StreamOptions,
    append_to_folder,
    deduplicate_events,
    start_query,
)

MICROS_PER_HOUR = 3_600_000_000

COUNTS_SCHEMA = (
    "user_id string, track_id string, play_count bigint, "
    "first_played_at timestamp, last_played_at timestamp"
)
TOP_TRACKS_SCHEMA = "track_id string, score bigint, rank int"
LISTENS_SCHEMA = "play_date date, track_id string, user_id string, plays bigint"
CHART_SCHEMA = (
    "play_date date, track_id string, plays bigint, listeners bigint, rank int"
)


def count_plays(
    events: DataFrame, out: str, options: StreamOptions = StreamOptions()
) -> StreamJob:
    """Maintain play counts per user and track in ``out/counts``. Events missing IDs go to ``quarantine``."""
    table = VersionedTable(
        events.sparkSession, f"{out}/counts", COUNTS_SCHEMA, PAIR_COLUMNS
    )
    counts_df = (
        deduplicate_events(events.filter(has_ids()))
        .groupBy(PAIR_COLUMNS)
        .agg(
            F.count("*").alias("play_count"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )
    counts_query = start_query(
        counts_df, table.upsert, f"{out}/checkpoints/counts", "update", options
    )
    quarantine_job = append_to_folder(
        deduplicate_events(events.filter(~has_ids())), out, "quarantine", options
    )
    return StreamJob([counts_query, *quarantine_job.queries], table.read)


def track_top_list(
    plays: DataFrame,
    out: str,
    k: int = LIST_LENGTH,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Publish the ``k`` most-played tracks to ``out/top`` after each batch of play counts.

    Counts can be negative, so a track can enter the top ``k`` without any new plays. The ranking
    is therefore computed from all running totals, not just the updated ones.
    """
    table = VersionedTable(
        plays.sparkSession, f"{out}/top", TOP_TRACKS_SCHEMA, ["rank"]
    )
    top_scores_df = (
        compute_track_scores(plays).orderBy(F.desc("score"), "track_id").limit(k)
    )

    def publish_top_tracks(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(top_tracks(batch_df, k), batch_id)

    query = start_query(
        top_scores_df, publish_top_tracks, f"{out}/checkpoints/top", "complete", options
    )
    return StreamJob([query], table.read)


def chart_days(
    events: DataFrame,
    out: str,
    k: int = 20,
    late_hours: int = 48,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain the ``k`` most-played tracks per UTC day, by event time, in ``out/chart``.

    Events with a null timestamp, or received more than ``late_hours`` after they were played, go
    to ``out/set_aside``. Lateness is evaluated per event, because a watermark would make the chart
    depend on arrival order and on clock skew from devices that run ahead.

    To avoid hot keys, events are shuffled by event ID and pre-aggregated by day, track and user.
    ``out/listens`` stores those counts, and each batch rolls up only the days it affects.
    """
    spark = events.sparkSession
    day_track_keys = ["play_date", "track_id"]
    chart_table = VersionedTable(
        spark, f"{out}/chart", CHART_SCHEMA, ["play_date", "rank"]
    )
    listens_table = PartitionedTable(
        spark,
        f"{out}/listens",
        LISTENS_SCHEMA,
        [*day_track_keys, "user_id"],
        partition=F.unix_date("play_date"),
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("played_at")
    is_on_time = F.coalesce(delay_micros <= late_hours * MICROS_PER_HOUR, F.lit(False))
    plays_df = events.filter(has_ids())

    counts_df = (
        deduplicate_events(plays_df.filter(is_on_time))
        .groupBy(to_utc_date("played_at").alias("play_date"), "track_id", "user_id")
        .agg(F.count("*").alias("plays"))
    )

    def update_chart(batch_df: DataFrame, batch_id: int) -> None:
        listens_table.upsert(batch_df, batch_id)
        totals = listens_table.read_around(batch_df).groupBy(day_track_keys)
        totals = totals.agg(
            F.sum("plays").alias("plays"), F.count("*").alias("listeners")
        )
        chart_table.upsert(
            top_k_per_group(totals, ["play_date"], [F.desc("plays"), "track_id"], k),
            batch_id,
        )

    chart_query = start_query(
        counts_df, update_chart, f"{out}/checkpoints/chart", "update", options
    )
    late_events_job = append_to_folder(
        deduplicate_events(plays_df.filter(~is_on_time)), out, "set_aside", options
    )
    return StreamJob([chart_query, *late_events_job.queries], chart_table.read)
