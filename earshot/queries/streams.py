"""Streaming jobs that run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.evaluation import to_track_lists
from earshot.queries import sql
from earshot.session import make_scratch_path, compute_task_count
from earshot.sources.dataset import SAVED_RANK, TABLES, Dataset
from earshot.streaming import charts, serving
from earshot.streaming.runner import StreamOptions, read_file_stream

BYTES_PER_PARTITION = 512 * 2**20


def _read_table_stream(data: Dataset, table: str = "play_log") -> DataFrame:
    return read_file_stream(data.spark, data.path(table), TABLES[table])


def _build_stream_options(data: Dataset, table: str = "play_log") -> StreamOptions:
    """Build options with one state partition per core, or more if the input size requires it."""
    return StreamOptions(
        state_partitions=compute_task_count(
            data.spark, data.size(table), 1, BYTES_PER_PARTITION
        )
    )


def stream_play_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Aggregate the play event stream into running play counts per user and track."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "play-counts")
    return charts.count_plays(
        _read_table_stream(data), out, options=_build_stream_options(data)
    ).finish()


EVENT_COUNTS_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT user_id, track_id, count(*) AS play_count,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM plays GROUP BY ALL"""


def stream_top_tracks(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update the popularity baseline's top 500 tracks as play count files arrive."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "top-tracks")
    plays_df = _read_table_stream(data, "plays_train")
    options = _build_stream_options(data, "plays_train")
    return charts.track_top_list(plays_df, out, options=options).finish()


TOP_LIST_SQL = f"""
WITH {sql.TRAIN_CTE} SELECT track_id, score, place::INT AS rank FROM chart WHERE place <= 500"""


def stream_daily_chart(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Rank each day's 20 most-played tracks by event time, excluding events that arrive too late."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "daily-chart")
    return charts.chart_days(
        _read_table_stream(data), out, options=_build_stream_options(data)
    ).finish()


DAILY_CHART_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT *, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, track_id)::INT AS rank
FROM (SELECT make_timestamp(epoch_us(played_at))::DATE AS play_date, track_id,
             count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM plays WHERE epoch_us(received_at) - epoch_us(played_at) <= 48 * 3600000000 GROUP BY ALL)
QUALIFY rank <= 20"""


def stream_encode_plays(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Encode incoming plays with the saved model's id mappings and flag cold-start events."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "encoded")
    id_mappings = data.table("user_codes"), data.table("track_codes")
    return serving.encode_events(
        _read_table_stream(data), *id_mappings, out, _build_stream_options(data)
    ).finish()


ENCODED_EVENTS_SQL = """
SELECT DISTINCT event_id,
       coalesce(u.id, (SELECT max(id) + 1 FROM user_codes), 0) AS user_idx,
       coalesce(t.id, (SELECT max(id) + 1 FROM track_codes), 0) AS track_idx,
       played_at, u.id IS NULL OR t.id IS NULL AS cold_start
FROM play_log LEFT JOIN user_codes u USING (user_id) LEFT JOIN track_codes t USING (track_id)"""


def stream_fold_in_users(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Fold in users missing from the saved model, updating their vectors as their plays arrive."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "folded-in")
    model_args = data.table("user_codes"), data.vectors("track"), SAVED_RANK
    return serving.fold_in_arrivals(
        _read_table_stream(data), *model_args, out, options=_build_stream_options(data)
    ).finish()


def stream_unseen_popular_lists(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update each active user's list of unheard popular tracks as their plays arrive."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "unseen-lists")
    events_df = _read_table_stream(data)
    train_df = data.plays("train")
    return serving.refresh_unseen_lists(
        events_df, train_df, out, options=_build_stream_options(data)
    ).finish()


ACTIVE_UNSEEN_LISTS_SQL = f"""
WITH {sql.TRAIN_CTE}, {sql.EVENTS_CTE},
users AS (SELECT DISTINCT user_id FROM plays),
unheard AS (
    SELECT user_id, list(track_id ORDER BY place) AS tracks
    FROM (SELECT * FROM users JOIN chart ON place <= 1000)
    ANTI JOIN train USING (user_id, track_id) ANTI JOIN plays USING (user_id, track_id)
    GROUP BY user_id)
SELECT user_id, coalesce(tracks[:500], []) AS tracks, coalesce(len(tracks), 0)::INT AS n_left
FROM users LEFT JOIN unheard USING (user_id)"""


def stream_list_hits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Compute each recommender's daily hit count and mean reciprocal rank from incoming plays."""
    data = Dataset(spark, folder)
    out = out or make_scratch_path(spark, "list-hits")
    lists_df = to_track_lists(data.table("submitted_lists"))
    return serving.follow_list_hits(
        _read_table_stream(data), lists_df, out, _build_stream_options(data)
    ).finish()


DAILY_LIST_HITS_SQL = f"""
WITH {sql.EVENTS_CTE}, {sql.LISTS_CTE}
SELECT recommender, make_timestamp(epoch_us(received_at))::DATE AS received_date,
       count(*) AS n_events, count(list_position(tracks, track_id)) AS n_hits,
       avg(coalesce(1 / list_position(tracks, track_id), 0)) AS mean_reciprocal_rank
FROM plays JOIN lists USING (user_id) GROUP BY ALL"""
