"""Test that streaming jobs and incremental merges match batch results regardless of batching, restarts and replays."""

import random
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from earshot.operators.evaluation import to_track_lists
from earshot.plans.merging import PlayCountStore
from earshot.queries import streams
from earshot.queries.preparation import MERGED_COUNTS_SQL
from earshot.sources.dataset import TABLES, Dataset
from earshot.sources.versioned import VersionedTable
from earshot.streaming import charts, serving
from earshot.streaming.runner import (
    STATE_STORE_DEFAULTS,
    StreamOptions,
    read_file_stream,
)
from tests import datasets
from tests.helpers import (
    assert_matches_sql,
    solve_als_half_step,
    build_count_matrix,
    fail,
    load_vectors_by_raw_id,
    collect_sorted_rows,
    read_stored_rows,
)


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.fixture
def run_in_pieces(spark, awkward, tmp_path):
    """Return a runner that streams a table in random order as three micro-batches, replaying the second on restart."""

    def run(start_job, *inputs, table="play_log"):
        rows = read_stored_rows(awkward, table)
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        random.Random(0).shuffle(rows)
        input_dir.mkdir()
        for batch_ids in ([0, 1], [2]):
            for batch_id in batch_ids:
                datasets.write_rows(
                    input_dir / f"{batch_id}.parquet",
                    rows[batch_id::3],
                    datasets.SCHEMAS[table],
                )
            # Simulate a crash after the job writes its tables but before it commits the batch to the checkpoint.
            for commit_file in output_dir.glob("checkpoints/*/commits/*1*"):
                commit_file.unlink()
            stream_df = read_file_stream(
                spark, str(input_dir), TABLES[table], files_per_batch=1
            )
            result_df = start_job(
                stream_df,
                *inputs,
                str(output_dir),
                options=StreamOptions(state_partitions=2),
            ).finish()
        return result_df

    return run


def assert_side_output(spark, path, data_dir, condition):
    expected_sql = f"SELECT DISTINCT * FROM play_log WHERE {condition}"
    assert_matches_sql(
        spark.read.parquet(str(path)).drop("batch"), data_dir, expected_sql
    )


def assert_folded_in(result_df, data_dir):
    track_vectors = load_vectors_by_raw_id(data_dir, "track")
    known_users = {user for _, user in read_stored_rows(data_dir, "user_codes")}
    play_counts = Counter(
        event[1:3]
        for event in set(read_stored_rows(data_dir, "play_log"))
        if event[2] in track_vectors
    )
    new_users = sorted({user for user, _ in play_counts} - known_users - {None})
    count_matrix = build_count_matrix(play_counts, new_users, track_vectors)
    rows = collect_sorted_rows(result_df)
    assert [row[:2] for row in rows] == list(zip(new_users, count_matrix.sum(axis=1)))
    expected = solve_als_half_step(count_matrix, np.array(list(track_vectors.values())))
    assert np.allclose([row[2] for row in rows], expected, atol=1e-10)


def test_play_counts(spark, awkward, run_in_pieces, tmp_path):
    assert_matches_sql(
        run_in_pieces(charts.count_plays), awkward, streams.EVENT_COUNTS_SQL
    )
    assert_side_output(
        spark,
        tmp_path / "out" / "quarantine",
        awkward,
        "user_id IS NULL OR track_id IS NULL",
    )
    assert [spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS] == [None] * len(
        STATE_STORE_DEFAULTS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_top_list(awkward, run_in_pieces, tmp_path):
    result_df = run_in_pieces(charts.track_top_list, table="plays_train")
    assert_matches_sql(result_df, awkward, streams.TOP_LIST_SQL)
    assert len(list((tmp_path / "out" / "top").iterdir())) == 3


def test_daily_chart(spark, awkward, run_in_pieces, tmp_path):
    assert_matches_sql(
        run_in_pieces(charts.chart_days), awkward, streams.DAILY_CHART_SQL
    )
    is_late = "(played_at IS NULL OR played_at < received_at - INTERVAL 48 HOUR)"
    has_ids = "user_id IS NOT NULL AND track_id IS NOT NULL"
    assert_side_output(
        spark, tmp_path / "out" / "set_aside", awkward, f"{has_ids} AND {is_late}"
    )


def test_daily_chart_distributes_hot_user_track_key(spark, tmp_path):
    noon = datetime(2024, 3, 4, 12, tzinfo=UTC)
    events = [
        (
            n,
            f"u{n % 97}" if n % 3 else "fan",
            f"t{n % 31}" if n % 3 else "hit",
            noon,
            noon,
        )
        for n in range(6000)
    ]
    data_dir = datasets.write_dataset(tmp_path, {"play_log": events + events[:500]})
    events_df = read_file_stream(
        spark, f"{data_dir}/play_log.parquet", TABLES["play_log"]
    )
    job = charts.chart_days(
        events_df, f"{data_dir}/out", options=StreamOptions(state_partitions=4)
    )
    assert_matches_sql(job.finish(), data_dir, streams.DAILY_CHART_SQL)
    # Only redelivered events hit an existing deduplication key; the hot key's plays are pre-aggregated per task.
    agg_state, dedup_state = job.queries[0].recentProgress[0].stateOperators
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] == 500
    assert agg_state.numRowsUpdated == len({event[1:3] for event in events})


def test_encoding(data, awkward, run_in_pieces):
    id_mappings = data.table("user_codes"), data.table("track_codes")
    result_df = run_in_pieces(serving.encode_events, *id_mappings)
    assert_matches_sql(result_df, awkward, streams.ENCODED_EVENTS_SQL)


def test_unseen_lists(data, awkward, run_in_pieces):
    result_df = run_in_pieces(serving.refresh_unseen_lists, data.plays("train"))
    assert_matches_sql(result_df, awkward, streams.ACTIVE_UNSEEN_LISTS_SQL)


def test_list_hits(data, awkward, run_in_pieces):
    track_lists_df = to_track_lists(data.table("submitted_lists"))
    result_df = run_in_pieces(serving.follow_list_hits, track_lists_df)
    assert_matches_sql(result_df, awkward, streams.DAILY_LIST_HITS_SQL)


def test_fold_in(data, awkward, run_in_pieces):
    model_args = data.table("user_codes"), data.vectors("track"), 100
    result_df = run_in_pieces(serving.fold_in_arrivals, *model_args)
    assert_folded_in(result_df, awkward)


def test_fold_in_from_single_file(spark, typical):
    assert_folded_in(streams.stream_fold_in_users(spark, typical), typical)


def test_failed_batch_is_reprocessed_on_restart(
    spark, data, awkward, tmp_path, monkeypatch
):
    events_df = read_file_stream(spark, data.path("play_log"), TABLES["play_log"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "upsert", fail)
        charts.count_plays(events_df, str(tmp_path)).finish()
    assert spark.streams.active == []
    assert_matches_sql(
        charts.count_plays(events_df, str(tmp_path)).finish(),
        awkward,
        streams.EVENT_COUNTS_SQL,
    )


def test_merge_is_idempotent_across_overlaps_replays_and_failures(
    spark, data, awkward, tmp_path, monkeypatch
):
    store = PlayCountStore(spark, str(tmp_path))
    events_df = data.table("play_log")
    with pytest.raises(ValueError, match="no starting counts"):
        store.merge(events_df)
    store.start_from(data.plays("train"))
    store.merge(events_df.filter("event_id >= 400"))
    counts_before_failure = collect_sorted_rows(store.counts.read())

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(VersionedTable, "upsert", fail)
        store.merge(events_df.filter("event_id < 200"))
    store.start_from(data.plays("train"))
    assert collect_sorted_rows(store.counts.read()) == counts_before_failure

    for batch_filter in (
        "event_id BETWEEN 150 AND 450",
        "false",
        "event_id < 200",
        "true",
    ):
        store.merge(events_df.filter(batch_filter))
    assert store.counts.version() == 3
    assert_matches_sql(store.counts.read(), awkward, MERGED_COUNTS_SQL)
