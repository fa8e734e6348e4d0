"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

TRAIN_CTE = """
train AS (
    SELECT user_id, track_id, coalesce(play_count, 0) AS play_count
    FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL),
pairs AS (SELECT user_id, track_id, sum(play_count)::BIGINT AS plays FROM train GROUP BY ALL),
chart AS (
    SELECT track_id, sum(play_count)::BIGINT AS score,
           row_number() OVER (ORDER BY sum(play_count) DESC, track_id) AS place
    FROM train GROUP BY track_id)"""

SPLIT_ROWS_CTE = """
split_rows AS (
    SELECT 'train' AS split_name, * FROM plays_train
    UNION ALL SELECT 'validation', * FROM plays_validation
    UNION ALL SELECT 'test', * FROM plays_test)"""

HOLDOUT_CTE = """
held_rows AS (
    SELECT 'validation' AS split_name, * FROM plays_validation
    UNION ALL SELECT 'test', * FROM plays_test),
held AS (
    SELECT DISTINCT split_name, user_id, track_id
    FROM held_rows WHERE user_id IS NOT NULL AND track_id IS NOT NULL),
validation_users AS (SELECT DISTINCT user_id FROM held WHERE split_name = 'validation'),
test_users AS (SELECT DISTINCT user_id FROM held WHERE split_name = 'test')"""

INDEXES_CTE = ",".join(
    f"""
{side}_index AS (
    SELECT {side}_id, row_number() OVER (ORDER BY count(*) DESC, {side}_id) - 1 AS {side}_idx,
           count(*) AS n_rows, coalesce(sum(play_count), 0)::BIGINT AS total_plays
    FROM plays_train WHERE {side}_id IS NOT NULL GROUP BY {side}_id)"""
    for side in ("user", "track")
)

TAGS_CTE = """
tag_lines AS (
    SELECT line_no,
           nullif(split_part(raw_line, chr(9), 1), '') AS track_id,
           nullif(split_part(raw_line, chr(9), 2), '') AS genre
    FROM genre_lines WHERE NOT starts_with(raw_line, '#') AND trim(raw_line, ' ' || chr(9)) <> ''),
tags AS (
    SELECT DISTINCT track_id, genre FROM tag_lines WHERE track_id IS NOT NULL AND genre IS NOT NULL)"""

VALID_VECTOR_PREDICATE = (
    "len(features) = 100 AND len([v FOR v IN features IF isfinite(v)]) = 100"
)

VECTORS_CTE = ",".join(
    f"""
{side}_vectors AS MATERIALIZED (
    SELECT {side}_id, features::DOUBLE[] AS {side}_vector
    FROM {side}_factors JOIN {side}_codes USING (id) WHERE {VALID_VECTOR_PREDICATE})"""
    for side in ("user", "track")
)

SCORE_EXPR = "list_dot_product(user_vector, track_vector)"

NONZERO_TRACK_VECTORS_CTE = f"""
directed AS MATERIALIZED (
    SELECT id, features::DOUBLE[] AS vector
    FROM track_factors WHERE {VALID_VECTOR_PREDICATE} AND len([v FOR v IN features IF v <> 0]) > 0)"""

LISTS_CTE = """
lists AS (
    SELECT recommender, user_id, coalesce([e.track_id FOR e IN recommendations], []) AS tracks
    FROM submitted_lists),
list_entries AS (
    SELECT recommender, user_id, unnest(tracks) AS track_id, generate_subscripts(tracks, 1) AS pos
    FROM lists)"""

EVENTS_CTE = """
plays AS (SELECT DISTINCT * FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL)"""


def build_average_precision_cte(
    truth_table: str, entries_table: str, group_keys: str, join_keys: str
) -> str:
    """Build the ``aps`` CTE: average precision per ``group_keys``, matching hits on ``join_keys``."""
    return f"""
hits AS (
    SELECT {group_keys}, row_number() OVER (PARTITION BY {group_keys} ORDER BY pos) / pos AS hit_share
    FROM {truth_table} JOIN {entries_table} USING ({join_keys})),
aps AS (
    SELECT {group_keys}, n_relevant, count(hit_share) AS n_hits,
           coalesce(sum(hit_share), 0) / n_relevant AS ap
    FROM (SELECT {group_keys}, count(*) AS n_relevant FROM {truth_table} GROUP BY ALL)
    LEFT JOIN hits USING ({group_keys}) GROUP BY {group_keys}, n_relevant)"""


def nearest(vectors_table: str, k: int) -> str:
    """Build the ``nearest`` CTE: brute-force ``k`` nearest neighbours of each ``(id, vector)`` row."""
    return f"""
nearest AS (
    SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY distance, dst)::INT AS rank, distance
    FROM (SELECT a.id AS src, b.id AS dst,
                 abs(round(1 - list_cosine_similarity(a.vector, b.vector), 9)) AS distance
          FROM {vectors_table} a JOIN {vectors_table} b ON a.id <> b.id)
    QUALIFY rank <= {k})"""
