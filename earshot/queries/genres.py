"""Queries that join genre tags to plays and to the saved model's track vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import genres
from earshot.operators.neighbours import directed_points
from earshot.operators.plays import listeners
from earshot.operators.popularity import LIST_LENGTH
from earshot.operators.skew import join_lookup_table
from earshot.queries import sql
from earshot.session import materialize
from earshot.sources.dataset import SAVED_RANK, Dataset
from earshot.sources.genres import parse_genre_lines

GENRE_HOLDOUT_MODULUS = 5


def genre_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most-played tracks of each genre, with their share of the genre's plays."""
    data = Dataset(spark, folder)
    return genres.genre_charts(data.plays("train"), data.tags(), 50)


GENRE_CHARTS_SQL = f"""
WITH {sql.TRAIN_CTE}, {sql.TAGS_CTE}
SELECT genre, track_id, score, row_number() OVER (PARTITION BY genre ORDER BY place)::INT AS rank,
       score / nullif(sum(score) OVER (PARTITION BY genre), 0) AS share
FROM chart JOIN tags USING (track_id) QUALIFY rank <= 50"""


def recommend_by_favourite_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to each test user the 500 most-played unheard tracks of their favourite genre."""
    data = Dataset(spark, folder)
    return genres.recommend_by_genre(
        listeners(data.plays("test")), data.plays("train"), data.tags(), LIST_LENGTH
    )


FAVOURITE_GENRE_LISTS_SQL = f"""
WITH {sql.TRAIN_CTE}, {sql.HOLDOUT_CTE}, {sql.TAGS_CTE},
favourites AS (
    SELECT user_id, genre FROM train JOIN tags USING (track_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(play_count) DESC, genre) = 1),
users AS (SELECT * FROM test_users LEFT JOIN favourites USING (user_id)),
candidates AS (
    SELECT user_id, track_id, place FROM users JOIN tags USING (genre) JOIN chart USING (track_id)
    UNION ALL SELECT user_id, track_id, place FROM users JOIN chart ON genre IS NULL),
listed AS (
    SELECT user_id, list(track_id ORDER BY place)[:500] AS tracks
    FROM candidates ANTI JOIN train USING (user_id, track_id) GROUP BY user_id)
SELECT user_id, genre, coalesce(tracks, []) AS tracks FROM users LEFT JOIN listed USING (user_id)"""


def tag_track_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Join raw track ids and genres to the saved model's track vectors."""
    data = Dataset(spark, folder)
    return genres.tag_factors(
        data.table("track_factors"), data.table("track_codes"), data.tags()
    )


TAGGED_FACTORS_SQL = f"""
WITH {sql.TAGS_CTE}
SELECT track_id, genre, id, features
FROM tags JOIN track_codes USING (track_id) JOIN track_factors USING (id)"""


def track_factor_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the tagged track vectors into one column per factor, for tools that expect a matrix."""
    return genres.widen_vectors(tag_track_factors(spark, folder), SAVED_RANK)


FACTOR_MATRIX_SQL = f"""
SELECT track_id, genre, id, {", ".join(f"features[{i + 1}] AS f{i}" for i in range(SAVED_RANK))}
FROM ({TAGGED_FACTORS_SQL})"""


def factor_tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched and unmatched rows in the join between track vectors and genre tags."""
    data = Dataset(spark, folder)
    return genres.tag_coverage(
        data.table("track_factors"), data.table("track_codes"), data.tags()
    )


TAG_COVERAGE_SQL = f"""
WITH {sql.TAGS_CTE}
SELECT n_factors, n_tags, n_joined, n_factors - n_tagged AS untagged_factors,
       n_tags - n_joined AS unmatched_tags
FROM (SELECT count(*) AS n_factors FROM track_factors),
     (SELECT count(*) AS n_tags FROM tags),
     (SELECT count(*) AS n_joined, count(DISTINCT id) AS n_tagged FROM ({TAGGED_FACTORS_SQL}))"""


def genre_neighbour_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Measure genre separation using the genres of each track's 15 nearest neighbours."""
    data = Dataset(spark, folder)
    labels_df = materialize(
        join_lookup_table(data.tags(), data.table("track_codes"), "track_id").select(
            "id", "genre"
        )
    )
    vectors_df = directed_points(data.table("track_factors"), SAVED_RANK).join(
        labels_df, "id", "left_semi"
    )
    return genres.neighbour_mix(vectors_df, labels_df, 15)


NEIGHBOUR_MIX_SQL = f"""
WITH {sql.TAGS_CTE}, {sql.NONZERO_TRACK_VECTORS_CTE},
genres AS (SELECT id, genre FROM tags JOIN track_codes USING (track_id)),
points AS (SELECT * FROM directed SEMI JOIN genres USING (id)),
{sql.nearest("points", 15)}
SELECT a.genre, b.genre AS neighbour_genre, count(*) AS n_links,
       count(*) / sum(count(*)) OVER (PARTITION BY a.genre) AS share
FROM nearest JOIN genres a ON a.id = src JOIN genres b ON b.id = dst GROUP BY a.genre, b.genre"""


def predict_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Train a genre classifier on the track vectors and predict a genre for every track.

    A track's label is the genre on its first tag line. Every fifth line is held out as the
    ``check`` subset, which can be used to measure prediction accuracy.
    """
    data = Dataset(spark, folder)
    tag_lines_df = parse_genre_lines(data.table("genre_lines")).dropna()
    labels_df = tag_lines_df.groupBy("track_id").agg(
        F.min("line_no").alias("line_no"), F.min_by("genre", "line_no").alias("genre")
    )
    subset = (
        F.when(F.col("line_no").isNull(), "untagged")
        .when(F.col("line_no") % GENRE_HOLDOUT_MODULUS == 0, "check")
        .otherwise("train")
    )
    vectors_df = directed_points(data.vectors("track"), SAVED_RANK)
    tracks_df = materialize(
        vectors_df.join(labels_df, "track_id", "left").withColumn("subset", subset)
    )
    predictions_df = genres.predict_genres(
        tracks_df, tracks_df.filter(F.col("subset") == "train"), SAVED_RANK
    )
    return tracks_df.join(predictions_df, "id").select(
        "track_id", "subset", F.col("genre").alias("known_genre"), "predicted_genre"
    )
