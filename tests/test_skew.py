import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from earshot.operators.plays import filter_by_users
from earshot.operators.popularity import add_top_unheard_tracks
from earshot.operators.ranking import add_running_totals, top_k_per_group
from earshot.operators.skew import broadcast_if_small, join_lookup_table, shard_hot_keys
from earshot.session import overridden, create_small_df
from tests.helpers import (
    SCALED_DOWN_CONF,
    assert_rows_equal,
    get_physical_plan,
    make_plays_df,
    collect_sorted_rows,
    stage_totals,
)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of which have the hot key 0."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "hash(id) AS value")


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1, "x"), ("a", 2, "x"), (None, 4, None)]),
        ("left", [("a", 1, "x"), ("a", 2, "x"), ("b", 3, None), (None, 4, None)]),
        ("left_semi", [("a", 1), ("a", 2), (None, 4)]),
        ("left_anti", [("b", 3)]),
    ],
)
def test_lookup_join_is_null_safe(spark, how, expected):
    df = create_small_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int"
    )
    lookup_df = create_small_df(
        spark, [("a", "x"), (None, None), ("c", "z")], "key string, label string"
    )
    assert_rows_equal(join_lookup_table(df, lookup_df, "key", how), expected)
    assert join_lookup_table(df, lookup_df.dropna(), "key").count() == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_between_aggregations_uses_skew_join(spark, skewed, how):
    with overridden(spark, SCALED_DOWN_CONF):
        joined_df = join_lookup_table(skewed, skewed.groupBy("key").count(), "key", how)
        result_df = joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        assert len(result_df.collect()) == 40_001
        assert "skew=true" in get_physical_plan(result_df)


def test_broadcast_uses_row_count_instead_of_size_estimate(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(1L, 1000L)) AS id")
    large_df = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        join_lookup_table(large_df, broadcast_if_small(exploded_df, 1000), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup_table(large_df, broadcast_if_small(exploded_df, 999), "id")
    )


def test_running_totals_match_window_sum(spark, skewed):
    df = skewed.withColumn("key", F.nullif(F.col("key") % 5, F.lit(1)))
    expected_df = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("value"))
    )
    with overridden(spark, SCALED_DOWN_CONF):
        assert_rows_equal(
            add_running_totals(df, ["key"], ["value"], F.col("value"), "total"),
            collect_sorted_rows(expected_df),
        )


def test_only_hot_keys_are_sharded(skewed):
    shard_counts_df = (
        shard_hot_keys(skewed, "key", "value", 5000, 1000)
        .groupBy("key", "shard", "hot_size")
        .count()
    )
    hot_shards = collect_sorted_rows(
        shard_counts_df.filter("hot_size > 0 OR shard > 0")
    )
    assert [row[:3] for row in hot_shards] == [
        (0, shard, 20_000) for shard in range(20)
    ]
    assert max(row[3] for row in hot_shards) < 1200


def test_top_k_is_limited_before_shuffle(skewed):
    assert "row_number(), 5, Partial" in get_physical_plan(
        top_k_per_group(skewed, ["key"], ["value"], 5)
    )


def test_lists_within_first_chart_page_are_not_shuffled(spark):
    users_df = spark.range(1000).selectExpr("string(id) AS user_id")
    chart_df = spark.range(1000).selectExpr(
        "sha2(string(id), 512) AS track_id", "id AS place"
    )
    plays_df = make_plays_df(spark, [("0", "unlisted", 1)])
    with stage_totals(spark) as shuffle_metrics:
        assert (
            collect_sorted_rows(
                add_top_unheard_tracks(users_df, plays_df, chart_df, 500).select(
                    F.size("tracks"), "depth"
                )
            )
            == [(500, 500)] * 1000
        )
    assert 0 < shuffle_metrics["bytes"] < 5_000_000


def test_filter_by_users_avoids_sort(spark, skewed):
    df = skewed.withColumnRenamed("key", "user_id")
    with overridden(spark, SCALED_DOWN_CONF):
        filtered_df = filter_by_users(df, spark.range(3).toDF("user_id"))
        assert len(filtered_df.collect()) == 20_002 and "Sort" not in get_physical_plan(
            filtered_df
        )
