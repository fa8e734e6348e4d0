"""Joins and aggregations that keep partitions balanced under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.session import materialize

MAX_BROADCAST_ROWS = 1_000_000
# Roughly the number of narrow rows that fit within Spark's default broadcast threshold.
MIN_ROWS_FOR_HASH_JOIN = 200_000
# A key's rows are colocated in one partition only up to this row count.
MOST_ROWS_TOGETHER = 50_000


def join_lookup_table(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the table if it measures it as small, and otherwise splits skewed partitions.
    However, it skips the split when the join shares its partitioning with an upstream or downstream
    aggregation, which is the usual case here. Null-safe join keys are partitioned differently from
    plain ones, so this join never shares its partitioning and can always be split.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    for key, alias in aliases.items():
        table = table.withColumnRenamed(key, alias)
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    return rows.join(table, F.expr(join_condition), how).drop(*aliases.values())


def broadcast_if_small(
    table: DataFrame, most_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize and count a narrow table, then hint a broadcast join if it is small or a sort-merge join otherwise.

    Without a hint, Spark starts shuffling the other side of the join before it knows this table's size.
    """
    materialized = materialize(table)
    return (
        F.broadcast(materialized)
        if materialized.count() <= most_rows
        else materialized.hint("merge")
    )


def hint_hash_join_if_large(table: DataFrame) -> DataFrame:
    """Count a materialized narrow table and, if it is large, hint a shuffle hash join to avoid sorting the other side."""
    return (
        table.hint("shuffle_hash") if table.count() >= MIN_ROWS_FOR_HASH_JOIN else table
    )


def flag_members(rows: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``members``, which must be distinct."""
    joined = join_lookup_table(
        rows, members.withColumn(flag_col, F.lit(True)), members.columns, "left"
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def find_hot_keys(rows: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return ``(key, hot_size)`` for keys with more than ``threshold`` rows, where ``hot_size`` is the row count."""
    return (
        rows.groupBy(key)
        .agg(F.count("*").alias("hot_size"))
        .filter(F.col("hot_size") > threshold)
    )


def add_shard_column(
    rows: DataFrame, hot_keys: DataFrame, shard_by: str, shard_size: int
) -> DataFrame:
    """Shard rows as in ``shard_hot_keys``, using precomputed ``hot_keys``. No shuffle is needed if they are broadcast."""
    shard = hash_bucket(F.ceil(F.col("hot_size") / shard_size), shard_by)
    return (
        join_lookup_table(rows, hot_keys, hot_keys.columns[0], "left")
        .withColumn("shard", shard)
        .fillna(0, ["hot_size", "shard"])
    )


def shard_hot_keys(
    rows: DataFrame, key: str, shard_by: str, threshold: int, shard_size: int
) -> DataFrame:
    """Add a ``shard`` column that salts keys with more than ``threshold`` rows into groups of about ``shard_size``.

    ``hot_size`` is the row count for hot keys and 0 for all others. ``shard_by`` must vary across
    a key's rows.
    """
    return add_shard_column(
        rows, find_hot_keys(rows, key, threshold), shard_by, shard_size
    )


def aggregate_within_partition_key(
    rows: DataFrame, owner: str, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate by ``keys``, colocating groups that share the partition key ``owner``.

    Partitioning by all keys would scatter the rows of each ``owner`` value, so every downstream shuffle
    and file would store that value once per row. Only hot values are spread across partitions.
    """
    hashed = rows.withColumn("_owner", F.hash(owner))
    hot_keys = broadcast_if_small(find_hot_keys(hashed, "_owner", MOST_ROWS_TOGETHER))
    regular_rows, hot_rows = (
        join_lookup_table(hashed, hot_keys, "_owner", how).drop("_owner")
        for how in ("left_anti", "left_semi")
    )
    return (
        regular_rows.repartition(owner)
        .groupBy(*keys)
        .agg(*aggregations)
        .union(hot_rows.groupBy(*keys).agg(*aggregations))
    )


def repartition_for_parallelism(
    rows: DataFrame, *keys: str, fewest_tasks: int = 1
) -> DataFrame:
    """Repartition to use every core for a step whose per-row cost or fan-out Spark underestimates."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = max(
        shuffle_partitions, 2 * spark.sparkContext.defaultParallelism, fewest_tasks + 1
    )
    # Spark optimizes away a repartition that matches its default shuffle, and may then coalesce the partitions.
    return rows.repartition(
        target_partitions - (target_partitions == shuffle_partitions), *keys
    )
