"""Row numbering and top-k selection that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.lists import array_literal, collect_sorted_list
from earshot.operators.skew import join_lookup_table, repartition_for_parallelism
from earshot.session import materialize

# monotonically_increasing_id stores the row offset in this many low bits, and the partition id above them.
ROW_OFFSET_BITS = 33
# Parquet stops dictionary encoding once the dictionary, including a length prefix per value, reaches 1 MiB.
ID_BYTES_PER_TASK, LENGTH_BYTES = 900_000, 4


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 0. The ordering must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using the
    partition row counts. Range bounds are sampled, so the sorted rows are materialized to keep them stable.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, ROW_OFFSET_BITS)
    row_offset = F.col(output_col) % 2**ROW_OFFSET_BITS
    n_partitions = sorted_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if n_partitions > 1
        else {}
    )
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    partition_offset = F.get(array_literal(offsets, "bigint"), partition_id.cast("int"))
    return sorted_df.withColumn(output_col, partition_offset + row_offset)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Rows are range-partitioned, so a skewed group is summed by many tasks. Only one subtotal per range
    passes through the group-level window. Integer and decimal sums don't depend on the range bounds.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*by, "_range").agg(F.sum(value).alias("_total"))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_total = F.coalesce(
        F.sum("_total").over(preceding_window), F.lit(0)
    ).alias("_before")
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(output_col, F.sum(value).over(running_window))
    joined = join_lookup_table(
        local_totals, subtotals.select(*by, "_range", preceding_total), [*by, "_range"]
    )
    return joined.withColumn(output_col, F.col(output_col) + F.col("_before")).drop(
        "_range", "_before"
    )


def top_n(df: DataFrame, score_col: str, key: str, n: int) -> DataFrame:
    """Return ``(key, score_col, rank)`` for the top ``n`` rows by descending score, breaking ties by key."""
    top_rows = df.orderBy(F.desc(score_col), key).limit(n)
    entries = top_rows.agg(
        collect_sorted_list(F.struct(key, score_col), -F.col(score_col)).alias(
            "entries"
        )
    )
    return entries.select(F.posexplode("entries")).select(
        "col.*", (F.col("pos") + 1).alias("rank")
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number as ``rank``.

    Spark applies the limit before and after the shuffle, so each task emits at most ``k``
    rows of a skewed group. For ``k`` above 1000, raise
    ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)


def top_k_with_ties(
    df: DataFrame, by: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Return the rows of each group that rank in the top ``k`` by descending score. Ties share a ``rank``.

    The number of tied rows is unbounded, so the window runs only over each group's distinct scores.
    """
    score_counts = top_k_per_group(
        df.groupBy(*by, score_col).count(), by, [F.desc(score_col)], k
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy(F.desc(score_col))
    )
    ranks = score_counts.select(
        *by, score_col, (cumulative_count - F.col("count") + 1).alias("rank")
    )
    top_ranks = ranks.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )
    return join_lookup_table(df, top_ranks, [*by, score_col])


def collect_ranked_lists(recommendations: DataFrame, *by: str) -> DataFrame:
    """Aggregate top-k rows ``(*by, user_id, track_id, rank)`` into one rank-ordered ``tracks`` array per list."""
    tracks = collect_sorted_list("track_id", "rank").alias("tracks")
    return recommendations.groupBy(*by, "user_id").agg(tracks)


def compute_ranked_prefixes(lists: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each list's ``recommendations`` and rank the entries by rating. Ties share a rank.

    ``prefix`` holds the tracks rated at least as high as the entry, and ``pos`` is the entry's
    original 1-based position. Entries with a null track or a null or NaN rating are dropped.

    Prefixes repeat each track id many times. The number of ids per task is limited so that its
    Parquet output stays dictionary-encoded, regardless of the number of lists.
    """
    indexed_entries = F.transform(
        "recommendations",
        lambda entry, i: F.struct(
            (-entry.rating).alias("order"),
            entry.track_id.alias("track_id"),
            (i + 1).alias("pos"),
            entry.rating.alias("rating"),
        ),
    )
    valid_entries = F.filter(
        indexed_entries,
        lambda e: e.track_id.isNotNull() & e.rating.isNotNull() & ~F.isnan(e.rating),
    )
    track_ids = lists.select(F.explode("recommendations.track_id").alias("id"))
    id_bytes = track_ids.agg(F.sum(F.octet_length("id") + LENGTH_BYTES)).first()[0] or 0
    repartitioned = repartition_for_parallelism(
        lists, *by, fewest_tasks=ceil(id_bytes / ID_BYTES_PER_TASK)
    )
    sorted_lists = repartitioned.select(
        *by, F.sort_array(valid_entries).alias("entries")
    )
    array_columns = {
        "tracks": F.col("entries.track_id"),
        "ratings": F.col("entries.rating"),
    }
    with_arrays = sorted_lists.withColumns(
        {**array_columns, "rising": F.reverse(array_columns["ratings"])}
    )
    n_lower_rated = F.array_position("rising", F.col("rating")).cast("int") - 1
    return with_arrays.select("*", F.inline("entries")).select(
        *by,
        "pos",
        "track_id",
        "rating",
        F.array_position("ratings", F.col("rating")).cast("int").alias("rank"),
        F.slice("tracks", 1, F.size("tracks") - n_lower_rated).alias("prefix"),
    )
