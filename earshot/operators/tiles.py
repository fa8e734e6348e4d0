"""Partitioning of a large matrix product into tiles of bounded size, one per task.

Queries are hash-partitioned into batches (*lanes*) and the catalog into *blocks*; a *tile* pairs
one query batch with one block. Only vectors are shuffled. Their products are computed and reduced
within each task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.hashing import hash_bucket
from earshot.session import compute_task_count

BLOCK_SIZE = 131_072
RESULTS_PER_TILE = 4_000_000
QUERIES_PER_TILE = 65_536
MIN_QUERIES_PER_TILE = 400
MAX_PARTITIONS = 200_000


def group_by_tile(rows: DataFrame, n_tiles: int) -> GroupedData:
    """Group rows by ``tile``, with one partition per tile where possible.

    Hash partitioning would leave some tasks idle and give others several tiles, and adaptive query
    execution would coalesce tiles that are small in bytes but expensive to compute.
    """
    rows = rows.toDF(*rows.columns)
    if n_tiles > MAX_PARTITIONS:
        return rows.repartition(MAX_PARTITIONS, "tile").groupBy("tile")
    # Spark would reshuffle a single partition before a cogroup; an empty second partition avoids that at no cost.
    return rows.repartitionById(max(n_tiles, 2), "tile").groupBy("tile")


def cogroup_tiles(
    left: DataFrame,
    right: DataFrame,
    n_tiles: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``tile`` and apply ``func`` to each tile's left and right rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    tiles = group_by_tile(left, n_tiles).cogroup(group_by_tile(right, n_tiles))
    return tiles.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table).cast(
            arrow_schema
        ),
        spark_schema,
    )


def compute_query_batch_size(spark: SparkSession, n_visits: int, per_query: int) -> int:
    """Return the number of queries per tile, given ``n_visits`` query-to-tile assignments in total."""
    max_batch_size = min(QUERIES_PER_TILE, max(1, RESULTS_PER_TILE // per_query))
    return max(
        1,
        ceil(
            n_visits
            / compute_task_count(spark, n_visits, MIN_QUERIES_PER_TILE, max_batch_size)
        ),
    )


@dataclass(frozen=True)
class Grid:
    """A grid of query batches (``lanes``) by catalog ``blocks``, with tile ids starting at ``first``. Sizes may be columns."""

    lanes: int | Column
    blocks: int | Column
    first: int | Column = 0

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        n_queries: int,
        n_catalog: int,
        per_query: int,
        block_size: int,
    ) -> "Grid":
        """Build a grid whose tiles each fit in a task, given ``per_query`` input and output values per query."""
        blocks = max(1, ceil(n_catalog / block_size))
        return cls(
            max(
                1,
                ceil(
                    n_queries
                    / compute_query_batch_size(spark, n_queries * blocks, per_query)
                ),
            ),
            blocks,
        )

    @property
    def n_tiles(self) -> int:
        """The number of tiles."""
        return self.lanes * self.blocks

    def query_tiles(self, query: str) -> Column:
        """Return a column that explodes each query into the ``tile`` ids of its batch."""
        start = self.first + hash_bucket(self.lanes, query) * self.blocks
        return F.explode(F.sequence(start, start + self.blocks - 1)).alias("tile")

    def catalog_tiles(self, entry: str) -> Column:
        """Return a column that explodes each catalog entry into the ``tile`` ids of its block."""
        start = self.first + hash_bucket(self.blocks, entry)
        end = start + (self.lanes - 1) * self.blocks
        return F.explode(F.sequence(start, end, F.lit(self.blocks))).alias("tile")

    def shared_tile(self, query: str, entry: str) -> Column:
        """Return the id of the single ``tile`` that contains both a query and a catalog entry."""
        batch_index = hash_bucket(self.lanes, query)
        block_index = hash_bucket(self.blocks, entry)
        return (self.first + batch_index * self.blocks + block_index).alias("tile")
