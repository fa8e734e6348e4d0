"""Block nested-loop scans that share a large table across tasks without replicating it.

A shuffle writes a block once per task that needs it, so shuffle size grows with the product of the two
tables. Here each table is stored once: the outer as *lanes* and the inner as *blocks*. In a *scan*, a
task holds one lane in memory and streams a bounded number of blocks, one at a time.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.matrices import (
    to_contiguous_array,
    pack_arrays,
    pack_arrays_compressed,
    unpack,
)
from earshot.operators.tiles import group_by_tile
from earshot.session import materialize, get_shared_dir

BLOCKS_PER_SCAN = 128
BYTES_PER_BATCH = 4_000_000
# A partition is split into multiple blocks only if it exceeds this multiple of the mean block size.
BLOCK_SLACK_FACTOR = 1.5

NamedArrays = dict[str, pa.Array]


def get_scan_task_count(n_blocks: int) -> int:
    """Return the number of tasks needed to scan all blocks for one lane."""
    return max(1, ceil(n_blocks / BLOCKS_PER_SCAN))


def columns_of(rows: pa.Table) -> NamedArrays:
    """Return a table's columns as contiguous arrays, keyed by name."""
    return {name: to_contiguous_array(rows[name]) for name in rows.column_names}


def store_tiles(
    rows: DataFrame,
    n_tiles: int,
    prepare: Callable[[pa.Table], NamedArrays] = columns_of,
) -> RDD:
    """Apply ``prepare`` to each ``tile``'s rows and checkpoint the result to the shared directory as a lane or block."""
    return _persist_rdd(
        group_by_tile(rows, n_tiles).applyInArrow(
            lambda tile_rows: _pack_as_row(prepare(tile_rows)), "arrays binary"
        )
    )


def persist_blocks(rows: DataFrame, n_rows: int, n_blocks: int) -> RDD:
    """Checkpoint rows as about ``n_blocks`` blocks without a shuffle, for scans where a row can be in any block."""
    max_block_rows = BLOCK_SLACK_FACTOR * n_rows / n_blocks

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            if buffer and sum(map(len, buffer)) + len(batch) > max_block_rows:
                yield from _pack_as_row(
                    columns_of(pa.Table.from_batches(buffer))
                ).to_batches()
                buffer = []
            buffer.append(batch)
        if buffer:
            yield from _pack_as_row(
                columns_of(pa.Table.from_batches(buffer))
            ).to_batches()

    return _persist_rdd(
        rows.coalesce(n_blocks).mapInArrow(pack_blocks, "arrays binary")
    )


def store_ranges(rows: DataFrame, n_ranges: int, key: Column) -> RDD:
    """Range-partition rows by ``key``, then ``id``, and checkpoint them as lanes or blocks of similar size.

    The partition id is added as ``tile``.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield from _pack_as_row(
                columns_of(pa.Table.from_batches(non_empty_batches))
            ).to_batches()

    partitioned = (
        rows.withColumn("_key", key)
        .repartitionByRange(n_ranges, "_key", "id")
        .drop("_key")
    )
    return _persist_rdd(
        partitioned.withColumn("tile", F.spark_partition_id()).mapInArrow(
            pack_partition, "arrays binary"
        )
    )


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Materialize a long, narrow table in compressed columnar form and clean up its shuffle files."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _pack_as_row(columns_of(batch)).to_batches()

    compressed = materialize(
        rows.mapInArrow(compress_batches, "arrays binary"), drop_shuffles=True
    )
    return compressed.mapInArrow(_unpack_batches, rows.schema)


def _pack_as_row(arrays: NamedArrays) -> pa.Table:
    return pa.table({"arrays": [pack_arrays_compressed(arrays)]})


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(unpack(value)) for batch in batches for value in batch["arrays"]
    )


def _persist_rdd(rows: DataFrame) -> RDD:
    get_shared_dir(rows.sparkSession)
    row_rdd = rows.rdd
    payload_rdd = row_rdd.map(itemgetter(0))
    payload_rdd.checkpoint()
    # Any job triggers the checkpoint; running it on zero partitions avoids computing the rows twice.
    payload_rdd.context.runJob(payload_rdd, list, [])
    row_rdd.cleanShuffleDependencies()
    return payload_rdd


def scan(
    spark: SparkSession,
    lanes: RDD,
    blocks: RDD,
    function: Callable[[NamedArrays, Iterator[NamedArrays]], pa.Table],
    schema: str,
    n_scans: int = 1,
) -> DataFrame:
    """Coalesce the blocks into ``n_scans`` partitions and apply ``function`` to each lane and non-empty partition."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def scan_lane(pairs: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple[bytes]]:
        lane, first_block = next(pairs, (None, None))
        if lane is None:
            return
        table = function(
            unpack(lane), map(unpack, chain([first_block], map(itemgetter(1), pairs)))
        ).cast(arrow_schema)
        rows_per_batch = max(1, len(table) * BYTES_PER_BATCH // max(table.nbytes, 1))
        for start in range(0, len(table), rows_per_batch):
            yield (pack_arrays(**columns_of(table.slice(start, rows_per_batch))),)

    results = lanes.cartesian(blocks.coalesce(n_scans)).mapPartitions(scan_lane)
    return spark.createDataFrame(
        results, "arrays binary", verifySchema=False
    ).mapInArrow(_unpack_batches, spark_schema)
