"""Helpers for reading file streams and running a handler on each micro-batch."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.session import materialize, overridden, create_small_df
from earshot.sources import files
from earshot.sources.sinks import write_if_absent

# Use RocksDB because deduplication retains event IDs indefinitely, which is too much state for
# the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BYTES_PER_BATCH = 64 * 2**30

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    Without a trigger ``interval``, the query processes the available files and then stops.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and a ``read`` function for the table they maintain."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries."""
        for query in self.queries:
            query.stop()


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. ``path`` may also be a single file.

    Each micro-batch is limited to ``files_per_batch`` files if set, otherwise to ``BYTES_PER_BATCH``.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source accepts only directories and globs, so express a single file as a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. No watermark is used, as redeliveries can be arbitrarily late."""
    return events.dropDuplicates(["event_id"])


def start_query(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, batch_id)``. Batches may be replayed after a failure."""
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch session has adaptive query execution disabled and can't split skewed keys,
        # so the union rebinds the rows to the caller's session. Materializing runs the batch exactly
        # once, which commits the query's state even if the handler skips a replayed batch.
        batch_handler(
            materialize(create_small_df(spark, [], batch_df.schema).union(batch_df)),
            batch_id,
        )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    with _override_state_store_conf(spark, options):
        return writer.trigger(**trigger).foreachBatch(run_batch).start()


def append_to_folder(
    stream_df: DataFrame,
    out: str,
    name: str,
    options: StreamOptions,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Apply ``transform`` to each micro-batch and append it to the Parquet directory ``out/name``.

    Each batch is written to its own subdirectory, so replays are idempotent.
    """
    spark = stream_df.sparkSession
    path = f"{out}/{name}"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_if_absent(spark, f"{path}/batch={batch_id}", lambda: transform(batch_df))

    def read() -> DataFrame:
        empty_df = transform(create_small_df(spark, [], stream_df.schema))
        if not files.exists(spark, path):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(path).drop("batch")

    return StreamJob(
        [
            start_query(
                stream_df, append_batch, f"{out}/checkpoints/{name}", "append", options
            )
        ],
        read,
    )


@contextmanager
def _override_state_store_conf(
    spark: SparkSession, options: StreamOptions
) -> Iterator[None]:
    """Temporarily set the state store config. Queries copy the session config when they start."""
    with _start_lock:
        overrides = {
            key: value
            for key, value in STATE_STORE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        if options.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        with overridden(spark, overrides):
            yield
