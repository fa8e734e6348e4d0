"""Incremental merging of the play log into the stored play counts used for training."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.dates import SECONDS_PER_DAY
from earshot.operators.plays import PAIR_COLUMNS, has_ids, pair_plays
from earshot.sources.sinks import write_overwrite
from earshot.sources.versioned import VersionedTable

COUNTS_SCHEMA = (
    "user_id string, track_id string, play_count bigint, last_played_at timestamp"
)


@dataclass(frozen=True)
class PlayCountStore:
    """Play counts per user and track, with the events that have been merged into them.

    Merge ``n`` first writes its new events to ``events/merge=n`` and then commits version ``n``
    of the counts. Events whose version was never committed are not considered merged.
    """

    spark: SparkSession
    path: str

    @cached_property
    def counts(self) -> VersionedTable:
        """The versioned ``(user_id, track_id, play_count, last_played_at)`` table."""
        aggregations = {
            "play_count": F.sum("play_count"),
            "last_played_at": F.max("last_played_at"),
        }
        return VersionedTable(
            self.spark,
            f"{self.path}/counts",
            COUNTS_SCHEMA,
            PAIR_COLUMNS,
            aggregations,
            owner="user_id",
        )

    def start_from(self, plays: DataFrame) -> None:
        """Write the initial counts, unless the store is already initialized."""
        initial_counts = pair_plays(plays, by_user=True).withColumnRenamed(
            "plays", "play_count"
        )
        self.counts.replace(
            initial_counts.withColumn("last_played_at", F.lit(None).cast("timestamp")),
            0,
        )

    def merge(self, events: DataFrame) -> None:
        """Deduplicate events, including against earlier merges, and upsert their counts per user and track."""
        version = self.counts.version() + 1
        if version == 0:
            raise ValueError(f"{self.path} has no starting counts yet")
        new_events = (
            events.filter(has_ids())
            .select("event_id", *PAIR_COLUMNS, "played_at", "received_at")
            .distinct()
        )
        if version > 1:
            new_events = new_events.join(
                self._merged_events(events, version), "event_id", "left_anti"
            )
        events_to_write = new_events.withColumn(
            "received_at", F.unix_micros("received_at")
        )
        written_events = write_overwrite(
            events_to_write, f"{self.path}/events/merge={version}"
        )
        if not written_events.isEmpty():
            aggregations = F.count("*").alias("play_count"), F.max("played_at").alias(
                "last_played_at"
            )
            self.counts.upsert(
                written_events.groupBy(PAIR_COLUMNS).agg(*aggregations), version
            )

    def _merged_events(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the previously merged events that the batch could duplicate.

        A redelivered event keeps its ``received_at``, so only the batch's time range has to be read.
        The timestamp is stored as an integer so that Parquet keeps min/max statistics for data skipping.
        """
        received_micros = F.unix_micros("received_at")
        min_received, max_received = batch.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        schema = "event_id bigint, received_at bigint, merge int"
        merged = self.spark.read.schema(schema).parquet(f"{self.path}/events")
        return merged.filter(
            (F.col("merge") < version)
            & F.col("received_at").between(min_received, max_received)
        )


def merge_log(
    plays: DataFrame, log: DataFrame, out: str, days_per_batch: int = 14
) -> DataFrame:
    """Merge a play log into the counts at ``out``, in chronological batches by ``received_at``.

    A new store is initialized from ``plays``. The job is idempotent: rerunning it on the same or
    an extended log counts every event exactly once.
    """
    store = PlayCountStore(log.sparkSession, out)
    store.start_from(plays)
    batch_seconds = days_per_batch * SECONDS_PER_DAY
    batch_starts = log.select(
        F.floor(F.unix_seconds("received_at") / batch_seconds) * batch_seconds
    ).distinct()
    for (start,) in sorted(batch_starts.collect()):
        start_ts, end_ts = (
            F.timestamp_seconds(F.lit(seconds))
            for seconds in (start, start + batch_seconds)
        )
        store.merge(
            log.filter(
                (F.col("received_at") >= start_ts) & (F.col("received_at") < end_ts)
            )
        )
    return store.counts.read()
