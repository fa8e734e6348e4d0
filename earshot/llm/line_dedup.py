"""Line deduplication: remove each boilerplate line from all documents but one.

Texts are split on ``\\n``, and a null or empty text is a single empty line. A line's key is the line
with ASCII whitespace trimmed and A to Z lower-cased. Every row counts as one document, including
duplicate rows. All rows that share the owner id keep the line, and a null id sorts before any other.
Empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.hashing import hash_bucket
from earshot.llm.batches import as_bytes, split_batches
from earshot.llm.columns import uses_columns
from earshot.llm.line_index import LineIndex, Shard, to_hash_matrix, shard_id
from earshot.operators.skew import join_lookup_table
from earshot.session import materialize

NULL_ID_SENTINEL = np.iinfo(np.int64).min
LINE_HASH_SCHEMA = "doc_id bigint, hash bigint, fingerprint bigint"
LINE_COUNTS_SCHEMA = "n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class LineRule:
    """Thresholds and performance settings for line deduplication.

    A line whose key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents is kept only in the document with the largest id (its owner).

    The other settings don't affect the result. ``shard_size`` is the number of lines one task indexes
    or looks up, and ``broadcast_bytes`` is the maximum index size to broadcast to the executors.
    """

    min_chars: int = 20
    min_documents: int = 3
    shard_size: int = 500_000
    broadcast_bytes: int = 64 << 20


@dataclass(frozen=True)
class Lines:
    """All lines in a batch, plus the position, row, document id and key hash of those meeting ``min_chars``."""

    lists: pa.ListArray
    places: np.ndarray
    rows: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, min_chars: int) -> "Lines":
        """Split the texts of a batch into lines and hash their keys."""
        line_lists = pc.split_pattern(batch["text"].fill_null(""), "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(line_lists.flatten()))
        positions = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_indices = pc.list_parent_indices(line_lists).to_numpy()[positions]
        doc_ids = (
            batch["doc_id"]
            .cast(pa.int64())
            .fill_null(NULL_ID_SENTINEL)
            .to_numpy()[row_indices]
        )
        digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(keys.take(positions))))
        return cls(
            line_lists,
            positions,
            row_indices,
            doc_ids,
            np.frombuffer(digests, "<i8").reshape(-1, 2),
        )


LineDropPredicate = Callable[[pa.RecordBatch, Lines], np.ndarray]


@uses_columns("doc_id", "text")
def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (the original count) and ``n_dropped``.

    All rows are kept. Lines are looked up in a ``LineIndex``, which is broadcast if small enough so
    that no text is shuffled. Otherwise the line hashes are shuffled to the index shards.
    """
    line_hashes = _extract_line_hashes(docs, rule.min_chars)
    index = LineIndex.build(line_hashes, rule.min_documents, rule.shard_size)
    if index.n_bytes <= rule.broadcast_bytes:
        return _drop_marked_lines(
            docs, docs.schema, rule.min_chars, _broadcast_index_lookup(index)
        )
    duplicates = _distributed_index_lookup(
        materialize(line_hashes), index, rule.shard_size
    )
    return _drop_marked_lines(
        join_lookup_table(docs, duplicates, "doc_id", "left"),
        docs.schema,
        rule.min_chars,
        lambda: _is_listed_duplicate,
    )


def _extract_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct line key of at least ``min_chars`` code points."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = Lines.of(batch, min_chars)
            line_hashes = pa.table(
                [lines.rows, lines.ids, *lines.hashes.T],
                ["row", "doc_id", "hash", "fingerprint"],
            )
            distinct = line_hashes.group_by(
                line_hashes.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.drop_columns("row").to_batches()

    return docs.select("doc_id", "text").mapInArrow(hash_partition, LINE_HASH_SCHEMA)


def _is_duplicate_line(
    shard: Shard, hashes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    counts, owners = shard.probe(hashes)
    return (counts > 0) & (owners != doc_ids)


def _broadcast_index_lookup(index: LineIndex) -> Callable[[], LineDropPredicate]:
    """Broadcast the index and return a predicate factory that deserializes it once per task.

    The index is collected to the driver, so the caller must check its size first.
    """
    serialized_shards = {row.shard: bytes(row.arrays) for row in index.shards.collect()}
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(
        serialized_shards
    )
    n_shards = index.n_shards

    def make_predicate() -> LineDropPredicate:
        shards = {
            shard_idx: Shard.from_bytes(arrays)
            for shard_idx, arrays in broadcast_shards.value.items()
        }

        def mark_duplicates(_batch: pa.RecordBatch, lines: Lines) -> np.ndarray:
            is_duplicate = np.zeros(len(lines.ids), bool)
            shard_indices = lines.hashes[:, 0] % n_shards
            for shard_idx, shard in shards.items():
                in_shard = shard_indices == shard_idx
                is_duplicate[in_shard] = _is_duplicate_line(
                    shard, lines.hashes[in_shard], lines.ids[in_shard]
                )
            return is_duplicate

        return mark_duplicates

    return make_predicate


def _distributed_index_lookup(
    line_hashes: DataFrame, index: LineIndex, rows_per_task: int
) -> DataFrame:
    """Cogroup line hashes with their shards and return ``(doc_id, lost)``, the hashes to drop per document.

    Each shard is replicated in proportion to its estimated load, to avoid skew from very common lines.
    """

    def probe_shard(lookups: pa.Table, replica: pa.Table) -> pa.Table:
        shard = Shard.from_bytes(replica["arrays"][0].as_py())
        is_duplicate = _is_duplicate_line(
            shard, to_hash_matrix(lookups), lookups["doc_id"].to_numpy()
        )
        return lookups.filter(is_duplicate).select(["doc_id", "hash", "fingerprint"])

    estimated_load = F.col("n_holders") + line_hashes.count() / index.n_shards
    shards = index.shards.withColumn(
        "n_replicas", F.ceil(estimated_load / rows_per_task)
    )
    replica_ids = F.explode(F.sequence(F.lit(0), F.col("n_replicas").cast("int") - 1))
    replicas = shards.select(
        F.col("shard").alias("served"), "arrays", replica_ids.alias("number")
    )
    sharded = join_lookup_table(
        line_hashes.withColumn("shard", shard_id(index.n_shards)),
        shards.drop("arrays"),
        "shard",
    )
    salted = sharded.select(
        *line_hashes.columns,
        "shard",
        hash_bucket(F.col("n_replicas"), "doc_id", "hash").alias("replica"),
    )
    duplicates = (
        salted.groupBy("shard", "replica")
        .cogroup(replicas.groupBy("served", "number"))
        .applyInArrow(probe_shard, LINE_HASH_SCHEMA)
    )
    doc_id = F.nullif("doc_id", F.lit(NULL_ID_SENTINEL)).alias("doc_id")
    return duplicates.groupBy(doc_id).agg(
        F.collect_set(F.array("hash", "fingerprint")).alias("lost")
    )


def _is_listed_duplicate(batch: pa.RecordBatch, lines: Lines) -> np.ndarray:
    duplicate_hashes = [
        set(map(tuple, hashes or ())) for hashes in batch["lost"].to_pylist()
    ]
    return np.array(
        [
            tuple(pair) in duplicate_hashes[row]
            for row, pair in zip(lines.rows, lines.hashes.tolist())
        ],
        bool,
    )


def _drop_marked_lines(
    docs: DataFrame,
    schema: StructType,
    min_chars: int,
    make_predicate: Callable[[], LineDropPredicate],
) -> DataFrame:
    """Drop lines matching the predicate and return the ``schema`` columns plus ``n_lines`` and ``n_dropped``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        should_drop = make_predicate()
        for batch in split_batches(batches):
            lines = Lines.of(batch, min_chars)
            drop_mask, offsets = (
                should_drop(batch, lines),
                lines.lists.offsets.to_numpy(),
            )
            all_lines, keep_mask = as_bytes(lines.lists.flatten()), np.ones(
                offsets[-1], bool
            )
            keep_mask[lines.places[drop_mask]] = False
            texts = [
                b"\n".join(compress(all_lines[start:stop], keep_mask[start:stop]))
                for start, stop in pairwise(offsets)
            ]
            columns = {name: batch[name] for name in schema.names}
            columns["text"] = pa.array(texts, pa.binary()).view(pa.string())
            columns["n_lines"] = np.diff(offsets).astype(np.int64)
            columns["n_dropped"] = np.bincount(
                lines.rows[drop_mask], minlength=len(batch)
            )
            yield pa.record_batch(columns)

    return docs.mapInArrow(
        process_partition,
        StructType([*schema, *StructType.fromDDL(LINE_COUNTS_SCHEMA)]),
    )
