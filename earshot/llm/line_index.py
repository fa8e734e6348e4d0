"""A sharded index of repeated lines: a perfect hash over arrays of fingerprints, counts and owners.

A line is identified by the 128-bit hash of its key. The first half selects the shard. The second half
is the fingerprint, which is used to reject lines that are not in the index.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.matrices import pack_arrays, unpack
from earshot.llm.perfect_hash import PerfectHash
from earshot.session import materialize


@dataclass(frozen=True)
class Shard:
    """Index shard storing each line's fingerprint, document count and owner (largest id) in 21 bytes."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, owners: np.ndarray
    ) -> "Shard":
        """Build a shard from distinct hashes, given as rows of two ``int64``. Counts saturate at 32 bits."""
        perfect_hash = PerfectHash.build(hashes.view(np.uint64))
        order = np.argsort(perfect_hash.slots(hashes.view(np.uint64)))
        clipped_counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
        return cls(perfect_hash, hashes[order, 1], clipped_counts[order], owners[order])

    def to_bytes(self) -> bytes:
        """Serialize the shard to a single binary value."""
        arrays = {
            "fingerprints": self.fingerprints,
            "counts": self.counts,
            "owners": self.owners,
        }
        return pack_arrays(**vars(self.perfect_hash), **arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialize a shard written by ``to_bytes``."""
        arrays = {
            name: array.to_numpy()
            for name, array in unpack(pa.scalar(data, pa.binary())).items()
        }
        return cls(
            PerfectHash(
                arrays.pop("bits"), arrays.pop("ranks"), arrays.pop("level_starts")
            ),
            **arrays
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the count and owner of each hash. The count is 0 for lines that aren't in the shard."""
        slots = self.perfect_hash.slots(hashes.view(np.uint64))
        found = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return np.where(found, self.counts[slots], 0), self.owners[slots]


@dataclass(frozen=True)
class LineIndex:
    """Index of repeated lines. ``shards`` has one ``(shard, n_holders, arrays)`` row per non-empty shard."""

    shards: DataFrame
    n_shards: int
    n_bytes: int

    @classmethod
    def build(
        cls, line_hashes: DataFrame, min_documents: int, shard_size: int
    ) -> "LineIndex":
        """Index the lines that occur in at least ``min_documents`` rows of ``(doc_id, hash, fingerprint)``.

        Rows are partially aggregated before the shuffle, so a very common line costs one row per task.
        """
        line_counts = line_hashes.groupBy("hash", "fingerprint").agg(
            F.count("*").alias("n"), F.max("doc_id").alias("owner")
        )
        repeated = materialize(line_counts.filter(F.col("n") >= min_documents))
        n_shards = max(1, math.ceil(repeated.count() / shard_size))
        grouped = repeated.withColumn("shard", shard_id(n_shards)).groupBy("shard")
        shards = materialize(
            grouped.applyInArrow(
                _build_shard, "shard bigint, n_holders bigint, arrays binary"
            )
        )
        return cls(
            shards, n_shards, shards.agg(F.sum(F.length("arrays"))).first()[0] or 0
        )


def shard_id(n_shards: int) -> Column:
    """Return the shard id for the ``hash`` column, equivalent to ``hash % n_shards`` in NumPy."""
    return F.pmod("hash", F.lit(n_shards))


def to_hash_matrix(lines: pa.Table) -> np.ndarray:
    """Stack the ``hash`` and ``fingerprint`` columns into an ``(n, 2)`` array."""
    return np.column_stack([lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    counts = lines["n"].to_numpy()
    shard = Shard.build(to_hash_matrix(lines), counts, lines["owner"].to_numpy())
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "n_holders": [counts.sum()],
            "arrays": [shard.to_bytes()],
        }
    )
