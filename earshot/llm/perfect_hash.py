"""A minimal perfect hash that maps ``n`` known keys to slots 0 to ``n - 1`` without storing the keys."""

from dataclasses import dataclass

import numpy as np

from earshot.llm.batches import splitmix64

BITS_PER_KEY = 2
MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Cascaded bit arrays (Limasset et al., *Fast and Scalable Minimal Perfect Hashing*, SEA 2017).

    Keys are rows of two ``uint64``. Each level sets the bits that exactly one key hashes to, and passes
    colliding keys to the next level. A key's slot is its rank: the number of set bits before its own.
    """

    bits: np.ndarray
    ranks: np.ndarray
    level_starts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over distinct keys, using about five bits per key."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_bits = -(-BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_slots(keys, len(levels), n_bits)
            is_singleton = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        bits = np.concatenate([np.empty(0, np.uint64), *levels])
        popcounts = np.bitwise_count(bits)
        return cls(
            bits,
            np.cumsum(popcounts, dtype=np.uint32) - popcounts,
            np.cumsum([0, *map(len, levels)]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to the slot of an arbitrary known key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            zip(self.level_starts, self.level_starts[1:])
        ):
            positions = _hash_to_slots(keys[pending], level, int(stop - start) * 64)
            word_idx = start + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self.bits[word_idx] & bit_mask != 0
            slots[pending[is_set]] = (
                self.ranks[word_idx]
                + np.bitwise_count(self.bits[word_idx] & (bit_mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(keys[:, 0] + level * keys[:, 1]) % n_bits).astype(np.intp)
