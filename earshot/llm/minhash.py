"""Shingle sets and their one-permutation MinHash signatures, computed on the executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from earshot.llm.batches import as_bytes, byte_lengths, splitmix64

EMPTY_BIN = np.iinfo(np.uint64).max
ATTEMPTS_PER_PASS = 8192


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = byte_lengths(tokens.flatten()) > 0
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]

    ngram_hashes = [word_hashes[:0], word_hashes]
    for offset in range(1, width):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1]) ^ word_hashes[offset:])
    lengths = np.minimum(word_counts, width)
    ends = np.cumsum(word_counts)
    spans = zip(
        lengths.tolist(), (ends - word_counts).tolist(), (ends - lengths + 1).tolist()
    )
    return [
        _sorted_distinct(ngram_hashes[length][start:stop])
        for length, start, stop in spans
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return one MinHash signature per set. Two match in a bin with probability equal to the Jaccard similarity.

    The range of a single hash is split into bins, and each bin keeps its minimum. An empty bin copies
    the first non-empty bin in its own random probe sequence, which is the same for all sets
    (Shrivastava, *Optimal Densification for Fast and Accurate Minwise Hashing*, ICML 2017). Empty sets
    get ``EMPTY_BIN`` in every bin.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = splitmix64(np.concatenate(shingle_sets))
    flat_indices = np.repeat(
        np.arange(len(shingle_sets)) * n_bins, sizes
    ) + _assign_bins(hashes, n_bins)
    bin_minima = np.full((len(shingle_sets), n_bins), EMPTY_BIN, np.uint64)
    np.minimum.at(bin_minima.reshape(-1), flat_indices, hashes)

    signatures, n_attempts = bin_minima.copy(), 0
    rows, bins = np.nonzero(
        (bin_minima == EMPTY_BIN) & (bin_minima != EMPTY_BIN).any(axis=1, keepdims=True)
    )
    while rows.size:
        attempts = np.arange(
            n_attempts, n_attempts + max(1, ATTEMPTS_PER_PASS // rows.size)
        )
        probe_bins = _assign_bins(
            splitmix64((attempts * n_bins + bins[:, None]).astype(np.uint64)), n_bins
        )
        candidates = bin_minima[rows[:, None], probe_bins]
        fill_values = candidates[
            np.arange(rows.size), (candidates != EMPTY_BIN).argmax(axis=1)
        ]
        signatures[rows, bins] = fill_values
        rows = rows[fill_values == EMPTY_BIN]
        bins = bins[fill_values == EMPTY_BIN]
        n_attempts = n_attempts + attempts.size
    return signatures


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * n_bins >> 32).astype(np.intp)


def compute_band_keys(
    shingle_sets: list[np.ndarray], n_bands: int, band_size: int
) -> np.ndarray:
    """Return one ``int64`` LSH key per set and band. Sets share a key if their signatures match across that band."""
    signatures = compute_signatures(shingle_sets, n_bands * band_size).reshape(
        len(shingle_sets), band_size, n_bands
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for offset in range(band_size):
        keys = splitmix64(keys) ^ signatures[:, offset]
    return keys.view(np.int64)
