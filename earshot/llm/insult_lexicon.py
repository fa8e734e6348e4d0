"""Learn a corpus-specific insult lexicon from documents labelled toxic or clean.

A lexicon entry is a lowercase word, or a stem followed by ``*``.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import as_strings, split_batches
from earshot.llm.near_dedup import find_near_duplicates
from earshot.operators.skew import broadcast_if_small
from earshot.session import materialize

WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")
STEM_LENGTHS = range(4, 10)
MAX_WORD_LENGTH = 40
# Candidates collected to the driver per round. Affects the number of Spark jobs, but never the lexicon.
CANDIDATES_PER_FETCH = 256
WORD_CACHE_SIZE = 1 << 18
MIN_SUPPORT = 2
MIN_PRECISION = 0.5
# Minimum log-likelihood gain per entry. With a large vocabulary, smaller gains occur by chance.
MIN_GAIN = 9.0


def normalize_text(text: str) -> str:
    """Lowercase a text and normalize its apostrophes to match lexicon entries."""
    return text.lower().replace("’", "'")


def get_matching_entries(word: str) -> list[str]:
    """Return the entries that would match a word, most specific first."""
    return [
        word,
        *(
            f"{word[:length]}*"
            for length in reversed(STEM_LENGTHS)
            if length <= len(word)
        ),
    ]


def fit_insult_lexicon(examples: DataFrame) -> dict[str, float]:
    """Fit a lexicon on a bounded ``(text, toxic)`` sample, mapping each entry to its share of toxic occurrences.

    An *occurrence* is a distinct (word, text) pair, so repeated words or texts add no evidence. A text is
    toxic if any of its duplicates is. Toxic near-duplicates count as one text with the union of their words.
    """
    word_counts = materialize(
        _count_word_occurrences(_deduplicate_texts(examples)), drop_shuffles=True
    )
    n_toxic, n_clean = word_counts.agg(
        F.sum(F.size("holders")), F.sum("n_clean")
    ).first()
    if not n_toxic:
        return {}
    return _select_entries(
        materialize(_find_candidate_entries(word_counts)),
        n_toxic / (n_toxic + n_clean + 1),
    )


def _extract_vocabulary(text: str) -> set[str]:
    return set(WORD_PATTERN.findall(normalize_text(text)))


def _deduplicate_texts(examples: DataFrame) -> DataFrame:
    """Return ``(text, holder)`` per distinct text; ``holder`` is the near-duplicate cluster id if toxic, else null."""
    keyed_df = examples.withColumn("doc_id", F.xxhash64("text"))
    toxic_clusters = find_near_duplicates(
        materialize(keyed_df.filter("toxic").select("doc_id", "text").distinct())
    )
    cluster_ids = broadcast_if_small(
        toxic_clusters.select("doc_id", F.col("component_id").alias("holder"))
    )
    return (
        keyed_df.select("doc_id", "text")
        .distinct()
        .join(cluster_ids, "doc_id", "left")
        .drop("doc_id")
    )


def _count_word_occurrences(texts: DataFrame) -> DataFrame:
    """Return ``(word, n_clean, holders)``: the clean text count and the toxic cluster ids for each word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            clean_counts, clusters_by_word = Counter(), defaultdict(set)
            for text, cluster_id in zip(
                as_strings(batch["text"]), batch["holder"].to_pylist()
            ):
                if cluster_id is None:
                    clean_counts.update(_extract_vocabulary(text))
                else:
                    for word in _extract_vocabulary(text):
                        clusters_by_word[word].add(cluster_id)
            words = list(clean_counts.keys() | clusters_by_word.keys())
            n_clean = pa.array([clean_counts[word] for word in words], pa.int64())
            cluster_ids = pa.array(
                [clusters_by_word.get(word) for word in words], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "word": pa.array(words, pa.string()),
                    "n_clean": n_clean,
                    "holders": cluster_ids,
                }
            )

    word_counts = _aggregate_occurrences(
        texts.mapInArrow(
            count_partition, "word string, n_clean bigint, holders array<bigint>"
        ),
        "word",
    )
    return word_counts.withColumn("holders", F.array_distinct("holders"))


def _aggregate_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    cluster_ids = F.flatten(F.collect_list("holders"))
    return occurrences.groupBy(key).agg(
        F.sum("n_clean").alias("n_clean"), cluster_ids.alias("holders")
    )


def _find_candidate_entries(word_counts: DataFrame) -> DataFrame:
    """Return entries with enough support and ``precision``. ``holders`` is sorted, with one id per toxic occurrence."""
    full_word = F.when(F.length("word") <= MAX_WORD_LENGTH, F.col("word"))
    stems = [
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    entries = _aggregate_occurrences(
        word_counts.withColumn("entry", F.explode(F.array(full_word, *stems))).dropna(),
        "entry",
    )
    precision = F.size("holders") / (F.size("holders") + F.col("n_clean") + 1)
    candidates = entries.filter(
        (F.size("holders") >= MIN_SUPPORT) & (precision >= MIN_PRECISION)
    )
    return candidates.withColumns(
        {"precision": precision, "holders": F.sort_array("holders")}
    )


class _GreedySelector:
    """Tracks the selected entries and computes the marginal gain of candidates.

    Each occurrence of a selected entry halves the weight of the toxic text it is in. Otherwise every
    rare word in a passage shared by many toxic texts would be mistaken for an insult.
    """

    def __init__(self, base_rate: float) -> None:
        self.lexicon: dict[str, float] = {}
        self._chance = base_rate
        self._explained = np.empty(0, np.int64)
        self._overlapping = set()

    def add(self, candidates: pa.Table, row_index: int) -> None:
        entry = candidates["entry"][row_index].as_py()
        self.lexicon[entry] = candidates["precision"][row_index].as_py()
        self._explained = np.sort(
            np.concatenate([self._explained, candidates["holders"][row_index].values])
        )
        self._overlapping.update(get_matching_entries(entry.rstrip("*")))

    def gains(self, candidates: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each candidate's marginal gain, or 0 if it lacks support or overlaps a selected entry."""
        row_indices = pc.list_parent_indices(candidates["holders"]).to_numpy()
        cluster_ids = pc.list_flatten(candidates["holders"]).to_numpy()
        weights = 0.5 ** (
            self._explained.searchsorted(cluster_ids, "right")
            - self._explained.searchsorted(cluster_ids)
        )
        is_first = (np.diff(row_indices, prepend=-1) != 0) | (
            cluster_ids != np.roll(cluster_ids, 1)
        )
        n_toxic, support = (
            np.bincount(row_indices, w, len(candidates))
            for w in (weights, weights * is_first)
        )
        is_eligible = (support >= MIN_SUPPORT) & np.fromiter(
            map(self._is_free, candidates["entry"].to_pylist()), bool
        )
        gains = np.zeros(len(candidates))
        gains[is_eligible] = _log_likelihood_ratio(
            n_toxic[is_eligible],
            candidates["n_clean"].to_numpy()[is_eligible],
            self._chance,
        )
        return gains.round(6)

    def worthwhile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``gain`` column and keep the candidates that currently reach ``MIN_GAIN``."""
        for batch in batches:
            gains = self.gains(batch)
            yield batch.append_column("gain", pa.array(gains)).filter(gains >= MIN_GAIN)

    def _is_free(self, entry: str) -> bool:
        return entry not in self._overlapping and self.lexicon.keys().isdisjoint(
            get_matching_entries(entry.rstrip("*"))
        )


def _select_entries(candidates: DataFrame, base_rate: float) -> dict[str, float]:
    """Greedily select entries, each time taking the one whose occurrences are least likely to be toxic by chance.

    Spark ranks all candidates and the top ones are collected. Gains never increase, so the best collected
    candidate is the global best as long as its gain exceeds the fetch cutoff. After that, all are re-ranked.
    """
    selector = _GreedySelector(base_rate)
    schema = "entry string, n_clean bigint, holders array<bigint>, precision double, gain double"
    n_toxic = F.size("holders").cast("bigint")
    weighted_precision = n_toxic * n_toxic / (n_toxic + F.col("n_clean"))
    # Among entries with the same occurrences, prefer the most specific to limit false positives.
    tie_breakers = (
        F.desc(weighted_precision),
        F.col("entry").endswith("*"),
        F.desc(F.length("entry")),
        "entry",
    )
    while True:
        ranked_df = candidates.mapInArrow(selector.worthwhile, schema).orderBy(
            F.desc("gain"), *tie_breakers
        )
        top_candidates = (
            ranked_df.limit(CANDIDATES_PER_FETCH).orderBy(*tie_breakers).toArrow()
        )
        gains = top_candidates["gain"].to_numpy()
        is_last_fetch = len(top_candidates) < CANDIDATES_PER_FETCH
        cutoff_gain = 0 if is_last_fetch else gains.min()
        while gains.max(initial=0) >= MIN_GAIN:
            selector.add(top_candidates, int(gains.argmax()))
            gains = selector.gains(top_candidates)
            if gains.max() <= cutoff_gain:
                break
        if is_last_fetch:
            return selector.lexicon


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed toxic rate against ``base_rate``, or 0 if the rate is lower."""
    toxic_rate = np.clip(n_toxic / (n_toxic + n_clean), base_rate, 1 - 1e-12)
    return n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
