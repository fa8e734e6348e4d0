"""Language identification with support for multilingual documents.

Each language is a distribution over hashed character n-grams, and a document is modelled as a mixture
of languages (Lui, Lau and Baldwin, *Automatic Detection and Language Identification of Multilingual
Documents*, TACL 2014). Case is ignored, and non-letter characters are treated as word separators.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import (
    TextBatchFunction,
    as_strings,
    to_code_points,
    map_text_batches,
    split_batches,
)
from earshot.llm.columns import uses_columns
from earshot.session import materialize

UNDETERMINED = "und"
ORDER = 4
BUCKET_BITS = 17
N_BUCKETS = 1 << BUCKET_BITS
# Fibonacci hashing: an odd number near 2^32 / golden ratio spreads n-grams over the high bits.
HASH_MULTIPLIER = 0x9E3779B1
# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
SMOOTHING = 0.01
# Caps the model size at 128 MB.
MAX_LANGUAGES = 256
LANGUAGES_PER_FETCH = 16
# EM stops once all weights change by less than this. Larger steps raise a bounded likelihood, so it terminates.
TOLERANCE = 2e-3
PREDICTION_SCHEMA = "lang_pred string, lang_score double, languages array<struct<lang: string, share: double>>"


def build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def hash_ngrams(text: str, letter_mask: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each n-gram in ``text``, or an empty array if it has no letters."""
    code_points = to_code_points(f"{text.lower()} ")
    is_letter = letter_mask.take(code_points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    padded = np.concatenate(
        [np.zeros(ORDER - 1, np.uint32), (code_points * is_letter)[keep_mask]]
    )
    n_grams = len(padded) - ORDER + 1
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(ORDER):
        hashes = (hashes + padded[offset : offset + n_grams]) * HASH_MULTIPLIER
    return hashes >> (32 - BUCKET_BITS)


def fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit mixture weights by expectation-maximisation (EM) and return them with the log-likelihood.

    ``likelihoods`` has one row per distinct n-gram and one column per language.
    """
    frequencies = counts / counts.sum()
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    not_converged = len(weights) > 1
    while not_converged:
        weights, prev_weights = (
            weights * ((frequencies / (likelihoods @ weights)) @ likelihoods),
            weights,
        )
        not_converged = np.abs(weights - prev_weights).max() >= TOLERANCE
    return weights, counts @ np.log(likelihoods @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and a matrix of probabilities by n-gram bucket (row) and language (column)."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray

    def identify(
        self, buckets: np.ndarray, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language, its score, and all selected languages with their shares.

        Languages are ranked by their weight in the full mixture, then added greedily while the
        log-likelihood improves by more than ``penalty`` times the logarithm of the text length.
        """
        if not buckets.size or not self.languages:
            return UNDETERMINED, 0.0, []
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        likelihoods = self.likelihoods.take(unique_buckets, axis=0).astype(float)
        counts = counts.astype(float)
        ranked = np.argsort(-fit_mixture_weights(likelihoods, counts)[0], kind="stable")
        monolingual_logliks = counts @ np.log(likelihoods)
        shares = np.ones(1)
        loglik = monolingual_logliks[ranked[0]]
        for size in range(2, len(ranked) + 1):
            candidate_shares, candidate_loglik = fit_mixture_weights(
                likelihoods[:, ranked[:size]], counts
            )
            if candidate_loglik - loglik <= penalty * math.log(buckets.size):
                break
            shares = candidate_shares
            loglik = candidate_loglik

        selected = sorted(
            zip(ranked, shares.tolist()), key=lambda pair: (-pair[1], pair[0])
        )
        # Each character appears in ORDER n-grams, so divide to avoid overcounting the evidence.
        log_ratios = (
            np.append(monolingual_logliks[ranked[len(shares) :]] - loglik, 0) / ORDER
        )
        confidence = math.exp(-np.logaddexp.reduce(log_ratios))
        language_shares = [
            (self.languages[column], min(share, 1.0)) for column, share in selected
        ]
        return (
            language_shares[0][0],
            language_shares[0][1] * confidence,
            language_shares,
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of all rows with a non-null ``lang``, including duplicate rows.

    Counts are pre-aggregated, so each task emits one row per language and bucket regardless of input size.
    """
    labelled = docs.filter("lang IS NOT NULL").select("lang", "text")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket int, n bigint"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    language_rows = (
        totals.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    _check_language_count(len(language_rows))

    languages = tuple(row.lang for row in language_rows)
    likelihoods = np.zeros((N_BUCKETS, len(languages)), np.float32)
    for language_batch in batched(languages, LANGUAGES_PER_FETCH):
        counts = totals.filter(F.col("lang").isin(*language_batch)).toArrow()
        columns = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
        likelihoods[counts["bucket"].to_numpy(), columns] = counts["n"].to_numpy()
    likelihoods *= (1 - SMOOTHING) / likelihoods.sum(axis=0, dtype=float)
    return LanguageModel(languages, likelihoods + SMOOTHING / N_BUCKETS)


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_mask = build_letter_mask()
    totals = defaultdict(lambda: np.zeros(N_BUCKETS, np.int64))
    for batch in split_batches(batches):
        for lang, text in zip(as_strings(batch["lang"]), as_strings(batch["text"])):
            np.add.at(totals[lang], hash_ngrams(text, letter_mask), 1)
            _check_language_count(len(totals))
    for lang, counts in totals.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


@uses_columns("text")
def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``languages`` to every row, using only its full text.

    ``languages`` lists the selected languages by descending share, with ties broken by name. The
    score is the primary language's share times the probability that no unselected language explains
    the text better. The prediction is ``und`` with score 0 if the text is null or has no letters, or
    if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_predictor() -> TextBatchFunction:
        letter_mask = build_letter_mask()
        identify = LanguageModel(**broadcast_model.value).identify
        return lambda texts: (
            identify(hash_ngrams(text, letter_mask), penalty)
            for text in as_strings(texts)
        )

    return map_text_batches(docs, PREDICTION_SCHEMA, make_predictor)


@uses_columns("text")
def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter to rows with a primary language scoring at least ``min_score``, preserving the input columns.

    A model with no languages can't score documents, so all rows are kept.
    """
    if not model.languages:
        return docs
    is_identified = (F.size("languages") > 0) & (F.col("lang_score") >= min_score)
    return identify_languages(docs, model).filter(is_identified).select(docs.columns)
