"""Toxicity scores from the clauses that a weighted grammar matches.

The same word counts fully when it is aimed at someone, and little when it is negated or quoted.
Labels teach the model a corpus's insults, how much each context matters there, and how much
evidence makes a document toxic. Without labels it keeps the built-in lexicon and weights.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_uniform
from earshot.functions.lists import array_sum
from earshot.functions.matrices import to_matrix
from earshot.llm.abuse_grammar import (
    CLASS_BY_WORD,
    HARM,
    INSULT,
    OTHER,
    QUOTE,
    TAG_WEIGHTS,
    build_grammar,
    is_match,
)
from earshot.llm.batches import TextBatchFunction, as_strings, map_text_batches
from earshot.llm.columns import coalesce_text, uses_columns
from earshot.llm.insult_lexicon import (
    WORD_CACHE_SIZE,
    WORD_PATTERN,
    get_matching_entries,
    fit_insult_lexicon,
    normalize_text,
)
from earshot.session import materialize

CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+|\n")
TOKEN_PATTERN = re.compile(rf"{WORD_PATTERN.pattern}|[\"“”„«»,:]")
MATCHES_SCHEMA = "matches array<struct<start: int, end: int, word: string, tags: array<string>, weight: double>>"
BUILT_IN_INSULT_WEIGHT = 0.9
# A built-in tag weight counts as much as this many labelled hits.
PRIOR_PSEUDO_COUNT = 5
# How far labels may pull the coefficients from the built-in ones, as a standard deviation.
PRIOR_STDDEV = 5.0
MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with their weights, the grammar's weights, and those of the features of a score."""

    insults: Mapping[str, float] = field(default_factory=dict)
    tag_weights: Mapping[str, float] = field(default_factory=TAG_WEIGHTS.copy)
    coefficients: tuple[float, ...] = (-4.0, 5.0, 0.5)


class ClauseMatcher:
    """Runs a model's grammar over the clauses of texts, inside a task."""

    def __init__(self, model: ToxicityModel) -> None:
        self._insults = model.insults
        self._grammar = build_grammar(model.tag_weights)
        self._class_of = lru_cache(WORD_CACHE_SIZE)(self._classify)

    def _classify(self, token: str) -> str:
        return CLASS_BY_WORD.get(token) or (
            OTHER
            if self._insults.keys().isdisjoint(get_matching_entries(token))
            else INSULT
        )

    def _strength(self, token: str) -> float:
        if self._class_of(token) != INSULT:
            return 1.0
        return next(
            filter(None, map(self._insults.get, get_matching_entries(token))),
            BUILT_IN_INSULT_WEIGHT,
        )

    def matches(self, text: str) -> Iterator[tuple]:
        """Each hit with the span of its clause. A quotation may go on over clauses, but not over lines."""
        quoted = False
        for clause in CLAUSE_PATTERN.finditer(text):
            tokens = ['"'] * quoted + TOKEN_PATTERN.findall(normalize_text(clause[0]))
            classes = list(map(self._class_of, tokens))
            quoted = clause[0] != "\n" and classes.count(QUOTE) % 2 == 1
            if INSULT in classes or HARM in classes:
                for token, (written, weight) in zip(
                    tokens, self._grammar.best_path(classes)
                ):
                    if is_match(written):
                        yield *clause.span(), token, list(
                            written
                        ), weight * self._strength(token)


def _match_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def start() -> TextBatchFunction:
        matcher = ClauseMatcher(model)
        return lambda texts: (
            [list(matcher.matches(text))] for text in as_strings(texts)
        )

    return map_text_batches(docs, MATCHES_SCHEMA, start)


def _build_feature_columns() -> list[Column]:
    """A constant, the weight of a document's matches, and that weight per thousand characters."""
    evidence = array_sum(F.col("matches.weight"))
    return [
        F.lit(1.0),
        F.log1p(evidence),
        F.log1p(1000 * evidence / (F.length(coalesce_text("text")) + 1)),
    ]


@uses_columns("text")
def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``matches`` and ``toxicity`` (0 to 1) to every row, from its whole text alone and without a shuffle.

    A match names the word, its tags, its weight, and the code points at which its clause starts and
    ends. Texts without a match, such as null and empty ones, all get the model's base rate.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(
            model.coefficients, _build_feature_columns(), strict=True
        )
    )
    return _match_clauses(docs, model).withColumn(
        "toxicity", 1 / (1 + F.exp(-log_odds))
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Learn from the documents that ``(doc_id, toxic)`` labels, or from a random ``max_examples`` of them.

    Rows with a null id or label are ignored. A document with several labels is toxic if any says so,
    and repeated documents count again in the weights and the calibration, but once in the lexicon.
    """
    sample = F.broadcast(_sample_labels(labels, max_examples))
    examples = materialize(
        docs.select("doc_id", "text").join(sample, "doc_id").drop("doc_id")
    )
    model = ToxicityModel(fit_insult_lexicon(examples))
    model = replace(
        model, tag_weights=_fit_tag_weights(_match_clauses(examples, model))
    )
    table = (
        _match_clauses(examples, model)
        .select("toxic", F.array(*_build_feature_columns()).alias("features"))
        .toArrow()
    )
    if not len(table):
        return model
    fitted = _fit_logistic(
        to_matrix(table["features"]),
        table["toxic"].to_numpy(),
        np.array(model.coefficients),
    )
    return replace(model, coefficients=tuple(fitted.round(6).tolist()))


def _sample_labels(labels: DataFrame, most: int) -> DataFrame:
    known = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    merged = materialize(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    draw = hash_uniform(0, "doc_id")
    # Thinning first keeps the rows that meet in the final top-k near its size.
    return (
        merged.filter(draw * merged.count() < 2 * most)
        .orderBy(draw, "doc_id")
        .limit(most)
    )


def _fit_tag_weights(matched: DataFrame) -> dict[str, float]:
    """For each tag, the share of its hits that are in toxic documents, drawn towards the built-in weight."""
    tags = matched.select("toxic", F.explode(F.flatten("matches.tags")).alias("tag"))
    weights = dict(TAG_WEIGHTS)
    for tag, n_toxic, n in (
        tags.groupBy("tag").agg(F.count_if("toxic"), F.count("*")).collect()
    ):
        if tag in weights:
            weights[tag] = (n_toxic + PRIOR_PSEUDO_COUNT * weights[tag]) / (
                n + PRIOR_PSEUDO_COUNT
            )
    return weights


def _fit_logistic(
    features: np.ndarray, toxic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Logistic regression with a Gaussian prior, by Newton steps that are halved until they help."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        misfit = np.logaddexp(0, np.where(toxic, -log_odds, log_odds)).sum()
        return misfit + ((coefficients - prior) ** 2).sum() / (2 * PRIOR_STDDEV**2)

    coefficients = prior
    for _ in range(MAX_NEWTON_STEPS):
        chances = np.exp(-np.logaddexp(0, -features @ coefficients))
        slope = (
            features.T @ (chances - toxic) + (coefficients - prior) / PRIOR_STDDEV**2
        )
        curvature = (features.T * chances * (1 - chances)) @ features + np.eye(
            len(prior)
        ) / PRIOR_STDDEV**2
        step = np.linalg.solve(curvature, slope)
        before = loss(coefficients)
        while loss(coefficients - step) > before:
            step /= 2
        coefficients = coefficients - step
        if math.isclose(loss(coefficients), before, rel_tol=1e-13):
            return coefficients
    raise ArithmeticError("The toxicity scores could not be calibrated")
