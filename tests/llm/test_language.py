import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    fit_mixture_weights,
    identify_languages,
    keep_identified,
)
from earshot.llm.tables import read_corpus_table
from earshot.session import create_small_df
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    read_stored_rows,
    make_texts_df,
    add_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark, typical):
    return fit_language_model(
        read_corpus_table(spark, typical, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen(typical):
    """Held-out text by language. Non-ASCII characters distinguish non-English prose from English boilerplate."""
    lines_by_lang = defaultdict(list)
    for doc_id, lang, text in read_stored_rows(
        typical, "documents", "doc_id", "lang", "text"
    ):
        if doc_id % 2:
            lines_by_lang[lang] += [
                line[-200:]
                for line in text.split("\n")
                if line.isascii() == (lang == "en")
            ][1:2]
    return {lang: " ".join(lines) for lang, lines in lines_by_lang.items()}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_identifies_held_out_documents_without_label_leakage(spark, typical, tmp_path):
    docs = read_stored_rows(typical, "documents", "doc_id", "text", "lang")
    true_labels = {doc_id: lang for doc_id, _, lang in docs}
    rows = collect_sorted_rows(queries.language_report(spark, typical))
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(true_labels)
    ]
    assert all(0 <= row[3] <= 1 for row in rows)
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, *_ in rows
                if held_out
            ]
        )
        >= 0.99
    )

    masked_docs = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in docs
    ]
    assert (
        collect_sorted_rows(
            queries.language_report(
                spark, write_corpus(tmp_path, {"documents": masked_docs})
            )
        )
        == rows
    )


def test_estimates_language_proportions_in_multilingual_documents(spark, model, unseen):
    mixtures = [{"en": 1.0}, {"fr": 0.7, "de": 0.3}, {"es": 0.5, "en": 0.3, "fr": 0.2}]
    texts = [
        " ".join(unseen[lang][: int(6000 * share)] for lang, share in mixture.items())
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(make_texts_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for mixture, row in zip(mixtures, predictions, strict=True):
        assert [lang for lang, _ in row.languages] == list(mixture)
        assert dict(row.languages) == pytest.approx(mixture, abs=0.06)
    high_penalty_df = identify_languages(
        make_texts_df(spark, enumerate(texts)), model, penalty=1e6
    )
    assert_rows_equal(
        high_penalty_df.select(F.size("languages"), "lang_pred"),
        [(1, "en"), (1, "fr"), (1, "es")],
    )


def test_em_finds_maximum_likelihood_mixture():
    likelihoods = np.random.default_rng(0).dirichlet(np.full(50, 0.2), size=2).T
    weights, log_likelihood = fit_mixture_weights(
        likelihoods, counts := 1000 * likelihoods @ [0.25, 0.75]
    )
    assert weights == pytest.approx([0.25, 0.75], abs=0.01)
    max_log_likelihood = max(
        counts @ np.log(likelihoods @ [p, 1 - p]) for p in np.linspace(0.01, 0.99, 99)
    )
    assert log_likelihood == pytest.approx(max_log_likelihood, abs=0.1)


def test_handles_edge_case_rows(spark, model, unseen):
    long_text = f"{unseen['en'][:2000]} {unseen['de'] * 60}"
    multilingual_text = " ".join(text[:1500] for text in unseen.values())
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, long_text),
        (None, long_text),
        (4, multilingual_text),
    ]
    docs_df = add_conflicting_columns(make_texts_df(spark, rows))
    predictions_df = identify_languages(
        docs_df.withColumn("lang_pred", F.lit(0)), model
    ).filter("doc_id IS DISTINCT FROM 4")
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (None, "de", 1.0),
        (None, "de", 1.0),
    ]
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", F.round("lang_score", 1)), expected
    )
    filtered_df = keep_identified(docs_df.withColumn("lang_pred", F.lit(0)), model)
    assert_rows_equal(filtered_df.select("doc_id", "lang_pred"), [(None, 0)] * 2)
    assert_preserves_conflicting_columns(filtered_df)


def test_handles_ties_and_missing_labels(spark):
    docs_df = create_small_df(
        spark,
        [("b", "same"), ("a", "same"), (None, "other"), ("c", None)],
        "lang string, text string",
    )
    tied_model = fit_language_model(docs_df)
    assert tied_model.languages == ("a", "b")
    assert_rows_equal(
        identify_languages(docs_df.filter("lang = 'b'"), tied_model).select(
            "lang_pred", "lang_score"
        ),
        [("a", 0.5)],
    )
    untrained_model = fit_language_model(docs_df.filter("lang IS NULL"))
    assert_rows_equal(
        identify_languages(docs_df, untrained_model).select("lang_pred").distinct(),
        [("und",)],
    )
    assert keep_identified(docs_df, untrained_model).count() == 4


def test_rejects_model_too_large_to_broadcast(spark):
    docs_df = spark.range(MAX_LANGUAGES + 1, numPartitions=8).selectExpr(
        "string(id) AS lang", "'word' AS text"
    )
    with pytest.raises(ValueError, match="distinct values"):
        fit_language_model(docs_df)
