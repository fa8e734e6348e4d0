"""Tests for toxicity scoring. All abusive sentences and invented insults are synthetic test data."""

import random
import zlib
from itertools import product
from math import prod
from string import ascii_lowercase

import pytest

from earshot.llm import insult_lexicon, queries
from earshot.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from earshot.llm.transducers import Transducer
from earshot.session import create_small_df
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_random_text,
    read_stored_rows,
    make_texts_df,
    add_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("text", "tags"),
    [
        ("You are an IDIOT.", ["insult targeted"]),
        ("Idiot, you!", ["insult targeted"]),
        ("Take out the trash.", ["insult untargeted"]),
        ("Thank you. What a stupid rule.", ["insult untargeted"]),
        ("You aren’t stupid.", ["insult targeted negated"]),
        ("No, you are stupid.", ["insult targeted"]),
        ("I will hurt you.", ["threat targeted"]),
        ("I will never hurt you.", ["threat targeted negated"]),
        ("Do your feet hurt?", []),
        ("They said you are a fool.", ["insult targeted reported"]),
        (
            '"Go away. You fool," it read. You moron.',
            ["insult targeted reported", "insult targeted"],
        ),
        ("Du bist kein Trottel.", ["insult targeted negated"]),
    ],
)
def test_clause_matcher_assigns_expected_tags(text, tags):
    assert [
        " ".join(match[3]) for match in ClauseMatcher(ToxicityModel()).matches(text)
    ] == tags


def make_random_transducer(rng):
    def make_random_arcs():
        return [
            (rng.choice("ab"), rng.random(), rng.randrange(3))
            for _ in range(rng.randrange(1, 3))
        ]

    return Transducer(
        [{symbol: make_random_arcs() for symbol in "ab"} for _ in range(3)],
        frozenset(rng.sample(range(3), 2)),
    )


def enumerate_accepting_paths(transducer, symbols):
    paths = [("", 1.0, 0)]
    for symbol in symbols:
        paths = [
            (output + output_symbol, path_weight * arc_weight, next_state)
            for output, path_weight, state in paths
            for output_symbol, arc_weight, next_state in transducer.arcs[state][symbol]
        ]
    return [
        (output, path_weight)
        for output, path_weight, state in paths
        if state in transducer.finals
    ]


def test_composition_matches_sequential_application():
    rng = random.Random(0)
    for _ in range(30):
        first, second = make_random_transducer(rng), make_random_transducer(rng)
        for symbols in product("ab", repeat=4):
            weights = [
                a * b
                for intermediate, a in enumerate_accepting_paths(first, symbols)
                for _, b in enumerate_accepting_paths(second, intermediate)
            ]
            path = first.compose(second).best_path(symbols)
            assert (prod(weight for _, weight in path) if path else 0) == pytest.approx(
                max(weights, default=0)
            )


def test_scoring_uses_context_and_handles_edge_case_rows(spark):
    texts = [
        "You idiot.",
        "You are not an idiot.",
        "She said you are an idiot.",
        None,
        "",
    ]
    texts.append("calm. " * 100_000 + "You idiot!")
    docs_df = add_conflicting_columns(
        make_texts_df(spark, [*enumerate(texts), (None, texts[0]), (None, texts[0])]),
        "toxicity",
    )
    model = fit_toxicity_model(
        docs_df, create_small_df(spark, [(None, 1), (0, None)], LABELS_SCHEMA)
    )
    assert model == ToxicityModel()
    scored_df = score_toxicity(docs_df, model)
    expected = [
        (0, 1, True),
        (1, 1, False),
        (2, 1, False),
        (3, 0, False),
        (4, 0, False),
        *[(None, 1, True)] * 2,
    ]
    short_docs_df = scored_df.filter("doc_id IS DISTINCT FROM 5")
    assert_rows_equal(
        short_docs_df.selectExpr("doc_id", "size(matches)", "toxicity >= 0.5"), expected
    )
    assert_rows_equal(
        scored_df.filter("doc_id = 5").selectExpr("matches[0].start", "matches[0].end"),
        [(599_999, 600_009)],
    )
    assert_preserves_conflicting_columns(scored_df)


def test_learns_stems_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(0)

    def make_abusive_text():
        return ". ".join(
            f"{make_random_text(rng, 15)} grumk{rng.choice('aeiou')}{rng.choice('lmnr')}"
            for _ in range(8)
        )

    texts = (
        [make_random_text(rng, 100) for _ in range(300)]
        + [make_abusive_text() for _ in range(40)]
        + [make_abusive_text()] * 60
    )
    docs_df = make_texts_df(spark, enumerate(texts))
    labels_df = create_small_df(
        spark, [(i, int(i >= 300)) for i in range(400)] + [(399, 0)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(docs_df, labels_df, max_examples=350)
    assert list(model.insults) == ["grumk*"]
    assert (
        fit_toxicity_model(
            docs_df.repartition(3), labels_df.repartition(2), max_examples=350
        )
        == model
    )
    unseen_df = make_texts_df(
        spark,
        [
            (1, make_abusive_text().replace("grumk", "grumkz")),
            (2, texts[-1].replace("grumk", "w")),
        ],
    )
    assert_rows_equal(
        score_toxicity(unseen_df, model).selectExpr("doc_id", "toxicity >= 0.5"),
        [(1, True), (2, False)],
    )


def learned(spark, clean_texts, toxic_texts):
    rows = [(text, False) for text in clean_texts] + [
        (text, True) for text in toxic_texts
    ]
    return insult_lexicon.fit_insult_lexicon(
        create_small_df(spark, rows, "text string, toxic boolean")
    )


def make_toxic_text(rng, stem):
    return ". ".join(
        f"{make_random_text(rng, 5)} {stem}{rng.choice('aeiou')}{rng.choice('lmnr')}"
        for _ in range(8)
    )


def test_long_near_duplicates_do_not_displace_insults_from_lexicon(spark):
    rng = random.Random(0)
    long_text = " ".join(
        ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(1000)]
        + [make_toxic_text(rng, "grumk")]
    )
    duplicates = [long_text] * 30 + [f"{long_text} {number}" for number in range(120)]
    distinct_texts = [
        make_toxic_text(rng, stem) for stem in ["grumk"] * 30 + ["zlorv"] * 20
    ]
    assert list(
        learned(
            spark,
            [make_random_text(rng, 400) for _ in range(250)],
            distinct_texts + duplicates,
        )
    ) == ["grumk*", "zlorv*"]


def test_exact_duplicates_do_not_affect_lexicon(spark):
    rng = random.Random(0)
    clean_texts = [make_random_text(rng, 100) for _ in range(50)]
    toxic_texts = [make_toxic_text(rng, "grumk") for _ in range(10)]
    assert (
        learned(
            spark,
            clean_texts + clean_texts[:1] * 30,
            toxic_texts + toxic_texts[:1] * 30,
        )
        == learned(spark, clean_texts, toxic_texts)
        != {}
    )


def test_near_duplicates_count_once_with_merged_vocabulary(spark):
    rng = random.Random(0)
    clean_texts = [make_random_text(rng, 400) for _ in range(250)]
    template = f"{make_random_text(rng, 200)} thing things think thinks"
    toxic_texts = [
        f"{template} {suffix}" for suffix in [*range(30), "grumk", "zlorv"]
    ] + ["grumk", "zlorv"] * 2
    assert set(
        learned(spark, clean_texts, [*toxic_texts, "one grumk", "two zlorv"])
    ) == {"grumk", "zlorv"}


def test_lexicon_is_independent_of_candidate_fetch_size(spark, monkeypatch):
    rng = random.Random(0)
    stems = ["grumk", "zlorv", "snerf", "blivx", "twonq"]
    toxic_texts = [
        " ".join(make_toxic_text(rng, stem) for stem in rng.sample(stems, n))
        for n in [1] * 50 + [2] * 20
    ]
    clean_texts = [make_random_text(rng, 100) for _ in range(200)]
    baseline_lexicon = learned(spark, clean_texts, toxic_texts)
    assert set(baseline_lexicon) == {f"{stem}*" for stem in stems}
    for fetch_size in (1, 5):
        monkeypatch.setattr(insult_lexicon, "CANDIDATES_PER_FETCH", fetch_size)
        assert list(learned(spark, clean_texts, toxic_texts).items()) == list(
            baseline_lexicon.items()
        )


def test_holdout_recall_and_precision_meet_threshold(spark, labelled_corpus):
    labels = dict(read_stored_rows(labelled_corpus, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(queries.toxicity_report(spark, labelled_corpus))
    assert all(
        held_out == is_held_out(doc_id) and 0 < score <= 1
        for doc_id, held_out, score, *_ in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted, _ in rows
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9


def test_holdout_labels_do_not_leak_into_scores(spark, tiny, tmp_path):
    flipped_labels = [
        (doc_id, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in read_stored_rows(tiny, "labels", "doc_id", "toxic")
    ]
    data_dir = write_corpus(
        tmp_path,
        {
            "documents": read_stored_rows(tiny, "documents", "doc_id", "text"),
            "labels": flipped_labels,
        },
    )
    assert collect_sorted_rows(
        queries.toxicity_report(spark, data_dir)
    ) == collect_sorted_rows(queries.toxicity_report(spark, tiny))
