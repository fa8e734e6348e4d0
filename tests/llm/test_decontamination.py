import random
from functools import partial

import pytest

from earshot.llm.decontamination import OverlapRule, contamination, drop_contaminated
from earshot.llm.postings import find_phrases, write_postings
from earshot.operators.skew import broadcast_if_small
from earshot.session import create_small_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_random_text,
    make_texts_df,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_spans(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        window = enumerate(words[start : start + len(phrase) + slop], start)
        positions = [
            next((position for position, word in window if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1] + 1


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [(i, make_random_text(rng, rng.randrange(60), 5)) for i in range(60)]
    phrases = sorted(
        {
            tuple(make_random_text(rng, rng.randrange(1, 8), 6).split())
            for _ in range(120)
        }
    )
    docs_df = make_texts_df(spark, rows).repartition(3)
    postings_df = write_postings(docs_df, str(tmp_path / "postings"))
    assert postings_df.count() == sum(len(text.split()) for _, text in rows)

    phrases_df = create_small_df(
        spark,
        [(words, tag) for tag, words in enumerate(phrases)],
        "words array<string>, tag int",
    )
    matches_df = find_phrases(docs_df, postings_df, phrases_df, slop).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [
        (doc_id, tag, *span)
        for doc_id, text in rows
        for tag, phrase in enumerate(phrases)
        for span in brute_force_spans(text.split(), phrase, slop)
    ]
    assert_rows_equal(matches_df.selectExpr("doc_id", "tag", "inline(spans)"), expected)


def test_slop_matches_passage_with_inserted_words(spark):
    docs_df = make_texts_df(
        spark, [(1, "a b um c d"), (2, "a b um er c d"), (3, "d c b a")]
    )
    result_df = contamination(
        docs_df,
        create_small_df(spark, [(1, "a b c d")], ITEMS_SCHEMA),
        OverlapRule(slop=1),
    )
    assert_rows_equal(result_df.select("doc_id", "n_hit"), [(1, 5), (2, 0), (3, 0)])


def test_rows_are_scored_independently(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "b a"),
        (None, "A, B!"),
        (None, "x y"),
        (2, None),
        (3, "c"),
    ]
    rows += [(4, "c" + " x" * 19), (5, "c" + " x" * 20)]
    docs_df = add_conflicting_columns(
        make_texts_df(spark, rows), "matches", "contaminated"
    )
    benchmark_df = create_small_df(
        spark,
        [(7, "a b"), (7, "a b"), (8, "A b"), (None, "c"), (9, None)],
        ITEMS_SCHEMA,
    )
    result_df = contamination(docs_df, benchmark_df).select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    full_match = (2, 2, [7, 8], True)
    no_match = (2, 0, [], False)
    expected = [
        (1, *full_match),
        (1, *full_match),
        (1, *no_match),
        (None, *full_match),
        (None, *no_match),
        (2, 0, 0, [], False),
    ]
    assert_rows_equal(
        result_df,
        [*expected, (3, 1, 1, [], True), (4, 20, 1, [], True), (5, 21, 1, [], False)],
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(
        clean_df.select("doc_id", "contaminated"),
        [(doc_id, "contaminated") for doc_id in (1, None, 2, 5)],
    )
    assert_preserves_conflicting_columns(clean_df)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)


@pytest.mark.parametrize("most_rows", [0, 1000])
def test_case_folding_is_ascii_only_with_and_without_broadcast(
    spark, monkeypatch, most_rows
):
    monkeypatch.setattr(
        "earshot.llm.postings.broadcast_if_small",
        partial(broadcast_if_small, most_rows=most_rows),
    )
    docs_df = make_texts_df(
        spark,
        [
            (1, "KIND Été"),
            (2, "kind été"),
            (3, "\N{KELVIN SIGN}ind Été"),
            (None, "kind ÉTé"),
        ],
    )
    result_df = contamination(
        docs_df, create_small_df(spark, [(1, "Kind Été")], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit"),
        [(1, 2, 2), (2, 2, 0), (3, 2, 0), (None, 2, 2)],
    )
