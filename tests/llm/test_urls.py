import random
import re

import pytest

from earshot.llm.urls import UrlRule, judge_urls
from earshot.llm.wildcards import WildcardAutomaton, escape
from earshot.session import create_small_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    add_conflicting_columns,
)

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "é": "é",
    r"\*": r"\*",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**b": ".*b",
}


@pytest.mark.parametrize("n_patterns", [0, 1, 5, 400])
def test_automaton_matches_equivalent_regexes(n_patterns):
    rng = random.Random(n_patterns)
    pattern_specs = [
        (rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(2, 9)), rng.randrange(3))
        for _ in range(n_patterns)
    ]
    globs = ["".join(elements) + "*" * n_stars for elements, n_stars in pattern_specs]
    regex_suffixes = "", "[^/]*", ".*"
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, elements)) + regex_suffixes[n_stars])
        for elements, n_stars in pattern_specs
    ]
    texts = ["".join(rng.choices("aabb/é*z", k=rng.randrange(12))) for _ in range(3000)]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert WildcardAutomaton.compile(globs).first_matches(texts).tolist() == expected


def test_pattern_can_span_multiple_machine_words():
    text = "a*b?c\\" * 40
    automaton = WildcardAutomaton.compile([escape(text[:-1]), escape(text), ""])
    assert automaton.first_matches(
        [text, text[:-1], text.replace("*", "x"), ""]
    ).tolist() == [1, 0, -1, 2]


def test_longest_rule_takes_precedence_and_block_wins_ties(spark):
    rule_lines = [
        "allow test",
        "block *casino*.test",
        "block files.test/**.exe",
        "allow a.test/x",
        "block a.test/?",
    ]
    expected_by_url = {
        "https://plain.test": ("test", "allow"),
        "https://plain.tester/": (None, "block"),
        "https://M.Big-Casino.test/x": ("*casino*.test", "block"),
        "https://plain.test/casino.test": ("test", "allow"),
        "https://files.test/a/b.exe?x": ("files.test/**.exe", "block"),
        "https://files.test/a?b.exe": ("test", "allow"),
        "https://a.test/x": ("a.test/?", "block"),
        "no scheme": (None, "block"),
        None: (None, "block"),
    }
    pages_df = add_conflicting_columns(
        create_small_df(spark, [(url,) for url in expected_by_url] * 2, "url string"),
        "rule",
        "HOST",
    )
    verdicts_df = judge_urls(pages_df, map(UrlRule.parse, rule_lines), default="block")
    assert_rows_equal(
        verdicts_df.select("url", "rule", "verdict"),
        [(url, *expected) for url, expected in expected_by_url.items()] * 2,
    )
    assert_preserves_conflicting_columns(verdicts_df)
    assert_rows_equal(
        judge_urls(pages_df, []).select("rule", "verdict").distinct(), [(None, "allow")]
    )
    with pytest.raises(ValueError, match="Not a rule"):
        UrlRule.parse("forbid a.test")
