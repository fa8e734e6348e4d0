"""URL filtering with allow and block rules, all matched in a single pass over each URL.

A URL's canonical form is its host plus its path. The host runs from the first ``://`` to the next ``/``,
``?`` or ``#``, with A to Z lowercased. The path runs from there to the next ``?`` or ``#``.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import TextBatchFunction, as_strings, map_text_batches
from earshot.llm.columns import ascii_lower, coalesce_text, uses_columns
from earshot.llm.wildcards import WildcardAutomaton

RULE_ACTIONS = ("block", "allow")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``.

    Both support the wildcards in ``earshot.llm.wildcards``, such as ``*casino*.*`` or ``/**.exe``.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in RULE_ACTIONS
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a rule: {self.verdict} {self.name}")

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """Parse a rule such as ``block example.org/ads/``."""
        verdict, _, name = line.strip().partition(" ")
        host, slash, path = name.strip().partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        """The rule's host and path, as reported in the ``rule`` column."""
        return self.host + self.path

    def patterns(self) -> list[str]:
        """Return glob patterns for the canonical URLs that this rule matches."""
        host = self.host.encode().lower().decode()
        paths = [f"{self.path}**"] if self.path else ["", "/**"]
        return [subdomain + host + path for subdomain in ("", "*.") for path in paths]


@uses_columns("url")
def judge_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, including duplicates, without a shuffle.

    The longest matching rule takes precedence; ties are broken by block before allow, then by name.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has
    no ``://`` gets an empty host and path. Long URLs are never truncated.
    """
    if default not in RULE_ACTIONS:
        raise ValueError(f"The default verdict must be one of {RULE_ACTIONS}")
    ranked_rules = sorted(
        set(rules),
        key=lambda rule: (-len(rule.name), RULE_ACTIONS.index(rule.verdict), rule.name),
    )
    automaton = WildcardAutomaton.compile(
        [pattern for rule in ranked_rules for pattern in rule.patterns()]
    )
    outcomes = [
        *((rule.name, rule.verdict) for rule in ranked_rules for _ in rule.patterns()),
        (None, default),
    ]
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        (vars(automaton), outcomes)
    )

    def make_batch_function() -> TextBatchFunction:
        automaton_fields, outcome_by_pattern = broadcast_rules.value

        def match_batch(urls: pa.Array) -> list[tuple[str | None, str]]:
            return [
                outcome_by_pattern[index]
                for index in WildcardAutomaton(**automaton_fields).first_matches(
                    as_strings(urls)
                )
            ]

        return match_batch

    host, path = (
        F.regexp_extract(coalesce_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    canonical_pages = parsed_pages.withColumn("canonical", F.concat("host", "path"))
    return map_text_batches(
        canonical_pages, "rule string, verdict string", make_batch_function, "canonical"
    ).drop("canonical")
