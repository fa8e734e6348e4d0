"""Benchmark decontamination: find training documents that contain passages from test items.

Each n-gram of ``window`` words in an item is run as a phrase query against a positional index of
the corpus. A shorter item is a single phrase. Null and empty texts have no words, so such items
match nothing and such documents are clean. With an empty benchmark, all documents are clean.
Each row is evaluated on its own full text, even if its id is null or duplicated. Items that share an
id count as one; items with a null id contribute to ``n_hit`` but aren't listed in ``item_ids``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import uses_columns
from earshot.llm.postings import (
    count_words,
    find_phrases,
    tokenize_words,
    write_postings,
)
from earshot.session import make_scratch_path


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated if it has a match and matched n-grams cover at least ``percent`` of its words.

    ``slop`` is the number of extra words allowed within a matched n-gram.
    """

    window: int = 13
    percent: int = 5
    slop: int = 0

    def __post_init__(self) -> None:
        if self.window < 1 or self.slop < 0:
            raise ValueError(
                "A window needs at least one word, and slop can't be negative"
            )


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct n-grams of ``(item_id, text)`` rows as ``words``, with their item ids as ``tag``."""
    items = benchmark.select("item_id", tokenize_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    ngrams_df = items.select("item_id", F.explode(ngrams).alias("words"))
    return ngrams_df.groupBy("words").agg(
        F.sort_array(F.collect_set("item_id")).alias("tag")
    )


@uses_columns("doc_id", "text")
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``matches``, ``n_words``, ``n_hit`` (words inside a match), ``item_ids`` and ``contaminated``.

    Pass the result of ``write_postings`` as ``postings`` to reuse an existing index across benchmarks.
    """
    if postings is None:
        postings = write_postings(
            docs, make_scratch_path(docs.sparkSession, "postings")
        )
    matches_df = find_phrases(
        docs, postings, build_benchmark_ngrams(benchmark, rule.window), rule.slop
    )
    matched_positions = F.transform(
        F.flatten("matches.spans"), lambda span: F.sequence(span.start, span.end - 1)
    )
    metrics = {
        "n_words": count_words("text"),
        "n_hit": F.size(F.array_distinct(F.flatten(matched_positions))).cast("bigint"),
        "item_ids": F.sort_array(F.array_distinct(F.flatten("matches.tag"))),
    }
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= rule.percent * F.col("n_words")
    )
    return matches_df.withColumns(metrics).withColumn("contaminated", is_contaminated)


@uses_columns("doc_id", "text")
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop contaminated rows, preserving all input columns."""
    return (
        contamination(docs, benchmark, rule)
        .filter("NOT contaminated")
        .select(docs.columns)
    )
