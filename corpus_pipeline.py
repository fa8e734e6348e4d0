"""Build a training mix from raw documents in five stages, writing each stage's output as Parquet.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but
the last only filter rows and preserve the input schema, including extra columns. Every stage handles
nulls, long texts, duplicate rows and empty input; see the stage docstrings for details.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from earshot.llm.decontamination import drop_contaminated
from earshot.llm.exact_dedup import drop_exact_duplicates
from earshot.llm.language import fit_language_model, keep_identified
from earshot.llm.mixing import assign_round_robin_weights, mix_sources
from earshot.llm.near_dedup import drop_near_duplicates
from earshot.llm.tables import read_corpus_table
from earshot.session import build_session, make_scratch_path
from earshot.sources.sinks import write_new


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, including null texts and texts without letters.

    The language model is fitted on rows with a ``lang`` label. If there are none, all rows are kept.
    """
    return keep_identified(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null is treated as empty text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null id are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with at least 5% overlap with the ``benchmark`` table. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 1, 2 and 3 (null source last). Adds a ``copy`` column."""
    return mix_sources(docs, assign_round_robin_weights(docs))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written to ``output_dir/<stage name>`` and read back by the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="where to write the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.out).groupBy(
        "source"
    ).count().show()


if __name__ == "__main__":
    main()
