"""Run one text operator on a corpus folder, and write its output as Parquet."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from earshot.llm.chat import ChatFormat, format_chats, turns_to_messages
from earshot.llm.decontamination import OverlapRule, drop_contaminated
from earshot.llm.exact_dedup import drop_exact_duplicates
from earshot.llm.language import fit_language_model, identify_languages
from earshot.llm.line_dedup import LineRule, drop_repeated_lines
from earshot.llm.mixing import MixSettings, mix_sources
from earshot.llm.near_dedup import Similarity, drop_near_duplicates
from earshot.llm.tables import read_corpus_table
from earshot.llm.tokens import count_tokens
from earshot.llm.toxicity import fit_toxicity_model, score_toxicity
from earshot.llm.urls import UrlRule, judge_urls
from earshot.session import build_session, create_small_df
from earshot.sources import files
from earshot.sources.sinks import write_new

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], DataFrame]

CLI_OPTIONS = {
    "tokenizer": {
        "help": "a .json or .model tokenizer file; by default the usual one in $TOKENIZER_DIR"
    },
    "rules": {
        "required": True,
        "help": "text file with one rule per line, such as 'block example.org/ads/'",
    },
    "weights": {
        "required": True,
        "nargs": "+",
        "metavar": "SOURCE=WEIGHT",
        "help": "the sources to mix",
    },
}
COMMANDS: dict[str, tuple[CommandHandler, object | None, Sequence[str]]] = {}


def register_command(
    *options: str, settings: object | None = None
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a subcommand that takes the named ``OPTIONS``, and a flag for each field of ``settings``."""

    def register(run: CommandHandler) -> CommandHandler:
        COMMANDS[run.__name__.replace("_", "-")] = run, settings, options
        return run

    return register


def _read_documents(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_corpus_table(spark, args.corpus, "documents")


def _build_settings(args: Arguments):
    return replace(
        args.usual, **{name: getattr(args, name) for name in asdict(args.usual)}
    )


@register_command("tokenizer")
def chats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Format the conversations, from their typed parts if they have any and otherwise from their texts."""
    messages = spark.read.parquet(f"{args.corpus}/conversations.parquet")
    typed = messages if "parts" in messages.columns else turns_to_messages(messages)
    return format_chats(typed, ChatFormat(tokenizer=args.tokenizer))


@register_command()
def languages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add each document's languages, as learned from those that have a lang."""
    docs = _read_documents(spark, args)
    return identify_languages(docs, fit_language_model(docs))


@register_command()
def toxicity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add each document's abusive clauses and its score, as learned from the labels."""
    docs = _read_documents(spark, args)
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, args.corpus, "labels"))
    )


@register_command("tokenizer")
def tokens(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add each document's length in bytes and in tokens."""
    return count_tokens(_read_documents(spark, args), args.tokenizer)


@register_command("rules")
def urls(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add to each page the verdict of the rules on its URL."""
    lines = (
        line.strip()
        for line in Path(args.rules).read_text(encoding="utf-8").splitlines()
    )
    rules = [UrlRule.parse(line) for line in lines if line and not line.startswith("#")]
    return judge_urls(read_corpus_table(spark, args.corpus, "pages"), rules)


@register_command()
def exact_dedup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(_read_documents(spark, args))


@register_command(settings=Similarity())
def near_dedup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(_read_documents(spark, args), _build_settings(args))


@register_command(settings=LineRule())
def line_dedup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove the lines that many documents share."""
    return drop_repeated_lines(_read_documents(spark, args), _build_settings(args))


@register_command(settings=OverlapRule())
def decontaminate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Drop the documents that repeat the benchmark."""
    benchmark = read_corpus_table(spark, args.corpus, "benchmark")
    return drop_contaminated(
        _read_documents(spark, args), benchmark, _build_settings(args)
    )


@register_command("weights", settings=MixSettings())
def mix(spark: SparkSession, args: Arguments) -> DataFrame:
    """Repeat or skip documents so that the sources get the given shares of the words."""
    rows = [
        (source, float(weight))
        for source, weight in (pair.rsplit("=", 1) for pair in args.weights)
    ]
    weights = create_small_df(spark, rows, "source string, weight double")
    return mix_sources(_read_documents(spark, args), weights, _build_settings(args))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(prog="earshot.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, (run, settings, options) in COMMANDS.items():
        job = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.add_argument(
            "--corpus",
            required=True,
            help="folder of tables, such as documents.parquet",
        )
        job.add_argument("--out", required=True, help="a new folder to write to")
        for option in options:
            job.add_argument(f"--{option}", **CLI_OPTIONS[option])
        for field, usual in (asdict(settings) if settings else {}).items():
            flag = f"--{field}".replace("_", "-")
            job.add_argument(
                flag, type=type(usual), default=usual, help="default: %(default)s"
            )
        job.set_defaults(run=run, usual=settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows that it wrote."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        files.require_absent(spark, args.out)
        write_new(args.run(spark, args), args.out).show(truncate=42)
    except (OSError, ValueError, AnalysisException) as error:
        raise SystemExit(f"earshot.llm: {error}") from error
