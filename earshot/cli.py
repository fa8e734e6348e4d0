"""Run a job on given paths and print its report."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from earshot import queries
from earshot.operators.als import FULL_SETTINGS, TrainingSet, refresh_model
from earshot.operators.co_listening import N_SIMILAR
from earshot.operators.evaluation import mean_average_precision, to_track_lists
from earshot.operators.explanations import explain_recommendations
from earshot.operators.layout import MapSettings, density_grid
from earshot.operators.model_quality import model_health
from earshot.operators.plays import listeners, get_holdout_pairs
from earshot.operators.popularity import LIST_LENGTH, POOL_SIZE
from earshot.operators.splitting import SplitSettings
from earshot.plans import (
    baselines,
    maps,
    merging,
    preparation,
    publishing,
    retraining,
    sampling,
    training,
)
from earshot.session import build_session
from earshot.sources import files, schemas
from earshot.sources.als_folders import AlsFolder, load_als_folder, save_als_folder
from earshot.sources.dataset import Dataset
from earshot.sources.models import (
    load_model,
    resolve_model_path,
    deploy_model,
    save_model,
)
from earshot.sources.readers import SplitPaths, read_table
from earshot.sources.sinks import write_new
from earshot.streaming import charts, serving
from earshot.streaming.runner import StreamOptions, read_file_stream

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], DataFrame]

CLI_OPTIONS = {
    "train": {"required": True, "help": "Parquet play counts to learn from"},
    "validation": {
        "required": True,
        "help": "Parquet play counts of the validation split",
    },
    "test": {"required": True, "help": "Parquet play counts of the test split"},
    "genres": {
        "required": True,
        "help": "headerless tab-separated text of track id and genre",
    },
    "model": {"required": True, "help": "folder of a saved model, or a service folder"},
    "service": {
        "required": True,
        "help": "folder whose newest model is the one in service",
    },
    "mllib-model": {"required": True, "help": "folder of an MLlib ALSModel"},
    "user-codes": {
        "required": True,
        "help": "Parquet (id, user_id) of the ALSModel's numbers",
    },
    "track-codes": {
        "required": True,
        "help": "Parquet (id, track_id) of the ALSModel's numbers",
    },
    "plays": {"required": True, "nargs": "+", "help": "Parquet play counts to pool"},
    "catalog": {"required": True, "help": "a tagged catalog, as the tag job writes it"},
    "similar": {
        "type": int,
        "default": N_SIMILAR,
        "help": "number of similar tracks kept per track",
    },
    "reasons": {
        "type": int,
        "default": 3,
        "help": "played tracks to name per recommendation",
    },
    "hours": {
        "type": int,
        "default": retraining.HELD_OUT_HOURS,
        "help": "end of the log to test on",
    },
    "lists": {"required": True, "help": "Parquet ranked lists by user and recommender"},
    "log": {"required": True, "help": "Parquet play events"},
    "points": {"required": True, "help": "the points folder of a map"},
    "bins": {"type": int, "default": 64, "help": "grid cells along each axis"},
    "out": {"required": True, "help": "where to write"},
    "k": {"type": int, "default": LIST_LENGTH, "help": "list length"},
    "pool": {
        "type": int,
        "default": POOL_SIZE,
        "help": "number of most-played tracks to draw from",
    },
    "grid": {"help": 'JSON file of named settings, such as {"wide": {"rank": 50}}'},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "files-per-batch": {"type": int, "help": "most files to read in one batch"},
    "state-partitions": {
        "type": int,
        "help": "partitions of the state, fixed at the first start",
    },
    "name": {"required": True, "help": "a function of the earshot.queries modules"},
    "data": {"required": True, "help": "folder of tables in the standard layout"},
    "outputs": {
        "help": "where a query that writes puts its tables; by default a scratch folder"
    },
    "save": {"help": "also write the result to this new Parquet folder"},
    "iterations": {"type": int, "default": 3, "help": "number of ALS iterations"},
}
DEFAULT_SETTINGS = {
    "als": FULL_SETTINGS,
    "map": MapSettings(),
    "sample": sampling.SampleSettings(),
    "split": SplitSettings(),
}
STREAM_OPTION_NAMES = "out interval files-per-batch state-partitions"

COMMANDS: dict[str, tuple[CommandHandler, list[str], dict]] = {}


def register_command(
    options: str, **defaults
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a subcommand that takes the named ``OPTIONS`` and ``SETTINGS``."""

    def register(run: CommandHandler) -> CommandHandler:
        COMMANDS[run.__name__.replace("_", "-")] = run, options.split(), defaults
        return run

    return register


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made queries by name."""
    names = (
        f"{queries.__name__}.{info.name}"
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _parse_renames(args: Arguments) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in args.rename)


def _get_split_paths(args: Arguments) -> SplitPaths:
    paths = (getattr(args, split, None) for split in schemas.SPLITS)
    return SplitPaths(*paths, renames=_parse_renames(args))


def _read_train(spark: SparkSession, args: Arguments) -> DataFrame:
    return _get_split_paths(args).read(spark, "train")["train"]


def _build_settings(args: Arguments, kind: str):
    usual = DEFAULT_SETTINGS[kind]
    return replace(
        usual, **{name: getattr(args, f"{kind}_{name}") for name in asdict(usual)}
    )


def _vectors(spark: SparkSession, model: str, side: str) -> maps.VectorPaths:
    folder = resolve_model_path(spark, model)
    return maps.VectorPaths(
        f"{folder}/{side}_factors",
        f"{folder}/{side}_codes",
        load_model(spark, folder).rank,
    )


def _read_recommendation_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    return to_track_lists(read_table(spark, args.lists, schemas.SUBMITTED_LISTS))


def _read_event_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_file_stream(spark, args.log, schemas.PLAY_LOG, args.files_per_batch)


def _build_stream_options(args: Arguments) -> StreamOptions:
    return StreamOptions(args.interval, args.state_partitions)


@register_command("train validation test out")
def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the usable play rows and quarantine the others."""
    return preparation.ingest_splits(spark, _get_split_paths(args), args.out)


@register_command("train validation test out")
def encode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the splits under dictionaries fitted on training."""
    return preparation.encode_splits(spark, _get_split_paths(args), args.out)


@register_command("plays out split")
def make_splits(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cut play counts into training, validation and test splits."""
    return sampling.write_splits(
        spark,
        args.plays,
        args.out,
        _build_settings(args, "split"),
        _parse_renames(args),
    )


@register_command("train validation test out sample")
def sample(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write development samples of the splits."""
    return sampling.write_samples(
        spark, _get_split_paths(args), args.out, _build_settings(args, "sample")
    )


@register_command("train test k")
def baseline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score one list of the most-played tracks on the test split."""
    return baselines.score_popularity(spark, _get_split_paths(args), args.k)


@register_command("train validation test k pool")
def unseen_baseline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score lists of unheard popular tracks on both holdouts."""
    return baselines.score_unseen_popularity(
        spark, _get_split_paths(args), args.k, args.pool
    )


@register_command("train validation test out k similar")
def co_listening(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write and score lists of tracks that share listeners with a user's own."""
    return baselines.score_co_listening(
        spark, _get_split_paths(args), args.out, args.k, args.similar
    )


@register_command("train validation test out k als")
def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save a model, and score it on both holdouts."""
    return training.train_and_evaluate(
        spark, _get_split_paths(args), args.out, _build_settings(args, "als"), args.k
    )


@register_command("train validation test out k grid")
def tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Choose among ALS settings on validation, and test the winner."""
    grid = training.TUNING_GRID
    if args.grid:
        changes = json.loads(Path(args.grid).read_text())
        grid = {
            name: replace(training.BASE_SETTINGS, **values)
            for name, values in changes.items()
        }
    return training.tune(spark, _get_split_paths(args), args.out, grid, args.k)


@register_command("train model out iterations")
def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save a new model that starts from a saved one's track vectors."""
    old = load_model(spark, args.model)
    plays = _read_train(spark, args)
    files.require_absent(spark, args.out)
    new = refresh_model(
        TrainingSet.of(plays), old.vectors("track"), old.rank, args.iterations
    )
    return save_model(new, args.out).vectors("track")


@register_command("model service")
def promote(spark: SparkSession, args: Arguments) -> DataFrame:
    """Put a saved model into service."""
    return model_health(
        load_model(spark, deploy_model(load_model(spark, args.model), args.service))
    )


@register_command("train log service out k hours als")
def retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain with logged plays, and replace the model in service if the new one is better."""
    settings = _build_settings(args, "als"), args.k, args.hours
    return retraining.retrain_and_promote(
        spark, _get_split_paths(args), args.log, args.service, args.out, *settings
    )


@register_command("mllib-model user-codes track-codes out")
def import_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save another program's ALSModel and its dictionaries as a model that every job can use."""
    paths = AlsFolder(args.mllib_model, args.user_codes, args.track_codes)
    return model_health(save_model(load_als_folder(spark, paths), args.out))


@register_command("model out")
def export_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a saved model as an ALSModel folder, with its dictionaries beside it."""
    paths = AlsFolder.under(args.out)
    save_als_folder(load_model(spark, args.model), paths)
    return model_health(load_als_folder(spark, paths))


@register_command("train test model out k reasons", k=20)
def explain_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each test user's best unheard tracks, with the played tracks that speak for them."""
    model = load_model(spark, args.model)
    frames = _get_split_paths(args).read(spark, "train", "test")
    files.require_absent(spark, args.out)
    tracks = model.vectors("track"), model.rank
    return write_new(
        explain_recommendations(
            frames["train"], listeners(frames["test"]), *tracks, args.k, args.reasons
        ),
        args.out,
    )


@register_command("train validation test model out k")
def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a saved model against popularity on the same users."""
    model = load_model(spark, args.model)
    return baselines.compare_with_model(
        spark, _get_split_paths(args), model, args.out, args.k
    )


@register_command("validation test lists")
def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score submitted lists on both holdouts."""
    truth = get_holdout_pairs(
        _get_split_paths(args).read(spark, *schemas.HOLDOUTS)
    ).distinct()
    return mean_average_precision(
        truth, _read_recommendation_lists(spark, args), schemas.HOLDOUTS
    )


@register_command("train validation test model out k", k=20)
def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a new edition of unheard tracks for every user."""
    return publishing.publish_recommendations(
        spark, _get_split_paths(args), load_model(spark, args.model), args.out, args.k
    )


@register_command("train genres out")
def tag(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the numbered training tracks with their genres."""
    return maps.tag_tracks(spark, _get_split_paths(args), args.genres, args.out)


@register_command("model genres out map")
def map_tracks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the genre map of a saved model's tracks."""
    vectors = _vectors(spark, args.model, "track")
    return maps.map_tracks(
        spark, vectors, args.genres, args.out, _build_settings(args, "map")
    )


@register_command("model catalog out map")
def map_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the genre map of the tracks in a stored tagged catalog."""
    vectors = _vectors(spark, args.model, "track")
    return maps.map_catalog(
        spark, vectors, args.catalog, args.out, _build_settings(args, "map")
    )


@register_command("model train genres out map")
def map_users(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the map of a saved model's users, labelled by favourite genre."""
    vectors = _vectors(spark, args.model, "user")
    return maps.map_users(
        spark,
        vectors,
        _get_split_paths(args),
        args.genres,
        args.out,
        _build_settings(args, "map"),
    )


@register_command("train genres out als map")
def train_and_map(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model and write its genre map, resuming after a stop."""
    settings = _build_settings(args, "als"), _build_settings(args, "map")
    return maps.train_and_map(
        spark, _get_split_paths(args), args.genres, args.out, *settings
    )


@register_command("points bins out")
def density(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each genre's share of each grid cell of a map, to plot from."""
    points = read_table(spark, args.points, schemas.MAP_POINTS)
    return write_new(density_grid(points, "genre", args.bins), args.out)


@register_command("train log out")
def merge_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge play events into stored play counts."""
    log = read_table(spark, args.log, schemas.PLAY_LOG)
    return merging.merge_log(_read_train(spark, args), log, args.out)


@register_command(f"log {STREAM_OPTION_NAMES}")
def stream_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep running play counts per user and track."""
    return charts.count_plays(
        _read_event_stream(spark, args), args.out, _build_stream_options(args)
    ).finish()


@register_command(f"train k {STREAM_OPTION_NAMES}")
def stream_top(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep the list of most-played tracks current."""
    plays = read_file_stream(spark, args.train, schemas.PLAYS, args.files_per_batch)
    return charts.track_top_list(
        plays, args.out, args.k, _build_stream_options(args)
    ).finish()


@register_command(f"log k {STREAM_OPTION_NAMES}", k=20)
def stream_chart(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep each day's chart current."""
    return charts.chart_days(
        _read_event_stream(spark, args),
        args.out,
        args.k,
        options=_build_stream_options(args),
    ).finish()


@register_command(f"log model {STREAM_OPTION_NAMES}")
def stream_encode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Encode arriving plays with a saved model's dictionaries."""
    model = load_model(spark, args.model)
    codes = model.user_codes, model.track_codes
    return serving.encode_events(
        _read_event_stream(spark, args), *codes, args.out, _build_stream_options(args)
    ).finish()


@register_command(f"log model {STREAM_OPTION_NAMES}")
def stream_fold_in(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep vectors for the users that a saved model lacks."""
    model = load_model(spark, args.model)
    known = model.user_codes, model.vectors("track"), model.rank
    return serving.fold_in_arrivals(
        _read_event_stream(spark, args),
        *known,
        args.out,
        options=_build_stream_options(args),
    ).finish()


@register_command(f"log train k pool {STREAM_OPTION_NAMES}")
def stream_unseen(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep each active user's list of unheard popular tracks current."""
    events = _read_event_stream(spark, args)
    plays = _read_train(spark, args)
    return serving.refresh_unseen_lists(
        events, plays, args.out, args.k, args.pool, _build_stream_options(args)
    ).finish()


@register_command(f"log lists {STREAM_OPTION_NAMES}")
def stream_hits(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep daily counts of the plays that each recommender had listed."""
    events = _read_event_stream(spark, args)
    lists = _read_recommendation_lists(spark, args)
    return serving.follow_list_hits(
        events, lists, args.out, _build_stream_options(args)
    ).finish()


@register_command("name data outputs save")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a data folder."""
    known = get_named_queries()
    if args.name not in known:
        raise ValueError(
            f"There is no query {args.name}. Choose from: {', '.join(sorted(known))}"
        )
    Dataset(spark, args.data).check()
    run = known[args.name]
    if args.outputs and "out" not in inspect.signature(run).parameters:
        raise ValueError(
            f"{args.name} writes no tables of its own; use --save for its result"
        )
    result = (
        run(spark, args.data, args.outputs) if args.outputs else run(spark, args.data)
    )
    return write_new(result, args.save) if args.save else result


def _add_settings_arguments(parser: argparse.ArgumentParser, kind: str) -> None:
    for name, usual in asdict(DEFAULT_SETTINGS[kind]).items():
        if isinstance(usual, bool):
            parsing = {"action": argparse.BooleanOptionalAction}
        elif isinstance(usual, tuple):
            parsing = {"type": type(usual[0]), "nargs": "+"}
        else:
            parsing = {"type": type(usual)}
        flag = f"--{kind}-{name}".replace("_", "-")
        parser.add_argument(flag, default=usual, help="default: %(default)s", **parsing)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, (run, options, defaults) in COMMANDS.items():
        job = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        for option in options:
            if option in DEFAULT_SETTINGS:
                _add_settings_arguments(job, option)
            else:
                job.add_argument(f"--{option}", **CLI_OPTIONS[option])
        if set(options) & {*schemas.SPLITS, "plays"} and run is not stream_top:
            rename_help = "read a column of the splits under another name, such as count=play_count"
            job.add_argument(
                "--rename",
                action="append",
                default=[],
                metavar="OLD=NEW",
                help=rename_help,
            )
        job.set_defaults(run=run, **defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(spark, args).show(truncate=42)
    except (FileExistsError, ValueError, AnalysisException) as error:
        raise SystemExit(f"earshot: {error}") from error
