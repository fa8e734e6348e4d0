import json

import pytest

from earshot import cli
from earshot.sources.als_folders import AlsFolder, save_als_folder
from earshot.sources.dataset import Dataset
from earshot.sources.models import load_model, deploy_model, save_model

FAST_RUN_ARGS = {
    "als": "--als-rank 3 --als-iterations 1 --als-reg 0.5 --als-nonnegative",
    "map": "--map-sweeps 1 --map-n-neighbours 5",
    "sample": "--sample-train-fractions 0.2 0.05",
    "iterations": "--iterations 1",
    "k": "--k 7",
    "name": "--name top_tracks",
}


@pytest.fixture(scope="module")
def arguments(spark, tiny, tmp_path_factory):
    """Return CLI arguments for every required job option, plus settings that keep the jobs fast."""
    dataset = Dataset(spark, tiny)
    work_dir = tmp_path_factory.mktemp("cli")
    save_model(dataset.model(), f"{work_dir}/model")
    deploy_model(dataset.model(), f"{work_dir}/service")
    save_als_folder(
        dataset.model(), als_folder := AlsFolder.under(f"{work_dir}/foreign")
    )
    dataset.tags().write.parquet(f"{work_dir}/catalog")
    spark.sql("SELECT 'Pop' AS genre, 1D AS x, 2D AS y").write.parquet(
        f"{work_dir}/points"
    )
    (work_dir / "grid.json").write_text(
        json.dumps({"only": {"rank": 2, "iterations": 1, "alpha": 5}})
    )
    paths = {
        split: dataset.path(f"plays_{split}")
        for split in ("train", "validation", "test")
    } | {
        "genres": dataset.path("genre_lines"),
        "lists": dataset.path("submitted_lists"),
        "log": dataset.path("play_log"),
        "model": work_dir / "model",
        "service": work_dir / "service",
        "mllib-model": als_folder.folder,
        "user-codes": als_folder.user_codes,
        "track-codes": als_folder.track_codes,
        "plays": dataset.path("plays_train"),
        "catalog": work_dir / "catalog",
        "points": work_dir / "points",
        "grid": work_dir / "grid.json",
        "data": tiny,
    }
    return FAST_RUN_ARGS | {
        option: f"--{option} {path}" for option, path in paths.items()
    }


def build_cli_args(job, arguments, output_path):
    args_by_option = (
        arguments
        | {"out": f"--out {output_path}"}
        | ({"service": f"--service {output_path}"} if job == "promote" else {})
    )
    return [
        job,
        *" ".join(
            args_by_option.get(option, "") for option in cli.COMMANDS[job][1]
        ).split(),
    ]


def test_prints_report_and_supports_column_renames(spark, tmp_path, capsys):
    path = str(tmp_path / "plays")
    spark.sql("SELECT 'u' AS user_id, 3 AS count, 't' AS track_id").write.parquet(path)
    argv = ["baseline", "--train", path, "--test", path]
    with pytest.raises(SystemExit, match="play_count is missing"):
        cli.main(argv)
    cli.main([*argv, "--rename", "count=play_count"])
    assert "|test|1|1.0|" in capsys.readouterr().out.replace(" ", "")
