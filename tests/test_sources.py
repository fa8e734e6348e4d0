from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F
from earshot.session import create_small_df
from earshot.sources import models, schemas, sinks
from earshot.sources.als_folders import AlsFolder, load_als_folder, save_als_folder
from earshot.sources.dataset import Dataset
from earshot.sources.genres import read_genre_file
from earshot.sources.readers import SplitPaths, read_plays
from earshot.sources.versioned import PartitionedTable, VersionedTable
from tests.helpers import assert_rows_equal, fail, collect_sorted_rows

KEYED_SCHEMA = "key string, n bigint"


def test_reader_renames_columns_widens_types_and_keeps_extra_columns(spark, tmp_path):
    path = str(tmp_path / "plays")
    spark.sql(
        "SELECT 'u' AS user_id, 3 AS count, 't' AS track_id, 9 AS x"
    ).write.parquet(path)
    plays_df = read_plays(spark, path, {"count": "play_count", "absent": "ignored"})
    assert (
        plays_df.schema.simpleString()
        == "struct<user_id:string,play_count:bigint,track_id:string,x:int>"
    )
    with pytest.raises(schemas.SchemaError, match="play_count is missing"):
        read_plays(spark, path)


def test_enforce_schema_reports_all_type_mismatches(spark):
    df = create_small_df(spark, [], "user_id int, track_id string, play_count double")
    with pytest.raises(
        schemas.SchemaError, match="user_id is int.*play_count is double"
    ):
        schemas.enforce_schema(df, schemas.PLAYS, "plays")


def test_missing_split_paths_are_reported(spark):
    with pytest.raises(ValueError, match="validation, test"):
        SplitPaths(train="somewhere").read(spark)


def test_genre_file_is_parsed_without_cleaning(spark, tmp_path):
    # Synthetic input with malformed lines.
    lines = [
        "# note",
        "t0",
        "t1\tRock",
        "t2\tPop\tJazz",
        "",
        " \t",
        ' t3\t"a\tb"',
        "\tPop",
    ]
    lines += ["t4\t", "t1\tRock"]
    (tmp_path / "genres.txt").write_text("\n".join(lines))
    expected = [("t0", None), ("t2", "Pop"), (" t3", '"a'), (None, "Pop"), ("t4", None)]
    expected += [("t1", "Rock")] * 2
    assert_rows_equal(read_genre_file(spark, str(tmp_path / "genres.txt")), expected)


def test_write_modes(spark, tmp_path):
    path = str(tmp_path / "out")
    first_df = spark.range(1)
    second_df = spark.range(5, 6)
    assert collect_sorted_rows(sinks.write_new(first_df, path)) == [(0,)]
    with pytest.raises(FileExistsError):
        sinks.write_new(second_df, path)
    assert collect_sorted_rows(sinks.write_if_absent(spark, path, fail)) == [(0,)]
    assert collect_sorted_rows(sinks.write_overwrite(second_df, path)) == [(5,)]


def test_overwrite_rejects_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sinks.write_overwrite(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "foreign",
    [
        ".git/HEAD",
        ".env",
        "_notes.txt",
        "_delta_log/0.json",
        "date=2024/x.csv",
        "a=1/b=2/.keep",
        "a=1",
    ],
)
def test_overwrite_rejects_table_like_directories_with_unrelated_files(
    spark, tmp_path, foreign
):
    (tmp_path / foreign).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError):
        sinks.write_overwrite(spark.range(1), str(tmp_path))
    assert (tmp_path / foreign).read_text() == "keep me"


def test_overwrite_replaces_partitioned_table(spark, tmp_path):
    for n in (3, 2):
        stored_df = sinks.write_overwrite(
            spark.range(n).selectExpr("id", "id AS part"), str(tmp_path), ["part"]
        )
    assert collect_sorted_rows(stored_df) == [(0, 0), (1, 1)]


def test_output_without_success_marker_is_rewritten(spark, tmp_path):
    path = str(tmp_path / "out")
    spark.range(1).write.option(sinks.SUCCESS_MARKER_OPTION, "false").parquet(path)
    assert collect_sorted_rows(
        sinks.write_if_absent(spark, path, lambda: spark.range(5, 6))
    ) == [(5,)]


def test_model_save_and_load_round_trip(spark, awkward, tmp_path):
    path = str(tmp_path / "model")
    model = Dataset(spark, awkward).model()
    models.save_model(model, path)
    loaded = models.load_model(spark, path)
    assert loaded.rank == 100
    for name in models.TABLES:
        assert_rows_equal(
            getattr(loaded, name), collect_sorted_rows(getattr(model, name))
        )
    assert spark.read.parquet(f"{path}/track_factors").columns == ["id", "features"]
    with pytest.raises(FileExistsError):
        models.save_model(model, path)
    with pytest.raises(ValueError, match="can't overwrite"):
        models.save_model(loaded, path, overwrite=True)


def test_incomplete_model_is_rejected(spark, awkward, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    model = Dataset(spark, awkward).model()
    with pytest.raises(models.IncompleteModelError):
        models.load_model(spark, path)

    models.save_model(model, path)
    (tmp_path / "model" / "user_codes" / "_SUCCESS").unlink()
    assert not models.is_saved(spark, path)
    models.save_model(model, path, overwrite=True)
    assert models.is_saved(spark, path)

    monkeypatch.setattr(models, "write_overwrite", fail)
    with pytest.raises(RuntimeError):
        models.save_model(model, path, overwrite=True)
    assert not models.is_saved(spark, path)


def test_exported_model_loads_in_mllib_and_round_trips(spark, awkward, tmp_path):
    model = Dataset(spark, awkward).model()
    paths = AlsFolder.under(tmp_path)
    save_als_folder(model, paths)
    mllib_model = ALSModel.load(paths.folder)
    assert (
        mllib_model.rank == 100
        and mllib_model.transform(spark.sql("SELECT 0 AS user, 0 AS item")).count() == 1
    )
    for side in schemas.SIDES:
        assert collect_sorted_rows(
            load_als_folder(spark, paths).vectors(side)
        ) == collect_sorted_rows(model.vectors(side))


def test_versioned_table_upserts_skips_replays_and_compacts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], compact_every=3)
    assert table.version() == -1 and collect_sorted_rows(table.read()) == []
    expected = {}
    for version, updates in enumerate(
        [{"a": 1, "b": 1}, {"b": 2}, {"b": 3, "c": 3}, {}, {"a": 5}]
    ):
        table.upsert(
            create_small_df(spark, list(updates.items()), KEYED_SCHEMA), version
        )
        table.upsert(create_small_df(spark, [("replayed", 0)], KEYED_SCHEMA), version)
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert table.superseded() == [
        f"{tmp_path}/{version:010d}-changes" for version in range(4)
    ]


def test_versioned_table_aggregates_each_upsert_exactly_once(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], {"n": F.sum("n")}, compact_every=2
    )
    for version in (0, 1, 1, 2, 2, 3):
        table.upsert(
            create_small_df(spark, [("all", 1), (str(version), 1)], KEYED_SCHEMA),
            version,
        )
    assert collect_sorted_rows(table.read()) == [
        ("0", 1),
        ("1", 1),
        ("2", 1),
        ("3", 1),
        ("all", 4),
    ]


def test_partitioned_table_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path),
        KEYED_SCHEMA,
        ["key"],
        {"n": F.sum("n")},
        2,
        partition=F.ascii("key"),
    )
    for keys in ("abc", "b", "", "a", "ad", "a"):
        table.upsert(create_small_df(spark, [(key, 1) for key in keys], KEYED_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 2), ("c", 1), ("d", 1)]
    pruned_df = table.read_around(
        create_small_df(spark, [("a", 0), ("z", 0)], KEYED_SCHEMA)
    )
    assert collect_sorted_rows(pruned_df) == [("a", 4)] and all(
        "part=97" in path for path in pruned_df.inputFiles()
    )
    assert sorted(path.name for path in tmp_path.glob("*4-snapshot/part=*")) == [
        "part=100",
        "part=97",
    ]
    assert table.superseded() == [
        f"{tmp_path}/{version:010d}-changes" for version in range(5)
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.replace(create_small_df(spark, [("a", 1)], KEYED_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "string(id) key", "if(id < 8, id, raise_error('lost')) n"
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(create_small_df(spark, [("b", 2)], KEYED_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("b", 2)]
