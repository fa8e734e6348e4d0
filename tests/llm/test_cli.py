from functools import partial

import pytest

from earshot.llm import cli
from earshot.session import run_concurrently


def test_every_command_runs_from_cli_args(spark, tiny, tmp_path):
    (tmp_path / "rules.txt").write_text("# a comment\n\nblock *casino*.example.com\n")
    extra_args = {
        "urls": f"--rules {tmp_path}/rules.txt",
        "mix": "--weights src0=1 src1=2.5 --budget 0.1",
        "near-dedup": "--width 4 --percent 70",
        "decontaminate": "--slop 1",
    }

    def count_output_rows(command):
        args = cli.build_parser().parse_args(
            f"{command} --corpus {tiny} --out unused {extra_args.get(command, '')}".split()
        )
        return args.run(spark, args).count()

    assert all(
        run_concurrently(
            spark,
            [partial(count_output_rows, command) for command in cli.COMMANDS],
            at_once=5,
        )
    )


def test_writes_output_and_refuses_to_overwrite(spark, tiny, tmp_path):
    argv = ["exact-dedup", "--corpus", tiny, "--out", str(tmp_path / "out")]
    cli.main(argv)
    texts_df = spark.read.parquet(f"{tiny}/documents.parquet").select("text")
    assert spark.read.parquet(argv[-1]).count() == texts_df.distinct().count()
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(argv)
