"""Parquet sinks. Each returns the table read back from storage, to avoid recomputing it downstream."""

import re
from collections.abc import Callable, Sequence
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from earshot.sources import files

# The _SUCCESS marker distinguishes complete writes from partial ones, so it is always enabled
# regardless of cluster configuration.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Entries Spark creates in a table directory: data files, markers, their checksums, and staging
# directories left by an interrupted write.
TABLE_FILE_PATTERN = re.compile(
    r"(part-.*\.parquet|_SUCCESS)|\.(part-.*\.parquet|_SUCCESS)\.crc"
)
STAGING_DIR_PATTERN = re.compile(r"_temporary|\.spark-staging-[0-9a-f-]+")
PARTITION_DIR_PATTERN = re.compile(r"\w+=.*")


def _contains_only_table_files(spark: SparkSession, path: str) -> bool:
    def is_table_entry(name: str, is_dir: bool) -> bool:
        if is_dir and PARTITION_DIR_PATTERN.fullmatch(name):
            return _contains_only_table_files(spark, f"{path}/{name}")
        return bool(
            (STAGING_DIR_PATTERN if is_dir else TABLE_FILE_PATTERN).fullmatch(name)
        )

    return not files.is_file(spark, path) and all(
        starmap(is_table_entry, files.list_entries(spark, path))
    )


def _write(
    frame: DataFrame, path: str, mode: str, partition_by: Sequence[str]
) -> DataFrame:
    writer = frame.write.mode(mode).option(SUCCESS_MARKER_OPTION, "true")
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def write_new(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table, raising ``FileExistsError`` if the path already exists."""
    files.require_absent(frame.sparkSession, path)
    return _write(frame, path, "errorifexists", partition_by)


def write_overwrite(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write or overwrite a table, raising ``FileExistsError`` if the path contains unrelated files."""
    if not _contains_only_table_files(frame.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that don't belong to a Parquet table"
        )
    return _write(frame, path, "overwrite", partition_by)


def write_if_absent(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Keep a complete table that exists already; otherwise build and write it.

    Spark's ``ignore`` mode would also keep a half-written folder. This writes it again.
    """
    if files.is_committed(spark, path):
        return spark.read.parquet(path)
    return write_overwrite(build_df(), path)
