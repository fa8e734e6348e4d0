"""Directory listing and JSON helpers for any Hadoop-compatible file system."""

import json
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a directory or all matches of a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a table directory has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so that a job can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def reads_from(df: DataFrame, directory: str) -> bool:
    """Return whether any of the DataFrame's input files are under ``directory``."""
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, directory)
    prefix = f"{fs.makeQualified(hadoop_path).toUri().getRawPath()}/"
    return fs.exists(hadoop_path) and any(
        urlparse(f).path.startswith(prefix) for f in df.inputFiles()
    )


def list_entries(spark: SparkSession, directory: str) -> list[tuple[str, bool]]:
    """Return a directory's sorted ``(name, is_dir)`` entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        (status.getPath().getName(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    return [name for name, _ in list_entries(spark, directory)]


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the path, size and modification time of every data file under ``path`` to detect changes."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, sort_keys=True).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document. Return ``None`` if it is missing or malformed, e.g. truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
