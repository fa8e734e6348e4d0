"""Parsing of the genre file: headerless lines of track ID, genre and optional extra fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.sources import schemas
from earshot.sources.readers import read_table


def parse_genre_lines(
    lines_df: DataFrame, separator: str = "\t", comment_prefix: str = "#"
) -> DataFrame:
    """Parse ``raw_line`` into ``track_id`` and ``genre``, skipping blank lines and comments.

    Missing or empty fields become null. Values are not trimmed and quotes are treated as literal
    characters, which is why this splits the line instead of using the CSV reader.
    """
    line = F.col("raw_line")
    fields = {
        field.name: F.nullif(
            F.split_part(line, F.lit(separator), F.lit(position)), F.lit("")
        )
        for position, field in enumerate(
            StructType.fromDDL(schemas.GENRE_TAGS), start=1
        )
    }
    has_content = (F.btrim(line, F.lit(" \t")) != "") & ~line.startswith(comment_prefix)
    return lines_df.filter(has_content).withColumns(fields).drop("raw_line")


def read_genre_file(
    spark: SparkSession, path: str, separator: str = "\t", comment_prefix: str = "#"
) -> DataFrame:
    """Read one ``(track_id, genre)`` row per line.

    ``path`` is a text file or a directory of text files. If it ends in ``.parquet``, it is read
    as a table of raw lines instead.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines_df = read_table(spark, path, schemas.GENRE_LINES)
    else:
        lines_df = spark.read.schema("raw_line string").text(path)
    return parse_genre_lines(lines_df, separator, comment_prefix).to(
        StructType.fromDDL(schemas.GENRE_TAGS)
    )


def get_distinct_tags(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct ``(track_id, genre)`` pairs, dropping rows where either field is null."""
    return parsed_df.select("track_id", "genre").dropna().distinct()
