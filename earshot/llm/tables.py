"""Table schemas for a corpus folder, which holds one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.readers import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from a corpus folder and validate its schema."""
    return read_table(spark, f"{folder}/{table_name}.parquet", SCHEMAS[table_name])
