"""Exact deduplication: group texts by a 128-bit hash, then compare their bytes within each group.

A hash collision therefore can't merge different texts. Null is treated as an empty string, texts of
any length are compared in full, and empty input produces an empty result. A row with a null id is kept
only if none of its duplicates has an id.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import coalesce_text, uses_columns
from earshot.operators.ranking import top_k_per_group
from earshot.operators.skew import flag_members, join_lookup_table
from earshot.session import materialize

ContentHash = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text. This is the default content hash."""
    return F.unhex(F.md5(text))


def find_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, hashed: ContentHash = md5_bytes
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row; other columns are ignored.

    Each duplicate group keeps its smallest id, or its largest with ``keep_largest``. Repeated rows are each
    counted and reported, with the same result. Texts are shuffled once; only those with a repeated hash
    go on to be compared, and large duplicate groups are combined map-side before being shuffled.
    """
    text = coalesce_text("text")
    keyed_df = docs.select("doc_id", hashed(text).alias("hash"), text.alias("text"))
    duplicate_hashes = (
        keyed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    digest_df = flag_members(keyed_df, duplicate_hashes, "shared").withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    flagged_df = materialize(
        digest_df.withColumn("text", F.when(F.col("shared"), F.col("text")))
    )

    candidates_df = flagged_df.filter("shared")
    keep_id = (F.max if keep_largest else F.min)("doc_id").alias("keep_id")
    groups_df = candidates_df.groupBy("hash", "text").agg(
        keep_id, F.count("*").alias("group_size")
    )
    unique_df = flagged_df.filter("NOT shared").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    result_df = join_lookup_table(
        candidates_df, groups_df, ["hash", "text"]
    ).unionByName(unique_df)
    return result_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


@uses_columns("doc_id", "text")
def drop_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, hashed: ContentHash = md5_bytes
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, exactly one per text, with all input columns.

    Ties on id and text are broken by the remaining columns, so the result is deterministic. This needs a
    single shuffle, to which each task writes at most one row per group.
    """
    sort_keys = [(F.desc_nulls_last if keep_largest else F.asc_nulls_last)("doc_id")]
    sort_keys += [
        F.col(name).cast("string")
        for name in docs.columns
        if name not in ("doc_id", "text")
    ]
    text = coalesce_text("text")
    keyed_df = docs.withColumns(
        {"hash": hashed(text), "was_null": F.isnull("text"), "text": text}
    )
    deduped_df = top_k_per_group(
        keyed_df, ["hash", "text"], [*sort_keys, "was_null"], 1
    )
    return deduped_df.withColumn(
        "text", F.when(~F.col("was_null"), F.col("text"))
    ).select(docs.columns)
