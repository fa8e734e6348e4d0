import hashlib

import pytest
from pyspark.sql import functions as F

from earshot.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from earshot.session import overridden, create_small_df
from tests.helpers import SCALED_DOWN_CONF, assert_rows_equal, executed_plans
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_texts_df,
    add_conflicting_columns,
)

LONG_TEXT = "x" * 300_000
ROWS = [
    (3, "a"),
    (1, "a"),
    (1, "a"),
    (2, "A"),
    (5, None),
    (4, ""),
    (None, "a"),
    (None, "b"),
]
ROWS += [(6, LONG_TEXT), (7, f"{LONG_TEXT}y")]


@pytest.mark.parametrize(
    "hashed", [md5_bytes, lambda text: F.length(text) % 2], ids=["md5", "colliding"]
)
def test_deduplicates_by_content_despite_hash_collisions(spark, hashed):
    result_df = find_exact_duplicates(
        add_conflicting_columns(make_texts_df(spark, ROWS), "kept", "keep_id"),
        hashed=hashed,
    )
    groups_by_text = {
        "a": (1, 4),
        "A": (2, 1),
        "": (4, 2),
        "b": (None, 1),
        LONG_TEXT: (6, 1),
        f"{LONG_TEXT}y": (7, 1),
    }
    expected = [
        (
            doc_id,
            *groups_by_text[text],
            doc_id == groups_by_text[text][0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in ROWS)
    ]
    assert_rows_equal(result_df, expected)
    expected_deduped = [
        (1, "a"),
        (2, "A"),
        (4, ""),
        (None, "b"),
        (6, LONG_TEXT),
        (7, f"{LONG_TEXT}y"),
    ]
    assert_rows_equal(
        drop_exact_duplicates(make_texts_df(spark, ROWS), hashed=hashed),
        expected_deduped,
    )


def test_drop_duplicates_preserves_rows_and_breaks_ties(spark):
    rows = [(1, "", "x"), (2, None, "z"), (2, None, "y"), (3, "t", None)]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, source string")
    assert_rows_equal(
        drop_exact_duplicates(docs_df, keep_largest=True),
        [(2, None, "y"), (3, "t", None)],
    )
    assert_preserves_conflicting_columns(
        drop_exact_duplicates(add_conflicting_columns(docs_df))
    )
    assert drop_exact_duplicates(docs_df.limit(0)).count() == 0


def test_large_duplicate_group_triggers_skew_join(spark):
    docs_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS doc_id", "md5(string(if(id % 3 = 0, 0, id))) AS text"
    )
    with overridden(
        spark,
        SCALED_DOWN_CONF | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"},
    ):
        with executed_plans(spark) as plans:
            assert_rows_equal(
                find_exact_duplicates(docs_df).groupBy("group_size").count(),
                [(1, 20_000), (10_000, 10_000)],
            )
    assert "skew=true" in "".join(plans)
