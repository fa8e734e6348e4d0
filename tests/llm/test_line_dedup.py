import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.llm.line_dedup import LineRule, drop_repeated_lines
from earshot.llm.line_index import Shard
from earshot.llm.perfect_hash import PerfectHash
from earshot.llm.queries import REPEATED_LINES_SQL
from earshot.llm.tables import read_corpus_table
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    run_sql,
    make_texts_df,
    add_conflicting_columns,
)

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 0], ids=["broadcast", "routed"]
)


@pytest.mark.parametrize("n", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.random.default_rng(n).integers(2**64, size=(n, 2), dtype=np.uint64)
    keys[: n // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n))
    assert perfect_hash.bits.nbytes + perfect_hash.ranks.nbytes <= n + 60


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_deserialized_shard_matches_only_indexed_lines():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, size=(20_000, 2))
    values = np.arange(1, 10_001)
    shard = Shard.from_bytes(Shard.build(hashes[:10_000], values, -values).to_bytes())
    counts, owners = shard.probe(hashes)
    assert counts.tolist() == [*values, *[0] * 10_000]
    assert (owners[:10_000] == -values).all()


@PARAMETRIZE_JOIN_STRATEGIES
def test_sharded_dedup_matches_reference_sql(spark, typical, broadcast_bytes):
    rule = LineRule(shard_size=50, broadcast_bytes=broadcast_bytes)
    deduped_df = drop_repeated_lines(
        read_corpus_table(spark, typical, "documents"), rule
    )
    digests_df = deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256)
    )
    assert_rows_equal(
        digests_df, collect_sorted_rows(run_sql(typical, REPEATED_LINES_SQL))
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_edge_case_rows(spark, broadcast_bytes):
    rows = [
        (1, "menu\nown"),
        (None, " MENU\r"),
        (9, "menu\nmenu"),
        (9, "menu\nmenu"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, "ab\n" * 200_000 + "Menu")]
    rule = LineRule(min_chars=3, broadcast_bytes=broadcast_bytes)
    deduped_df = drop_repeated_lines(
        add_conflicting_columns(make_texts_df(spark, rows), "n_lines"), rule
    )
    expected = [
        (1, "own", 2, 1),
        (None, "", 1, 1),
        *[(9, "menu\nmenu", 2, 0)] * 2,
        (2, "", 1, 0),
        (3, "", 1, 0),
    ]
    expected += [(4, "\n".join(["ab"] * 200_000), 200_001, 1)]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert_preserves_conflicting_columns(deduped_df)
