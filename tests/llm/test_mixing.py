import math
import random
from collections import Counter, defaultdict

import pytest

from earshot.llm import queries
from earshot.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from earshot.session import overridden, create_small_df
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    tokenize_on_whitespace,
    read_stored_rows,
    add_conflicting_columns,
)

DOCS = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"


def compute_expected_targets(sizes, weights):
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )


@pytest.mark.parametrize("data", ["typical", "awkward_corpus"])
def test_sampled_size_is_close_to_target_for_each_source(spark, request, data):
    corpus_dir = request.getfixturevalue(data)
    doc_rows = read_stored_rows(corpus_dir, "documents", "doc_id", "source", "text")
    docs = {
        doc_id: (source, len(tokenize_on_whitespace(text)))
        for doc_id, source, text in doc_rows
    }
    lengths_by_source = defaultdict(list)
    for source, size in docs.values():
        lengths_by_source[source].append(size)
    sorted_sources = sorted(
        lengths_by_source, key=lambda source: (source is None, source)
    )
    sizes = {source: sum(lengths_by_source[source]) for source in sorted_sources}
    targets = compute_expected_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )

    rows = collect_sorted_rows(queries.source_mix_report(spark, corpus_dir))
    sampled_words = Counter()
    assert [row[0] for row in rows] == sorted(docs)
    for doc_id, size, source_size, target, n_words, copies in rows:
        source = docs[doc_id][0]
        assert (size, source_size, target) == (
            docs[doc_id][1],
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            math.floor(target / source_size)
            <= copies
            <= min(3, math.ceil(target / source_size))
        )
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - targets[source]) < max(lengths_by_source[source])
        for source in sorted_sources
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    size_rows = [("a", 10), ("b", 100), ("c", 880), ("empty", 0), ("unweighted", 10)]
    weight_rows = [
        ("a", 1.0),
        ("b", 0.5),
        ("b", 0.5),
        ("c", 1.0),
        ("empty", 1.0),
        ("absent", 9.0),
    ]
    weights_df = create_small_df(spark, weight_rows, WEIGHTS)
    sizes_df = create_small_df(spark, size_rows, "source string, source_size bigint")
    for budget, expected_c_target in ((1.0, 670.0), (10.0, 2640.0)):
        targets_df = compute_source_targets(
            sizes_df, weights_df, MixSettings(budget)
        ).select("source", "target")
        assert_rows_equal(
            targets_df,
            [
                ("a", 30.0),
                ("b", 300.0),
                ("c", expected_c_target),
                ("empty", 0.0),
                ("unweighted", 0.0),
            ],
        )


def test_sampling_is_systematic_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, "hot" if i % 3 else f"s{i % 4}", "w " * rng.randrange(30))
        for i in range(3000)
    ]
    docs_df = create_small_df(spark, rows, DOCS)
    weights_df = assign_round_robin_weights(docs_df)

    def collect_mix_plan(df, seed=0):
        plan_df = plan_mix(df, weights_df, MixSettings(seed=seed))
        return collect_sorted_rows(
            plan_df.selectExpr(
                "source", "size", "doc_id", "copies", "target / source_size"
            )
        )

    plan_rows = collect_mix_plan(docs_df)
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_mix_plan(docs_df.repartition(5)) == plan_rows
    assert collect_mix_plan(docs_df, seed=1) != plan_rows
    # Any contiguous run in sampling order (here, same-size documents) is within one copy of its expected total.
    sampling_error = Counter()
    for source, size, _, copies, expected_copies in plan_rows:
        sampling_error[source, size] += copies - expected_copies
    assert max(map(abs, sampling_error.values())) < 1


def test_upsampling_replicates_entire_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x y z w"),
        (2, None, None),
        (3, "unweighted", "x"),
    ]
    docs_df = add_conflicting_columns(create_small_df(spark, rows, DOCS), "copy")
    weights_df = create_small_df(spark, [("a", 1.0), (None, 1.0)], WEIGHTS)
    settings = MixSettings(budget=5, max_epochs=2)
    mixed_df = mix_sources(docs_df, weights_df, settings)
    expected = [
        (*row, copy)
        for row, n_copies in zip(rows[1:], (4, 2, 2))
        for copy in range(n_copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source", "text", "copy"), expected)
    assert_preserves_conflicting_columns(mixed_df)
