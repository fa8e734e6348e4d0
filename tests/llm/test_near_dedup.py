import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import near_dedup
from earshot.llm.minhash import (
    EMPTY_BIN,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from earshot.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    apply_random_edits,
    make_random_text,
    tokenize_on_whitespace,
    make_texts_df,
    add_conflicting_columns,
)


def get_shingles(text, width):
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_classes(rows, similarity):
    shingles = {doc_id: get_shingles(text, similarity.width) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def make_near_duplicate_texts(rng):
    """Generate a loose cluster, a chain of edits, near-duplicate outlier pairs, and pairs sharing a long header."""
    base = make_random_text(rng, 150)
    header = make_random_text(rng, 120)
    chain = [make_random_text(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    outliers = [apply_random_edits(rng, base, 7) for _ in range(25)]
    with_header = [f"{header} {make_random_text(rng, 40)}" for _ in range(40)]
    near_duplicates = [
        apply_random_edits(rng, text, 2) for text in outliers + with_header[:20]
    ]
    cluster = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(80)]
    return [
        *chain,
        *outliers,
        *with_header,
        *near_duplicates,
        *cluster,
        *(make_random_text(rng, n) for n in range(9)),
    ]


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(3, 85), Similarity(3, 85, block_size=6)],
    ids=["usual", "close", "cut"],
)
def test_duplicate_classes_match_brute_force(spark, similarity):
    rng = random.Random(3)
    texts = make_near_duplicate_texts(rng)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows_equal(
        find_near_duplicates(make_texts_df(spark, rows), similarity),
        brute_force_duplicate_classes(rows, similarity),
    )


def test_outliers_are_not_compared_with_entire_cluster(spark, monkeypatch):
    rng = random.Random(1)
    row_counts = []
    original_fn = near_dedup._stray_tiles
    base = make_random_text(rng, 200)
    rows = list(
        enumerate(
            [
                apply_random_edits(rng, base, rng.choice([0, 1, 2, 7, 8, 9]))
                for _ in range(500)
            ]
        )
    )

    def record_row_count(*args):
        row_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(near_dedup, "_stray_tiles", record_row_count)
    similarity = Similarity(3, 85, block_size=16)
    assert_rows_equal(
        find_near_duplicates(make_texts_df(spark, rows), similarity),
        brute_force_duplicate_classes(rows, similarity),
    )
    assert row_counts[0] < 2 * len(rows)


def test_similar_sets_share_an_exact_bucket():
    rng = np.random.default_rng(0)
    for percent in (50, 70, 85):
        probabilities = rng.choice([0.03, 0.9], size=60)
        shingle_sets = [
            set(np.flatnonzero(rng.random(60) < probabilities).tolist())
            for _ in range(250)
        ]
        shingle_arrays = [
            np.array(sorted(shingles), np.uint64) for shingles in shingle_sets
        ]
        buckets = near_dedup.compute_exact_buckets(
            shingle_arrays,
            np.arange(250) < 3,
            -1,
            percent,
            min(map(len, shingle_arrays)),
        )
        for (a, buckets_a), (b, buckets_b) in combinations(
            zip(shingle_sets, map(set, buckets)), 2
        ):
            assert buckets_a & buckets_b or 100 * len(a & b) < percent * len(a | b)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(100)]
    long_text = make_random_text(random.Random(0), 60_000, 10**9)
    rows = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    rows += [
        (4, long_text),
        (5, long_text[: len(long_text) // 2]),
        (6, f"{long_text} end"),
    ]
    components_df = find_near_duplicates(
        make_texts_df(spark, rows), Similarity(1, 85)
    ).select("doc_id", "component_id")
    assert_rows_equal(components_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 4)])


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A\tb"),
        (6, "c"),
        (7, "c"),
    ]
    docs_df = add_conflicting_columns(
        make_texts_df(spark, rows), "kept", "component_id"
    )
    singletons = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (None, 1, None, True),
    ]
    assert_rows_equal(
        find_near_duplicates(docs_df),
        singletons + [(doc_id, 1, 5, doc_id == 5) for doc_id in (5, 5, 6, 6, 7)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[:6])
    assert_preserves_conflicting_columns(deduplicated_df)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**63, size=(300, size), dtype=np.uint64
    )
    first = compute_signatures(list(hashes[:, : size * 3 // 4]), 256)
    second = compute_signatures(list(hashes[:, size // 4 :]), 256)
    assert not (first == EMPTY_BIN).any()
    assert (first == second).mean() == pytest.approx(0.5, abs=0.01)


def test_pairs_at_threshold_share_an_lsh_bucket():
    similarity = Similarity(3, 85)
    hashes = np.random.default_rng(0).integers(2**63, size=(3000, 200), dtype=np.uint64)
    sides = hashes[:, 15:], hashes[:, :-15]
    band_keys = [
        compute_band_keys(list(side), similarity.n_bands, similarity.band_size)
        for side in sides
    ]
    assert (band_keys[0] == band_keys[1]).any(axis=1).mean() >= 0.999


def test_shingles_do_not_cross_document_boundaries():
    texts = ["a b", None, "c", "", "a b c", " A  b\n", "b a", "a a a a a"]
    shingle_sets = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(["skipped", *texts])[1:], 3)
    ]
    assert [len(hashes) for hashes in shingle_sets] == [
        len(get_shingles(text, 3)) for text in texts
    ]
    assert shingle_sets[0] == shingle_sets[5] and len(set().union(*shingle_sets)) == 5


def test_rejects_invalid_settings():
    for settings in ({"width": 0}, {"percent": 100}, {"percent": 10, "n_bands": 4}):
        with pytest.raises(ValueError):
            Similarity(**settings)
