"""Near-duplicate detection with MinHash LSH, verifying every match on the full shingle sets.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. LSH banding puts similar sets in the same buckets. A bucket yields a star graph instead of all pairs:
   one edge from each member to the smallest id, its centre. So a document has at most one edge per band.
3. A task compares a star's leaves with the centre. Two leaves may be similar to each other but not to
   the centre, so each leaf is then compared with the members that are not yet in its component.
4. A large star is split into blocks, each of which also gets a few pivot members, including the centre.
   The leaves are then re-bucketed by prefix filtering, which has no false negatives. If a new bucket
   still spans several components, only members outside its lowest one are compared across blocks.

No similar pair that shares a bucket is missed, and tasks emit only edges that merge two components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_bucket
from earshot.functions.matrices import to_contiguous_array
from earshot.llm.batches import map_text_batches
from earshot.llm.columns import uses_columns
from earshot.llm.minhash import compute_band_keys, build_shingle_sets
from earshot.operators.components import connected_components
from earshot.operators.skew import join_lookup_table, repartition_for_parallelism
from earshot.session import materialize

SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"
COMPARISON_SCHEMA = (
    "doc_id bigint, label bigint, n_shingles bigint, buckets array<bigint>"
)
SHINGLES_PER_BLOCK = 1 << 19
# This many members are enough to cover nearly all of a star's common shingles.
N_PIVOTS = 6


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``.

    A pair exactly at the threshold shares none of its ``n_bands`` buckets with probability at most
    ``miss_rate``. A block holds about ``block_size`` documents, or fewer if they are long.
    """

    width: int = 5
    percent: int = 80
    n_bands: int = 32
    miss_rate: float = 1e-4
    block_size: int = 128

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent < 100 or self.block_size < 2:
            raise ValueError(
                "Need a width of 1 or more, a percent from 1 to 99 and blocks of 2 or more"
            )
        if self.band_size < 1:
            raise ValueError(
                f"{self.n_bands} bands are too few for this threshold and miss rate"
            )

    @property
    def band_size(self) -> int:
        """The largest number of bins per band that satisfies ``miss_rate``, which minimises false positives."""
        band_hit_rate = 1 - self.miss_rate ** (1 / self.n_bands)
        return math.floor(math.log(band_hit_rate, self.percent / 100))


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts are
    not truncated, and other columns are ignored. Rows with no words or a null id match nothing and are
    kept. Rows that share an id are treated as one document, with the edges of all its texts. Empty input
    produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signatures = materialize(
        map_text_batches(
            texts,
            SIGNATURE_SCHEMA,
            lambda: partial(_compute_signature_rows, similarity),
        ).drop("text")
    )
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = eligible.groupBy("digest").agg(F.min("doc_id").alias("label"))
    labelled = materialize(
        join_lookup_table(eligible, representatives, "digest").drop("digest"),
        drop_shuffles=True,
    )

    stars = materialize(
        _build_candidate_groups(labelled.filter("doc_id = label")), drop_shuffles=True
    )
    candidate_rows = join_lookup_table(
        texts, stars.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidate_texts = materialize(candidate_rows.distinct(), drop_shuffles=True)
    first_pass = _compare_tiles(
        _build_initial_tiles(stars, similarity.block_size), candidate_texts, similarity
    )
    roots = connected_components(
        _labels_to_edges(labelled).union(_labels_to_edges(first_pass))
    )

    rebucketed = first_pass.filter("buckets IS NOT NULL").drop("label")
    if rebucketed.count():
        unresolved_stars = materialize(
            _build_candidate_groups(_join_component_roots(rebucketed, roots, "label"))
        )
        second_pass = _compare_tiles(
            _stray_tiles(unresolved_stars, similarity.block_size),
            candidate_texts,
            similarity,
        )
        roots = connected_components(roots.union(_labels_to_edges(second_pass)))

    components = _join_component_roots(
        signatures.select("doc_id", "n_shingles"), roots, "component_id"
    )
    return components.withColumn("kept", F.expr("doc_id <=> component_id"))


@uses_columns("doc_id", "text")
def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all input columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return join_lookup_table(docs, duplicate_ids, "doc_id", "left_anti")


def _compute_signature_rows(similarity: Similarity, texts: pa.Array) -> Iterator[tuple]:
    shingle_sets = build_shingle_sets(texts, similarity.width)
    band_keys = compute_band_keys(
        shingle_sets, similarity.n_bands, similarity.band_size
    )
    return zip(
        map(len, shingle_sets), map(xxhash.xxh3_128_digest, shingle_sets), band_keys
    )


def _labels_to_edges(labelled: DataFrame) -> DataFrame:
    return labelled.select("doc_id", "label")


def _join_component_roots(rows: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    with_roots = join_lookup_table(rows, roots.toDF("doc_id", name), "doc_id", "left")
    return with_roots.withColumn(name, F.coalesce(name, "doc_id"))


def _build_candidate_groups(labelled: DataFrame) -> DataFrame:
    """Return ``(centre, doc_id, label, n_shingles, stray)`` for members of buckets with multiple labels.

    Buckets with the same centre are merged into one star. ``stray`` flags members whose label is above
    the minimum in at least one of those buckets.
    """
    members = labelled.select(
        "doc_id", "label", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )
    edges = join_lookup_table(
        members, bucket_stats.filter("lowest < highest"), "bucket"
    )
    is_stray = F.bool_or(F.col("label") > F.col("lowest")).alias("stray")
    return edges.groupBy("centre", "doc_id", "label", "n_shingles").agg(is_stray)


def _count_blocks(n_shingles: Column, block_size: int) -> Column:
    """Return an aggregate expression for the number of blocks these documents need, ignoring null sizes."""
    clamped_size = F.least(
        F.greatest(n_shingles, F.lit(SHINGLES_PER_BLOCK // block_size)),
        F.lit(SHINGLES_PER_BLOCK // 2),
    )
    return F.ceil(
        F.sum(F.when(n_shingles.isNotNull(), clamped_size)) / SHINGLES_PER_BLOCK
    )


def _build_initial_tiles(stars: DataFrame, block_size: int) -> DataFrame:
    """Partition each star into tiles of one block plus the star's pivots. Most stars fit in a single tile.

    Members are hashed into ``N_PIVOTS`` groups, and the smallest id in each is a pivot (``is_founder``),
    so the centre is always a pivot. ``smallest`` is the star's minimum shingle set size if the star was
    split, and null otherwise.
    """
    n_blocks = F.col("n_blocks")
    pivot_group = hash_bucket(N_PIVOTS, "doc_id")
    pivots = [
        F.min(F.when(pivot_group == group_id, F.col("doc_id")))
        for group_id in range(N_PIVOTS)
    ]
    star_stats = stars.groupBy("centre").agg(
        _count_blocks(F.col("n_shingles"), block_size).alias("n_blocks"),
        F.min("n_shingles").alias("smallest"),
        F.array_compact(F.array(*pivots)).alias("founders"),
    )
    all_blocks = F.sequence(F.lit(0), n_blocks - 1)
    assigned_block = F.array(hash_bucket(n_blocks, "doc_id"))
    tile = F.explode(
        F.when(F.col("is_founder"), all_blocks).otherwise(assigned_block)
    ).alias("tile")
    min_set_size = F.when(n_blocks > 1, F.col("smallest")).alias("smallest")
    members = join_lookup_table(stars, star_stats, "centre").withColumn(
        "is_founder", F.expr("array_contains(founders, doc_id)")
    )
    return members.select("centre", "doc_id", "label", "is_founder", min_set_size, tile)


def _stray_tiles(stars: DataFrame, block_size: int) -> DataFrame:
    """Tile each star as a grid that pairs every block of ``stray`` members (row) with every block (column)."""
    star_stats = stars.groupBy("centre").agg(
        _count_blocks(F.col("n_shingles"), block_size).alias("n_blocks"),
        _count_blocks(F.when(F.col("stray"), F.col("n_shingles")), block_size).alias(
            "n_parties"
        ),
    )
    n_blocks = F.col("n_blocks")
    n_stray_blocks = F.col("n_parties")
    block = hash_bucket(n_blocks, "doc_id")
    stray_block = hash_bucket(n_stray_blocks, "doc_id")
    column_tiles = F.transform(
        F.sequence(F.lit(0), n_stray_blocks - 1),
        lambda row_idx: row_idx * n_blocks + block,
    )
    row_tiles = F.sequence(stray_block * n_blocks, (stray_block + 1) * n_blocks - 1)
    tile = F.explode(
        F.when(F.col("stray"), F.array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
    )
    tiles = join_lookup_table(stars, star_stats, "centre").select(
        "centre", "doc_id", "label", tile.alias("tile")
    )
    return tiles.selectExpr("*", "false AS is_founder", "bigint(NULL) AS smallest")


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the documents within each tile and return the members whose label changed.

    Members of split stars (non-null ``smallest``) are always returned, along with their new buckets.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = build_shingle_sets(
            to_contiguous_array(tile["text"]), similarity.width
        )
        doc_ids, prev_labels, is_pivot = (
            tile[name].to_numpy() for name in ("doc_id", "label", "is_founder")
        )
        labels = merge_similar_labels(shingle_sets, prev_labels, similarity.percent)
        min_set_size = tile["smallest"][0].as_py()
        buckets = [None] * len(shingle_sets)
        if min_set_size:
            buckets = compute_exact_buckets(
                shingle_sets, is_pivot, doc_ids[0], similarity.percent, min_set_size
            )
        result = {
            "doc_id": doc_ids,
            "label": labels,
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
        return pa.table(result).filter((labels != prev_labels) | bool(min_set_size))

    grouped = repartition_for_parallelism(
        join_lookup_table(tiles, texts.hint("merge"), "doc_id"), "centre", "tile"
    ).groupBy("centre", "tile")
    return materialize(
        grouped.applyInArrow(compare_tile, COMPARISON_SCHEMA), drop_shuffles=True
    )


def merge_similar_labels(
    shingle_sets: list[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Propagate minimum labels until all similar sets share a label. Expects a bounded number of sets.

    Each set is compared with the later ones until no later set has a different label. If all sets are
    similar to the first, a single pass is enough.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    ends = np.cumsum(sizes)
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    in_centre = np.zeros(len(vocabulary), bool)
    non_empty = np.flatnonzero(sizes)
    for position, centre in enumerate(non_empty):
        remaining = non_empty[position + 1 :]
        if (labels[remaining] == labels[centre]).all():
            break
        centre_codes = codes[ends[centre] - sizes[centre] : ends[centre]]
        remaining_codes = codes[ends[centre] :]
        in_centre[centre_codes] = True
        n_shared = np.add.reduceat(
            in_centre[remaining_codes],
            ends[remaining] - sizes[remaining] - ends[centre],
            dtype=np.int64,
        )
        in_centre[centre_codes] = False
        matches = remaining[
            100 * n_shared >= percent * (sizes[centre] + sizes[remaining] - n_shared)
        ]
        matched_labels = labels[np.append(matches, centre)]
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def compute_exact_buckets(
    shingle_sets: list[np.ndarray],
    is_pivot: np.ndarray,
    centre: int,
    percent: int,
    min_set_size: int,
) -> list[np.ndarray]:
    """Compute prefix-filter buckets so that any two similar members of a star share one, even across blocks.

    At most ``100 - percent`` percent of a set's shingles are missing from a similar set. So under any
    global ordering, similar sets overlap within a prefix of that many shingles plus one. The ordering puts
    the pivots' shingles last and collapses them into a single bucket keyed by ``centre``. A set is added to
    that bucket only if those shingles alone could match it with a set of size ``min_set_size``. Weakly
    similar cluster members, and documents that only share a passage, are therefore bucketed by their
    non-pivot shingles and not compared with the rest.
    """
    pivot_shingles = np.sort(np.concatenate(list(compress(shingle_sets, is_pivot))))
    buckets = []
    for shingles in shingle_sets:
        non_pivot = shingles[
            pivot_shingles.take(np.searchsorted(pivot_shingles, shingles), mode="clip")
            != shingles
        ].view(np.int64)
        size = len(shingles)
        n_common = len(shingles) - len(non_pivot)
        prefix = non_pivot[: size * (100 - percent) // 100 + 1]
        needs_centre_bucket = 100 * n_common >= percent * max(
            size + min_set_size - n_common, size
        )
        buckets.append(np.append(prefix, centre) if needs_centre_bucket else prefix)
    return buckets
