"""Mix sources to target weights using systematic sampling.

A document's size is its word count, which is 0 for a null or empty text. A null source is treated like
any other source, and empty input produces an empty result. Sampling is independent of row order and
partitioning, so reruns are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import hash_uniform
from earshot.llm.columns import count_matches, uses_columns
from earshot.operators.ranking import add_running_totals, top_k_per_group
from earshot.operators.skew import join_lookup_table
from earshot.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copy counts use fixed-point arithmetic, because integer sums are exact.
FIXED_POINT_SCALE = 2**32


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``budget`` times the corpus word count, with each source capped at ``max_epochs`` epochs."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "The budget can't be negative, and max_epochs must be positive"
            )


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = add_running_totals(
        sources, [], [F.asc_nulls_last("source")], F.lit(1), "number"
    )
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``target``, the number of words to sample from each source, to ``(source, source_size)``.

    The budget is allocated by weight. Any excess over a source's ``max_epochs`` cap is redistributed
    among the others until none exceeds its cap. A source without a positive weight gets a target of 0,
    and multiple positive weights for one source are summed.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_lookup_table(source_sizes, positive_weights, "source", "left").fillna(
            0, ["weight"]
        )
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(settings.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (settings.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampling plan ``(doc_id, source, identity, size, source_size, target, copies)`` for every row.

    A document's expected copy count is ``target / source_size``. These are accumulated per source from
    a random offset, and a document gets one copy for each integer boundary that its step crosses. The
    running total is ordered by size, so the sampled word count differs from the target by less than the
    longest document. Ties in size are broken by a seeded hash. Duplicate rows and rows with a null id
    are sampled like any others, and extra columns are ignored.
    """
    word_count = count_matches("text", WORD_PATTERN).alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", "source", _row_join_key().alias("identity"), word_count)
    )
    targets = compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        settings,
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    sampling_cols = {
        "step": F.round(sampling_rate * FIXED_POINT_SCALE).cast("decimal(20, 0)"),
        "offset": F.floor(hash_uniform(settings.seed, "source") * FIXED_POINT_SCALE),
    }
    with_targets = join_lookup_table(
        doc_sizes, targets.withColumns(sampling_cols), "source"
    )
    order_by = ["size", hash_uniform(settings.seed, "identity"), "identity"]
    with_totals = add_running_totals(
        with_targets, ["source"], order_by, F.col("step"), "reached"
    )
    copies_expr = f"(offset + reached) div {FIXED_POINT_SCALE} - (offset + reached - step) div {FIXED_POINT_SCALE}"
    return with_totals.withColumn("copies", F.expr(copies_expr)).drop(
        *sampling_cols, "reached"
    )


@uses_columns("doc_id", "source", "text")
def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, numbering the copies from 0 in ``copy``.

    Rows with the same id, source and text are deduplicated to the first when ordered by their other
    columns, and their copy counts are summed. The plan is computed on a narrow projection, so the texts
    are shuffled only once.
    """
    sampled = plan_mix(docs, weights, settings).filter("copies > 0")
    copy_counts = sampled.groupBy("identity").agg(F.sum("copies").alias("copies"))
    order_by = [F.col(name).cast("string") for name in docs.columns if name != "text"]
    deduplicated = top_k_per_group(
        docs.withColumn("identity", _row_join_key()), ["identity"], order_by, 1
    )
    copy_index = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return deduplicated.join(copy_counts, "identity").select(*docs.columns, copy_index)


def _row_join_key() -> Column:
    """Return a null-safe join key for a row: the struct is never null, and its null fields compare equal."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
