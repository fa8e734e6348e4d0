"""Approximate statistics on the play data, used to choose parameters for the other jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.plays import has_ids, pair_plays, union_with_label, total_plays
from earshot.session import materialize


def estimate_listeners(plays: DataFrame, relative_error: float = 0.025) -> DataFrame:
    """Return ``(track_id, total_plays, listeners)``, estimating distinct listeners with HyperLogLog++."""
    listener_count = F.approx_count_distinct("user_id", relative_error).alias(
        "listeners"
    )
    return (
        plays.filter(has_ids())
        .groupBy("track_id")
        .agg(total_plays().alias("total_plays"), listener_count)
    )


def estimate_play_quantiles(
    plays: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of plays per pair, tracks per user and users per track.

    Returns ``(measure, pct, n_values, estimate)``, with a relative rank error of at most ``1 / accuracy``.
    """
    pairs = materialize(pair_plays(plays))
    measures = {
        "pair_plays": pairs.select("plays"),
        "user_tracks": pairs.groupBy("user_id").count().select("count"),
        "track_users": pairs.groupBy("track_id").count().select("count"),
    }
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy
    )
    agg_exprs = F.count("*").alias("n_values"), estimates.alias("estimates")
    summaries = union_with_label(
        {name: df.toDF("value").agg(*agg_exprs) for name, df in measures.items()},
        "measure",
    )
    exploded = summaries.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded.select(
        "measure", "pct", "n_values", F.get("estimates", "place").alias("estimate")
    )
