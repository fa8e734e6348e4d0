"""Profiling queries for the training data."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.components import find_listening_components
from earshot.operators.profiling import estimate_listeners, estimate_play_quantiles
from earshot.sources.dataset import Dataset


def approx_track_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct listeners per track, a popularity metric unaffected by repeat plays."""
    return estimate_listeners(Dataset(spark, folder).plays("train"))


def approx_play_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles, p90 and p99 of play counts, history lengths and listeners per track."""
    return estimate_play_quantiles(
        Dataset(spark, folder).plays("train"), (25, 50, 75, 90, 99)
    )


def listening_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the user-track graph's connected components, which collaborative filtering cannot link."""
    return find_listening_components(Dataset(spark, folder).plays("train"))
