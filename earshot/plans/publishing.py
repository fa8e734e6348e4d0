"""Job that publishes recommendations of unplayed tracks for every known user."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.plays import listeners, get_holdout_pairs
from earshot.operators.recommend import recommend_with_fallback
from earshot.sources.models import FactorModel
from earshot.sources.readers import SplitPaths
from earshot.sources.versioned import VersionedTable


def get_published_lists_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of published recommendations. Reads see the latest committed version."""
    return VersionedTable(
        spark, path, "user_id string, origin string, tracks array<string>", ["user_id"]
    )


def publish_recommendations(
    spark: SparkSession, splits: SplitPaths, model: FactorModel, out: str, k: int = 20
) -> DataFrame:
    """Write and return a new version of the recommendations, using the model with a popularity fallback.

    Readers see the previous version until the new one is committed.
    """
    split_dfs = splits.read(spark)
    table = get_published_lists_table(spark, out)
    table.replace(
        recommend_with_fallback(
            model, listeners(get_holdout_pairs(split_dfs)), split_dfs["train"], k
        )
    )
    return table.read()
