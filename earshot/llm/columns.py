"""Column expressions and column-handling helpers shared by the text operators."""

import string
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Operator = Callable[..., DataFrame]


def coalesce_text(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version.

    Pure ASCII text uses ``lower``, which is equivalent there and many times faster than ``translate``.
    """
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a regular expression in a text, returning 0 for null."""
    return F.regexp_count(coalesce_text(text), F.lit(pattern)).cast("bigint")


def uses_columns(*input_cols: str) -> Callable[[Operator], Operator]:
    """Declare which columns an operator reads from its first DataFrame; all others are passed through.

    Passthrough columns are temporarily aliased so they can't collide with the operator's intermediate
    columns. A column added by the operator replaces a passthrough column of the same name.
    """

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
            name_by_alias = {
                name if name in input_cols else f"carried_{i}": name
                for i, name in enumerate(df.columns)
            }
            result = operator(df.toDF(*name_by_alias), *args, **kwargs)
            added_cols = [name for name in result.columns if name not in name_by_alias]
            restored_cols = [
                F.col(alias).alias(name)
                for alias, name in name_by_alias.items()
                if name.lower() not in added_cols
            ]
            return result.select(*restored_cols, *added_cols)

        return wrapper

    return decorator
