"""Column expressions for ranked lists. Positions are 1-based."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect a group of bounded size into an array, sorted ascending by ``order_by``, then by value."""
    entry = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry)).getField("value")


def array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM calls of ``F.lit``."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def coalesce_array(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def extract_array_field(array_col: str, field: str) -> Column:
    """Extract one field from an array of structs, preserving order and null elements."""
    return coalesce_array(F.col(array_col).getField(field))


def array_positions(array: Column, value: Column) -> Column:
    """Return all positions of ``value`` in ``array``, or null if it is not found."""
    first_position = F.array_position(array, value).cast("int")
    candidate_positions = F.sequence(first_position, F.size(array))
    return F.when(
        first_position > 0,
        F.filter(candidate_positions, lambda i: F.element_at(array, i) == value),
    )


def array_sum(values: Column) -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def average_precision(hit_positions: Column | str, n_relevant: Column) -> Column:
    """Compute the average precision of a ranked list from its hit positions, sorted ascending.

    The denominator is the number of relevant tracks, even if that exceeds the list length.
    """
    return (
        array_sum(F.transform(hit_positions, lambda position, i: (i + 1) / position))
        / n_relevant
    )


def discounted_cumulative_gain(hit_positions: Column | str) -> Column:
    """Compute discounted cumulative gain (DCG) from hit positions, using binary relevance."""
    return array_sum(
        F.transform(hit_positions, lambda position: 1 / F.log2(position + 1))
    )
