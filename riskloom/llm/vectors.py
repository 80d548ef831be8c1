"""Column expressions shared by the embedding operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    floor,
    lit,
    transform,
)

from riskloom.functions.expressions import as_column


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-empty and all its elements are finite. Never returns null."""
    values = as_column(vector).cast("array<double>")
    infinity = float("inf")
    # array_contains returns null if the value is absent and the array contains a null.
    has_no_missing = ~array_contains(values, float("nan"))
    is_bounded = (array_min(values) > -infinity) & (array_max(values) < infinity)
    return coalesce(has_no_missing & is_bounded, lit(False))


def to_fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Convert each element to ``floor(scale * x) + offset``, which must fit a 64-bit integer."""
    return transform(vector, lambda x: floor(x.cast("double") * scale) + offset)
