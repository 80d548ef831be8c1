"""Expressions for recoding values, such as flags, bands and ratios."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    exp,
    expr,
    lit,
    nullif,
    regexp_extract,
    try_element_at,
    when,
)

from riskloom.functions.expressions import as_column


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition (a Column or SQL string) is true, and 0 if it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def assign_band(
    value: Column | str, lower_bounds: Mapping[str, float], default: str | None = None
) -> Column:
    """Return the label of the band with the highest lower bound at or below ``value``."""
    value = as_column(value)
    label = lit(default).cast("string")
    for name, lower_bound in sorted(lower_bounds.items(), key=lambda entry: entry[1]):
        label = when(value >= lower_bound, name).otherwise(label)
    return label


def map_values(value: Column | str, mapping: Mapping) -> Column:
    """Look up a value in a small mapping. Return null if the key is missing."""
    if not mapping:
        return lit(None)
    lookup = create_map(*[lit(part) for pair in mapping.items() for part in pair])
    return try_element_at(lookup, as_column(value))


def allowed_or_default(value: Column | str, allowed: list[str], default: str) -> Column:
    value = as_column(value)
    return when(value.isin(allowed), value).otherwise(default)


def default_if_empty(value: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(nullif(value, lit("")), lit(default))


def sigmoid(log_odds: Column | str) -> Column:
    return 1 / (1 + exp(-as_column(log_odds)))


def parse_range_bounds(text: Column | str) -> tuple[Column, Column]:
    """Parse the bounds of a range such as '2-5' or ' 0.5 - 1 '. Return nulls for other input."""
    number_pattern = r" *([0-9]+(?:\.[0-9]+)?) *"
    pattern = rf"\A{number_pattern}-{number_pattern}\z"
    return tuple(
        regexp_extract(text, pattern, group).try_cast("double") for group in (1, 2)
    )
