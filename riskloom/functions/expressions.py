"""Helpers for building column expressions.

Expressions over dozens of columns are built as SQL strings: each costs one JVM call, whereas the
Column API costs several per operator.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a number as a SQL double without losing precision."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def typed_literal(value: list | dict, sql_type: str) -> Column:
    """Convert a list or dict to a single ``sql_type`` literal that the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, default=str)), sql_type)


def vector(col_names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in col_names)})"
    )


def evaluate_once(expr: Column) -> Column:
    """Prevent downstream filters from recomputing ``expr``. Use at most once per projection."""
    return explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating the value once however often it is referenced."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum or max) by doubling the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return let(values, scan)
