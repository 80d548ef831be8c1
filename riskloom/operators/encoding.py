"""Categorical encoding. A column's levels are its distinct non-null values in code-point order."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from riskloom.functions.expressions import as_column, typed_literal, quote_identifier
from riskloom.operators.joins import attach
from riskloom.operators.ranking import with_row_numbers, running_totals
from riskloom.runtime.workspace import materialize

# Dense encodings and class labels need levels-by-levels matrices. ``IndicatorEncoder`` has no limit.
MAX_DENSE_LEVELS = 10_000

# Spark scans array literals linearly, so a join is faster above this many levels.
MAX_INLINE_LEVELS = 500

# Levels at or above this frequency get a dense column, so each feature has at most 256 of them.
# This only speeds up fitting: sparse indicators are equivalent in every model and distance metric.
MIN_DENSE_FREQUENCY = 1 / 256

# Each scheme is a pair of SQL templates: the encoded array's length and its ``j``-th element
# (one-based), in terms of the level's ``code`` (-1 for null) and the number of ``levels``.
ENCODING_SCHEMES = {
    "one_hot": ("{levels}", "int({code} = {j} - 1)"),
    "dummies": ("{levels} - 1", "int({code} = {j})"),
    "binary_digits": (
        "if({levels} = 0, 0, length(bin({levels})))",
        "int(shiftright({code} + 1, length(bin({levels})) - {j}) & 1)",
    ),
    "backward_difference": (
        "{levels} - 1",
        "if({code} < 0, 0D, if({code} < {j}, {j} - {levels}, {j}) / {levels})",
    ),
}


def get_column_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the levels of string columns, for use as class labels or in a dense encoding."""
    levels = _collect_levels(
        _unpivot_non_null(df, columns).distinct(), columns, MAX_DENSE_LEVELS
    )
    if levels is None:
        raise ValueError(f"{list(columns)} have too many levels for a dense model")
    return levels


def _unpivot_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = [struct(lit(name), col(name).cast("string")) for name in columns]
    entries = array(*pairs).cast("array<struct<name: string, value: string>>")
    return df.select(inline(entries)).filter("value is not null")


def _collect_levels(
    levels: DataFrame, columns: Sequence[str], max_levels: int
) -> dict[str, list[str]] | None:
    rows = levels.orderBy("name", "value").take(max_levels + 1)
    if len(rows) > max_levels:
        return None
    return {
        column: [value for name, value in rows if name == column] for column in columns
    }


def encode_level(column: Column | str, levels: Sequence[str]) -> Column:
    """Return a value's zero-based index in ``levels``, or -1 for null and unseen values."""
    position = array_position(
        typed_literal(levels, "array<string>"), as_column(column).cast("string")
    )
    return (zeroifnull(position) - 1).cast("int")


def decode_level(code: Column | str, levels: Sequence[str]) -> Column:
    return get(typed_literal(levels, "array<string>"), code)


@dataclass
class CategoryEncoder:
    """Adds numeric columns that encode string columns using one of the ``ENCODING_SCHEMES``.

    Null and unseen values encode as zeros. The output ``columns`` are numbered, since levels may
    differ only in case and column names are case-insensitive; ``labels`` are their display names.
    """

    levels: dict[str, list[str]]
    book: str = "one_hot"

    @property
    def columns(self) -> list[str]:
        return [f"{name}_{j}" for name in self.levels for j in self._entries(name)]

    @property
    def labels(self) -> list[str]:
        return [label for name in self.levels for label in self._entries(name).values()]

    def transform(self, df: DataFrame) -> DataFrame:
        codes = {
            f"_{name}_code": encode_level(name, col_levels)
            for name, col_levels in self.levels.items()
        }
        _, template = ENCODING_SCHEMES[self.book]
        exprs = [
            template.format(code=quote_identifier(code_col), levels=len(levels), j=j)
            for code_col, (name, levels) in zip(codes, self.levels.items())
            for j in self._entries(name)
        ]
        encoded = [
            f"double({expr}) as {quote_identifier(name)}"
            for expr, name in zip(exprs, self.columns)
        ]
        return df.withColumns(codes).selectExpr("*", *encoded).drop(*codes)

    def _entries(self, name: str) -> dict[int, str]:
        levels = self.levels[name]
        if self.book == "binary_digits":
            labels = [
                f"{name} digit {bit + 1}" for bit in range(len(levels).bit_length())
            ]
        else:
            labels = [
                f"{name}={level}"
                for level in levels[0 if self.book == "one_hot" else 1 :]
            ]
        return dict(enumerate(labels, 1))


def fit_encoder(
    df: DataFrame, columns: Sequence[str], scheme: str = "one_hot"
) -> CategoryEncoder:
    return CategoryEncoder(get_column_levels(df, columns), scheme)


@dataclass
class OrdinalEncoder:
    """Replaces string columns of any cardinality with ordinal codes (see ``encode_level``).

    ``levels`` is a dict of lists at low cardinality, and otherwise a lookup table of ``name``,
    ``value`` and ``code``.
    """

    counts: dict[str, int]
    levels: dict[str, list[str]] | DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        if isinstance(self.levels, dict):
            return df.withColumns(
                {
                    n: encode_level(n, col_levels)
                    for n, col_levels in self.levels.items()
                }
            )
        for name, count in self.counts.items():
            col_levels = self.levels.filter((col("name") == name) & lit(count > 0))
            df = df.withColumn(name, col(name).cast("string"))
            df = attach(
                df, col_levels.select("value", "code").toDF(name, "_code"), name
            )
            df = df.withColumn(name, coalesce("_code", lit(-1))).drop("_code")
        return df


def fit_ordinal_encoder(df: DataFrame, columns: Sequence[str]) -> OrdinalEncoder:
    return _build_ordinal_encoder(_unpivot_non_null(df, columns).distinct(), columns)


def _build_ordinal_encoder(levels: DataFrame, columns: Sequence[str]) -> OrdinalEncoder:
    if (
        inline_levels := _collect_levels(levels, columns, MAX_INLINE_LEVELS)
    ) is not None:
        return OrdinalEncoder(
            {name: len(values) for name, values in inline_levels.items()}, inline_levels
        )
    numbered = with_row_numbers(levels, ["value"], ["name"])
    lookup_df = materialize(
        numbered.selectExpr("name", "value", "int(position) - 1 as code")
    )
    counts = dict(lookup_df.groupBy("name").count().collect())
    return OrdinalEncoder({name: counts.get(name, 0) for name in columns}, lookup_df)


@dataclass
class IndicatorEncoder:
    """One-hot encodes columns of any cardinality. Null and unseen values set no indicator.

    Common levels get the dense ``columns``. Rare levels become sparse (slot, value) entries in the
    array column ``rare``, which has ``sparse`` slots. For distance computations, the ``levels``
    array also stores them as one code per column, or -1 if the value is not a rare level.
    """

    common: CategoryEncoder
    rare: OrdinalEncoder

    @property
    def columns(self) -> list[str]:
        return self.common.columns

    @property
    def sparse(self) -> int:
        return sum(self.rare.counts.values())

    def transform(self, df: DataFrame) -> DataFrame:
        df = self.common.transform(df)
        if not self.sparse:
            return df
        offsets = accumulate(self.rare.counts.values(), initial=0)
        entries = [
            f"if({quote_identifier(name)} < 0, null, struct({quote_identifier(name)} + {offset} as slot, 1D as value))"
            for name, offset in zip(self.rare.counts, offsets)
        ]
        rare = F.expr(f"array_compact(array({', '.join(entries)}))")
        levels = array(
            *[
                quote_identifier(name)
                for name, count in self.rare.counts.items()
                if count
            ]
        )
        return self.rare.transform(df).withColumns({"rare": rare, "levels": levels})


def fit_indicator_encoder(df: DataFrame, columns: Sequence[str]) -> IndicatorEncoder:
    counts = materialize(
        _unpivot_non_null(df, columns).groupBy("name", "value").count()
    )
    is_common = col("count") >= MIN_DENSE_FREQUENCY * df.count()
    common_levels = _collect_levels(
        counts.filter(is_common).drop("count"),
        columns,
        int(len(columns) / MIN_DENSE_FREQUENCY),
    )
    rare_encoder = _build_ordinal_encoder(
        counts.filter(~is_common).drop("count"), columns
    )
    return IndicatorEncoder(CategoryEncoder(common_levels), rare_encoder)


def encode_long_format(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per key and ``column_name``, with its ``code`` and one array per scheme.

    Levels are not collected to the driver. Arrays are built once per level and joined to the rows.
    """
    long_df = df.unpivot(key, list(columns), "column_name", "value")
    long_df = long_df.withColumn("level", struct("column_name", "value"))
    levels = long_df.select("column_name", "value", "level").distinct()
    increments = {"position": lit(1), "known": isnotnull("value").cast("int")}
    numbered = running_totals(
        levels, [asc_nulls_last("value")], increments, ["column_name"]
    )
    level_codes = numbered.selectExpr(
        "level",
        "if(value is null, -1, int(position) - 1) as code",
        "int(known_total) as levels",
    )
    template_args = {"code": "code", "levels": "levels", "j": "(i + 1)"}
    array_exprs = [
        f"transform(array_repeat(0, {length}), (zero, i) -> {element}) as {scheme}".format(
            **template_args
        )
        for scheme, (length, element) in ENCODING_SCHEMES.items()
    ]
    encoded = attach(
        long_df, level_codes.selectExpr("level", "code", *array_exprs), "level"
    )
    return encoded.drop("level", "value")
