"""Feature selection scores for a binary label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, posexplode

from riskloom.functions.expressions import typed_literal, quote_identifier, vector
from riskloom.operators.reshape import text_columns


def chi_squared_scores(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute a chi-squared score per feature, comparing per-class sums with class frequencies.

    A string column yields one indicator ``feature`` per ``level``, named ``column=level``. Numeric
    columns are min-max scaled using ``low`` and ``high``. Indicator sums come from value counts
    rather than one-hot encoding, so there is no limit on a column's cardinality.
    """
    class_counts = dict(
        df.filter(f"{label} in (0, 1)").groupBy(label).count().collect()
    )
    string_cols = text_columns(df)
    structs_sql = ", ".join(
        (
            f"struct({quote_identifier(name)} as level, nvl2({quote_identifier(name)}, 1D, null) as x)"
            if name in string_cols
            else f"struct(string(null) as level, double({quote_identifier(name)}) as x)"
        )
        for name in columns
    )
    exploded = df.selectExpr(
        f"{label} as label", f"posexplode(array({structs_sql})) as (place, cell)"
    )
    feature_stats = (
        exploded.selectExpr("label", "place", "cell.*")
        .filter("x is not null and label in (0, 1)")
        .groupBy("place", "level")
        .agg(
            expr("if(level is null, min(x), 0D) as low"),
            expr("max(x) as high"),
            *[expr(f"sum(if(label = {c}, x, 0)) as sum_{c}") for c in class_counts],
            *[expr(f"count_if(label = {c}) as count_{c}") for c in class_counts],
        )
    )
    observed = {
        c: f"try_divide(sum_{c} - count_{c} * low, high - low)" for c in class_counts
    }
    total = f"({' + '.join(observed.values())})"
    expected = {
        c: f"({total} * {count} / {sum(class_counts.values())})"
        for c, count in class_counts.items()
    }
    terms = [
        f"try_divide(pow({observed[c]} - {expected[c]}, 2), {expected[c]})"
        for c in class_counts
    ]
    column_name = typed_literal(list(columns), "array<string>")[col("place")]
    return feature_stats.select(
        concat_ws("=", column_name, "level").alias("feature"),
        column_name.alias("column"),
        "level",
        "low",
        "high",
        expr(" + ".join(terms) or "double(null)").alias("score"),
    )


def chi_squared_sort_order() -> list:
    """Return sort keys for ``chi_squared_scores``, rounded so float error does not break ties."""
    return [F.round("score", 6).desc_nulls_last(), "feature"]


def anova_scores(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's ANOVA ``f_score`` and rank (``position``).

    Ties are broken by the order of ``columns``.
    """
    exploded = df.select(label, posexplode(vector(columns)).alias("place", "x"))
    class_stats = exploded.groupBy("place", label).agg(
        expr("count(x) as n"),
        expr("avg(x) as mean"),
        expr("if(min(x) < max(x), var_pop(x) * count(x), 0) as within"),
    )
    feature_stats = class_stats.groupBy("place").agg(
        expr("collect_list(struct(n, mean)) as classes"),
        expr("sum(n) as rows"),
        expr("try_divide(sum(n * mean), sum(n)) as centre"),
        expr("sum(within) as within"),
    )
    ss_between = (
        "aggregate(classes, 0D, (total, c) -> total + c.n * pow(c.mean - centre, 2))"
    )
    scores = feature_stats.selectExpr(
        "place",
        f"try_divide({ss_between} * (rows - size(classes)), within * (size(classes) - 1)) as f_score",
    )
    ranked_sql = (
        "sort_array(collect_list(struct(f_score is null, -f_score, place, f_score)))"
    )
    return scores.selectExpr(f"posexplode({ranked_sql})").select(
        typed_literal(list(columns), "array<string>")[col("col.place")].alias(
            "feature"
        ),
        "col.f_score",
        expr("pos + 1 as position"),
    )
