"""Weight of evidence (WoE) encoding for categorical columns of any cardinality and a binary label.

A level's WoE is its log-likelihood ratio of class 1 to class 0. Naive Bayes sums these values. A
tree that splits on a column's WoE partitions its levels into two sets, and the best such split is
optimal among all binary partitions (Breiman et al., 1984). Null and unseen values, whose
indicators are all zero, have a WoE of zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    log,
    struct,
)

from riskloom.functions.expressions import (
    typed_literal,
    evaluate_once,
    quote_identifier,
)
from riskloom.operators.joins import attach
from riskloom.runtime.workspace import materialize

# Smoothing pseudo-count added to each level, following the overall class distribution.
PRIOR_ROWS = 2


@dataclass
class LevelEvidence:
    """A fitted weight of evidence encoder.

    ``table`` holds the per-fold class ``counts`` for each column ``name`` and ``value``.
    ``totals`` holds the per-fold class counts over all rows.
    """

    columns: list[str]
    table: DataFrame
    totals: list[list[int]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add an ``evidence`` array with one WoE value per column, computed from all folds."""
        return self._with_evidence(df, [[]])

    def per_split(self, df: DataFrame, fold: Column) -> DataFrame:
        """Add ``evidence`` for training: per-column WoE with each fold held out, then with none.

        A row's own ``fold`` is always excluded as well, to prevent target leakage.
        """
        holdouts = [[lit(index)] for index in range(len(self.totals))]
        return self._with_evidence(
            df, [[fold, *holdout] for holdout in [*holdouts, []]]
        )

    def _with_evidence(
        self, df: DataFrame, excluded_folds: list[list[Column]]
    ) -> DataFrame:
        count_cols = [f"_counts_{index}" for index in range(len(self.columns))]
        for column, count_col in zip(self.columns, count_cols):
            lookup_df = self.table.filter(col("name") == column)
            df = attach(
                df, lookup_df.select("value", "counts").toDF(column, count_col), column
            )
        totals = typed_literal(self.totals, "array<array<long>>")

        def compute_woe(counts: Column, excluded: Column) -> Column:
            def count_rows(fold_counts: Column, label: int) -> Column:
                included = F.filter(
                    fold_counts, lambda _, fold: ~array_contains(excluded, fold)
                )
                return aggregate(included, lit(0.0), lambda acc, x: acc + x[label])

            class_sizes = [count_rows(totals, label) + 1 for label in (0, 1)]
            prior = PRIOR_ROWS / (class_sizes[0] + class_sizes[1])
            likelihood_0, likelihood_1 = (
                count_rows(counts, label) / class_sizes[label] + prior
                for label in (0, 1)
            )
            return coalesce(log(likelihood_1 / likelihood_0), lit(0.0))

        level_counts = array(*count_cols).cast("array<array<array<long>>>")
        exclusions = array(
            *[array(*excluded).cast("array<int>") for excluded in excluded_folds]
        )
        evidence = F.transform(
            exclusions,
            lambda excluded: F.transform(
                level_counts, lambda counts: compute_woe(counts, excluded)
            ),
        )
        return df.withColumn("evidence", evaluate_once(flatten(evidence))).drop(
            *count_cols
        )


def fit_level_evidence(
    df: DataFrame, columns: Sequence[str], label_col: str, fold: Column, num_folds: int
) -> LevelEvidence:
    """Count the levels of string ``columns`` by label (0 or 1) and zero-based ``fold``."""
    count_exprs = [
        array(
            *[count_if(expr(f"fold = {index} and label = {label}")) for label in (0, 1)]
        )
        for index in range(num_folds)
    ]
    pairs = [
        struct(lit(name), col(quote_identifier(name)).alias("value"))
        for name in columns
    ]
    entries = (
        array(*pairs).cast("array<struct<name: string, value: string>>").alias("cells")
    )
    labelled_df = df.select(entries, col(label_col).alias("label"), fold.alias("fold"))
    levels = labelled_df.select("label", "fold", inline("cells")).filter(
        "value is not null"
    )
    level_counts = levels.groupBy("name", "value").agg(
        array(*count_exprs).alias("counts")
    )
    return LevelEvidence(
        list(columns),
        materialize(level_counts),
        list(labelled_df.agg(*count_exprs).first()),
    )
