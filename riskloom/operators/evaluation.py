"""Model evaluation metrics. Binary metrics expect labels 0 and 1, with 1 as the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from riskloom.operators.ranking import running_totals


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


BINARY_SCORES = {
    "accuracy": _safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": _safe_divide("tp", "tp + fp"),
    "recall": _safe_divide("tp", "tp + fn"),
    "f1": _safe_divide("2 * tp", "2 * tp + fp + fn"),
    "label_auc": f"({_safe_divide('tp', 'tp + fn')} + {_safe_divide('tn', 'tn + fp')}) / 2",
}


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str = "predicted"
) -> DataFrame:
    """Return the ``count`` of each observed pair of ``actual`` and ``predicted`` classes."""
    pairs = df.select(
        col(label_col).alias("actual"), col(prediction_col).alias("predicted")
    )
    return pairs.groupBy("actual", "predicted").count()


def binary_scores(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the four confusion counts and ``BINARY_SCORES``. Division by zero yields 0."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    count_exprs = [
        F.expr(
            f"count_if({label_col} = {actual} and {prediction_col} = {predicted}) as {name}"
        )
        for name, (actual, predicted) in outcomes.items()
    ]
    metric_exprs = [f"{expr} as {name}" for name, expr in BINARY_SCORES.items()]
    return df.groupBy(*by).agg(*count_exprs).selectExpr("*", *metric_exprs)


def threshold_sweep(
    df: DataFrame, label_col: str, score_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``binary_scores`` at each threshold, predicting 1 for scores strictly above it."""
    exploded = df.select(
        label_col, score_col, explode(lit(list(thresholds))).alias("threshold")
    )
    predictions = exploded.withColumn(
        "predicted", (col(score_col) > col("threshold")).cast("int")
    )
    return binary_scores(predictions, label_col, by=["threshold"])


def class_scores(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, and their micro, macro and weighted averages."""

    def build_metric_exprs(
        support: str, predicted: str, correct: str
    ) -> dict[str, str]:
        return {
            "precision": _safe_divide(correct, predicted),
            "recall": _safe_divide(correct, support),
            "f1": _safe_divide(f"2 * {correct}", f"{predicted} + {support}"),
        }

    count_cols = ("support", "predicted", "correct")
    stacked = confusion_df.selectExpr(
        """stack(2, string(actual), count, 0L, if(actual = predicted, count, 0L),
                    string(predicted), 0L, count, 0L)"""
    ).toDF("class_name", *count_cols)
    class_counts = stacked.groupBy("class_name").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    per_class = build_metric_exprs(*count_cols)
    pooled = build_metric_exprs(*[f"sum({name})" for name in count_cols])
    averages = {
        "micro": pooled,
        "macro": {name: f"avg({score})" for name, score in per_class.items()},
        "weighted": {
            n: _safe_divide(f"sum(support * {s})", "sum(support)")
            for n, s in per_class.items()
        },
    }
    scope_structs = ", ".join(
        f"struct('{scope}' as scope, {', '.join(f'{s} as {n}' for n, s in scores.items())})"
        for scope, scores in averages.items()
    )
    rolled_up = class_counts.rollup("class_name").agg(
        F.expr("grouping(class_name) = 1 as overall"),
        F.expr(f"array({scope_structs}) as scopes"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return (
        rolled_up.selectExpr("*", "inline(scopes)")
        .filter("overall or scope = 'micro'")
        .selectExpr(
            "if(overall, scope, 'class') as scope",
            "if(overall, 'all', class_name) as class_name",
            *count_cols,
            *per_class,
        )
    )


def score_curves(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute ROC and precision-recall curves, using each distinct score as a ``threshold``."""
    valid_df = df.filter(f"{label_col} in (0, 1) and {score_col} is not null")
    score_counts = valid_df.groupBy(col(score_col).alias("threshold")).agg(
        F.expr(f"count_if({label_col} = 1) as positives"),
        F.expr(f"count_if({label_col} = 0) as negatives"),
    )
    totals = running_totals(
        score_counts, [desc("threshold")], {"tp": "positives", "fp": "negatives"}
    )
    return totals.selectExpr(
        "*",
        "try_divide(tp, tp_total) as tpr",
        "try_divide(fp, fp_total) as fpr",
        "tp / (tp + fp) as precision",
    )


def curve_areas(curves: DataFrame) -> dict:
    """Compute ``auc`` (ties get half credit) and ``average_precision`` from ``score_curves``."""
    areas = curves.selectExpr(
        "try_divide(sum(negatives * (tp - positives / 2)), double(max(tp)) * max(fp)) as auc",
        "try_divide(sum(positives * precision), max(tp)) as average_precision",
    )
    return areas.first().asDict()


def binary_summary(df: DataFrame, label_col: str, score_col: str | None = None) -> dict:
    """Report ``binary_scores`` for ``predicted``, plus the ROC AUC of ``score_col`` if given."""
    summary = binary_scores(df, label_col).first().asDict()
    if score_col:
        summary["roc_auc"] = curve_areas(score_curves(df, label_col, score_col))["auc"]
    return summary


def multiclass_summary(df: DataFrame, label_col: str) -> dict:
    """Report the accuracy and confusion matrix of the ``predicted`` column."""
    entries = [row.asDict() for row in confusion_matrix(df, label_col).collect()]
    total = sum(entry["count"] for entry in entries)
    correct = sum(
        entry["count"] for entry in entries if entry["actual"] == entry["predicted"]
    )
    return {
        "accuracy": correct / total if total else None,
        "confusion": sorted(entries, key=str),
    }


def regression_scores(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    features: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared, plus adjusted R-squared given a ``features`` count."""
    errors = df.selectExpr(
        *by, f"double({label_col}) as y", f"{label_col} - {prediction_col} as error"
    )
    metrics = (
        errors.filter("error is not null")
        .groupBy(*by)
        .agg(
            F.expr("count(*) as n"),
            F.expr("avg(abs(error)) as mae"),
            F.expr("avg(error * error) as mse"),
            F.expr("sqrt(avg(error * error)) as rmse"),
            F.expr(
                "if(min(y) < max(y), 1 - try_divide(avg(error * error), var_pop(y)), null) as r2"
            ),
        )
    )
    if features is None:
        return metrics
    adjusted_r2 = (
        f"if(n > {features + 1}, 1 - (1 - r2) * (n - 1) / (n - {features + 1}), null)"
    )
    return metrics.withColumn("adjusted_r2", F.expr(adjusted_r2))
