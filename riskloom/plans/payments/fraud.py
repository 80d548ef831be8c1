"""Fraud detection models for card payments."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit, posexplode

from riskloom.functions.draws import held_out
from riskloom.functions.expressions import vector
from riskloom.functions.values import sigmoid
from riskloom.models.deep_trees import TASK_ROWS, tree_nodes
from riskloom.models.forests import fit_forest_classifier, with_probabilities
from riskloom.models.gaussian import NaiveBayes, fit_naive_bayes
from riskloom.models.isolation import fit_isolation_forest
from riskloom.models.logistic import fit_logistic, fit_l1_logistic
from riskloom.models.splits import Growth
from riskloom.models.support_vectors import fit_linear_classifier
from riskloom.operators.balancing import class_balance, random_copies
from riskloom.operators.evaluation import (
    binary_scores,
    binary_summary,
    class_scores,
    threshold_sweep,
)
from riskloom.operators.scaling import fit_scaler
from riskloom.plans.payments.examples import (
    TEST_SPLIT_20_PCT_EXPR,
    FEATURES,
    LABELLED_CONDITION,
    INFORMATIVE_FEATURES,
    as_examples,
    as_points,
    read_payments,
)
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    spread,
)
from riskloom.sources.output import JobOutput

__all__ = [
    "fraud_naive_bayes",
    "fraud_undersampled_logistic",
    "fraud_forest_scores",
    "logistic_threshold_report",
    "linear_svm",
    "isolation_outliers",
    "tree_limit_comparison",
]

PREDICTION_EXPR = "int(p_fraud > 0.5) as predicted"

FORESTS = {
    "large": {
        "numTrees": 100,
        "impurity": "gini",
        "maxDepth": 8,
        "minInstancesPerNode": 4,
    },
    "small": {
        "numTrees": 15,
        "impurity": "entropy",
        "maxDepth": 3,
        "minInstancesPerNode": 4,
    },
}

TREES = {
    "full": Growth(),
    "sqrt": Growth(max_features=5),
    "log2": Growth(max_features=4),
    "limited": Growth(
        "entropy", max_depth=3, max_leaves=10, min_split_rows=5, min_leaf_rows=4
    ),
}


def fit_fraud_bayes(payments: DataFrame) -> NaiveBayes:
    """Fit naive Bayes on the informative features, holding out payment IDs divisible by 5."""
    train_df = payments.selectExpr("*", TEST_SPLIT_20_PCT_EXPR).filter("not is_test")
    return fit_naive_bayes(train_df, INFORMATIVE_FEATURES, "is_fraud")


def fraud_naive_bayes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every payment with Gaussian naive Bayes. Scores are null if training lacks a class."""
    output = JobOutput(spark, "fraud_naive_bayes", out_dir)
    payments = read_payments(spark, data_dir)
    log_odds = output.model(fit_fraud_bayes(payments)).log_odds(INFORMATIVE_FEATURES)
    scored = payments.withColumn("log_odds", log_odds).select(
        "payment_id",
        "is_fraud",
        expr(TEST_SPLIT_20_PCT_EXPR),
        "log_odds",
        sigmoid("log_odds").alias("p_fraud"),
        expr("int(log_odds > 0) as predicted"),
    )
    scored = materialize(scored)
    train_df = scored.filter("not is_test")
    test_df = scored.filter("is_test")
    run_concurrently(
        spark,
        lambda: output.report("training", binary_summary(train_df, "is_fraud")),
        lambda: output.report("test", binary_summary(test_df, "is_fraud", "log_odds")),
    )
    return scored


def fraud_undersampled_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cost: float = 0.01
) -> DataFrame:
    """Score every payment with an L1 logistic regression fitted on a class-balanced sample."""
    output = JobOutput(spark, "fraud_undersampled_logistic", out_dir)
    payments = read_payments(spark, data_dir).selectExpr("*", TEST_SPLIT_20_PCT_EXPR)
    train_df = as_examples(payments.filter("not is_test"), INFORMATIVE_FEATURES)
    balance = class_balance(train_df)
    if not (minority_count := balance[0].rare):
        raise ValueError("the training payments must include both classes")
    sample = materialize(
        random_copies(train_df, balance, ["under"]).filter("under = 1")
    )
    model = output.model(fit_l1_logistic(sample, 2 * minority_count, cost))

    flagged = payments.join(
        sample.selectExpr("id as payment_id", "under"), "payment_id", "left"
    )
    scored = flagged.withColumn(
        "p_fraud", model.column(INFORMATIVE_FEATURES)
    ).selectExpr(
        "payment_id",
        "is_fraud",
        "is_test",
        "under is not null as in_sample",
        "p_fraud",
        PREDICTION_EXPR,
    )
    scored = materialize(scored)
    eval_subsets = expr(
        "explode(if(is_test, array('test', 'labelled'), array('labelled')))"
    )
    output.report("sample", sample.groupBy("label").count())
    output.report(
        "errors",
        binary_scores(scored.withColumn("rows", eval_subsets), "is_fraud", by=["rows"]),
    )
    return scored


def fraud_forest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every payment with a large and a small random forest and report their test metrics."""
    output = JobOutput(spark, "fraud_forest_scores", out_dir)
    payments = read_payments(spark, data_dir)
    skewed_columns = ["elapsed_seconds", "amount"]
    scaled = (
        fit_scaler(payments, skewed_columns, "robust")
        .transform(spread(payments))
        .fillna(0, skewed_columns)
    )
    prepared = scaled.select(
        "payment_id",
        "is_fraud",
        held_out(0.25, "payment_id").alias("is_test"),
        vector(FEATURES + skewed_columns).alias("features"),
    )
    prepared = materialize(prepared)
    train_df = prepared.filter(
        f"not is_test and {LABELLED_CONDITION}"
    ).withColumnRenamed("is_fraud", "label")

    def fit_and_score(name: str) -> DataFrame:
        forest = fit_forest_classifier(train_df, 2, **FORESTS[name])
        probabilities = with_probabilities(prepared, forest, {1: "p_fraud"})
        scored = materialize(
            probabilities.selectExpr(f"'{name}' as model", "*", PREDICTION_EXPR)
        )
        summary = binary_summary(scored.filter("is_test"), "is_fraud", "p_fraud")
        output.report(f"test_{name}", summary)
        return scored

    results = run_concurrently(
        spark, *[partial(fit_and_score, name) for name in FORESTS]
    )
    return reduce(DataFrame.union, results)


def logistic_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a logistic regression at several decision thresholds on a 25% test split by ID."""
    examples = as_examples(read_payments(spark, data_dir))
    model = fit_logistic(examples.filter("id % 4 != 0"), len(FEATURES))
    test_df = examples.filter("id % 4 = 0").withColumn("p_fraud", model.column())
    return threshold_sweep(test_df, "label", "p_fraud", [0.25, 0.5, 0.75])


def linear_svm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cost: float = 0.1
) -> DataFrame:
    """Fit a linear SVM and score every payment by its margin."""
    payments = read_payments(spark, data_dir).selectExpr("*", TEST_SPLIT_20_PCT_EXPR)
    scaled = fit_scaler(payments, FEATURES).transform(payments)
    model = fit_linear_classifier(
        as_examples(scaled.filter("not is_test")), len(FEATURES), cost
    )
    scored = scaled.withColumn("margin", model.column(FEATURES)).selectExpr(
        "payment_id", "is_fraud", "is_test", "margin", "int(margin > 0) as predicted"
    )
    output = JobOutput(spark, "linear_svm", out_dir)
    output.report("test", binary_summary(scored.filter("is_test"), "is_fraud"))
    return scored


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous payments with an unsupervised isolation forest."""
    points = as_points(read_payments(spark, data_dir))
    scored = spread(points).withColumn("score", fit_isolation_forest(points).column())
    return scored.selectExpr("id as payment_id", "score", "score > 0.5 as is_outlier")


def tree_limit_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit four fraud decision trees with different leaf and feature limits and return all nodes.

    Payments whose ID ends in 0, 1 or 2 form the test set. The reports show how the limits affect
    recall. A subtree with at most ``task_rows`` rows is built in a single task; this affects only
    the execution plan, not the resulting trees.
    """
    output = JobOutput(spark, "tree_limit_comparison", out_dir)
    examples = as_examples(read_payments(spark, data_dir))
    examples = examples.selectExpr("features", "label", "abs(id % 10) < 3 as held_out")
    nodes = tree_nodes(examples, TREES, classes=2, task_rows=task_rows).withColumns(
        {
            "feature": get(lit(FEATURES), "feature"),
            "predicted": expr("int(training[1] > training[0])"),
        }
    )

    leaves = nodes.filter("feature is null").select(
        "model", "predicted", posexplode("held_out")
    )
    confusion_rows = leaves.groupBy("model", "pos", "predicted").sum("col").collect()

    def evaluate_tree(name: str) -> float:
        model_rows = sorted(row[1:] for row in confusion_rows if row.model == name)
        confusion_matrix = create_local_dataframe(
            spark, model_rows, "actual int, predicted int, count bigint"
        )
        output.report(f"confusion_{name}", confusion_matrix)
        output.report(f"classes_{name}", class_scores(confusion_matrix))
        fraud_counts = {
            predicted: count for actual, predicted, count in model_rows if actual == 1
        }
        return fraud_counts.get(1, 0) / max(sum(fraud_counts.values()), 1)

    recall = dict(
        zip(TREES, run_concurrently(spark, *[partial(evaluate_tree, n) for n in TREES]))
    )
    output.report(
        "recall", recall | {"full_less_limited": recall["full"] - recall["limited"]}
    )
    return nodes.selectExpr(
        *("model", "path", "feature", "threshold"),
        "training[0] + training[1] as train_rows",
        "training[1] as train_frauds",
        "held_out[0] + held_out[1] as test_rows",
        "held_out[1] as test_frauds",
        "predicted",
    )
