"""Data profiling jobs for checking the source tables before modelling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.functions.dates import parse_yyyymmdd_sql
from riskloom.operators.outliers import fit_fences
from riskloom.operators.profile import (
    correlations,
    describe,
    histograms,
    profile_missing_values,
    repeats,
    compute_approx_group_stats,
    compute_value_frequencies,
)
from riskloom.operators.reshape import numeric_columns, text_columns
from riskloom.plans.insurance.lapse import (
    GENERAL_LAPSE,
    POLICY_CATEGORICAL_COLUMNS,
    general_lapse_extract,
)
from riskloom.plans.payments.examples import LABELLED_CONDITION
from riskloom.plans.vehicles.listings import MEASURES
from riskloom.runtime.workspace import materialize, create_local_dataframe
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_table

__all__ = [
    "column_profile",
    "correlation_matrix",
    "missing_value_report",
    "value_counts",
    "ledger_profile_approx",
    "outlier_fences",
    "repeated_rows_report",
    "payment_profile_by_class",
    "lapse_feature_histograms",
]

# Modelling source tables, mapped to the columns in which zero indicates a missing value.
ZERO_AS_MISSING_COLUMNS = {
    "client_master": [],
    "policy_headers": [],
    "ledger_entries": [],
    "vehicle_listings": [*MEASURES, "price"],
}

# Tables known to contain duplicates, mapped to the columns to ignore when comparing rows.
DEDUP_IGNORED_COLUMNS = {
    "ledger_entries": [],
    "market_prices": [],
    "social_captures": ["capture_id", "captured_at"],
    "card_payments": ["payment_id"],
    "vehicle_listings": ["listing_id"],
}

CORRELATION_THRESHOLD = 0.1


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, dispersion, quartiles and skewness per numeric vehicle listing column."""
    listings = read_table(spark, data_dir, "vehicle_listings").drop("listing_id")
    return describe(listings, numeric_columns(listings))


def correlation_matrix(
    spark: SparkSession, data_dir: str, target: str = "price"
) -> DataFrame:
    """Correlate the numeric listing columns pairwise and flag those correlated with ``target``."""
    listings = read_table(spark, data_dir, "vehicle_listings").drop("listing_id")
    above_threshold = expr(
        f"coalesce(abs(correlation) > {CORRELATION_THRESHOLD}, false)"
    )
    is_relevant = (
        above_threshold & (col("column_b") == target) & (col("column_a") != target)
    )
    return correlations(listings, numeric_columns(listings)).withColumn(
        "relevant", is_relevant
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value placeholders in every column of the modelling source tables.
    Placeholders are blank strings, invalid yyyymmdd dates, and zeros for unknown measures.
    """

    def profile_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        date_columns = [
            column for column in numeric_columns(df) if column.endswith("_date")
        ]
        placeholders = {column: f"trim({column}) = ''" for column in text_columns(df)}
        placeholders |= {
            column: f"{column} = 0" for column in ZERO_AS_MISSING_COLUMNS[table_name]
        }
        placeholders |= {
            column: f"{column} is not null and {parse_yyyymmdd_sql(column)} is null"
            for column in date_columns
        }
        return profile_missing_values(df, placeholders).selectExpr(
            f"'{table_name}' as table_name", "*"
        )

    return reduce(DataFrame.union, map(profile_table, ZERO_AS_MISSING_COLUMNS))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for the categorical policy columns across all policy versions."""
    return compute_value_frequencies(
        read_table(spark, data_dir, "policy_headers"),
        ["business", *POLICY_CATEGORICAL_COLUMNS],
    )


def ledger_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger per account, using approximate distinct counts and quartiles for speed."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    entries = ledger.withColumn(
        "sub_code", expr("coalesce(rtrim(sub_code), 'Unknown')")
    )
    distinct_columns = {
        "distinct_entries": "entry_no",
        "distinct_policies": "policy_no",
    }
    return compute_approx_group_stats(entries, "sub_code", "amount", distinct_columns)


def outlier_fences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the ledger amounts outside the bounds of each of four outlier rules.

    Also writes the deduplicated entries as Parquet, with one outlier flag per rule.
    """
    entries = read_table(spark, data_dir, "ledger_entries").filter("amount is not null")
    amounts = materialize(
        entries.select("entry_no", "amount").distinct().select("amount")
    )
    fitted_fences = fit_fences(amounts, ["amount"])
    fences = {
        rule: column_fences["amount"].rounded(6)
        for rule, column_fences in fitted_fences.items()
    }
    flags = {
        f"outlier_{rule}": fence.side("amount") != 0 for rule, fence in fences.items()
    }
    output = JobOutput(spark, "outlier_fences", out_dir)
    output.parquet(entries.distinct().withColumns(flags), "entries")

    classified = amounts.withColumns(
        {rule: fence.side("amount") for rule, fence in fences.items()}
    )
    rule_stats = (
        classified.unpivot("amount", None, "fence", "side")
        .groupBy("fence")
        .agg(
            expr("count_if(side < 0) as below"),
            expr("count_if(side > 0) as above"),
            expr("count_if(side = 0) as kept"),
            expr("avg(if(side = 0, double(amount), null)) as kept_mean"),
        )
    )
    rows = [(rule, fence.lower, fence.upper) for rule, fence in fences.items()]
    bounds = create_local_dataframe(
        spark, rows, "fence string, lower_bound double, upper_bound double"
    )
    return bounds.join(rule_stats, "fence")


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each table, ignoring its ``DEDUP_IGNORED_COLUMNS``."""

    def count_duplicates(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name).drop(
            *DEDUP_IGNORED_COLUMNS[table_name]
        )
        return repeats(df, df.columns).selectExpr(f"'{table_name}' as table_name", "*")

    return reduce(DataFrame.union, map(count_duplicates, DEDUP_IGNORED_COLUMNS))


def payment_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for payment amount and elapsed hours, grouped by fraud label."""
    payments = read_table(spark, data_dir, "card_payments").filter(LABELLED_CONDITION)
    with_hours = payments.withColumn("elapsed_hours", expr("elapsed_seconds / 3600"))
    return describe(with_hours, ["amount", "elapsed_hours"], by=["is_fraud"])


def lapse_feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of each numeric feature of general policies, grouped by lapse status."""
    policies = materialize(general_lapse_extract(spark, data_dir))
    return histograms(
        policies, numeric_columns(GENERAL_LAPSE.features(policies)), bins, by=["lapsed"]
    )
