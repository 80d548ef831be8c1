"""Shared readers, filters and column expressions for policy administration system data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.functions.values import assign_band, flag, allowed_or_default
from riskloom.operators.joins import decode
from riskloom.operators.ranking import latest_per_key
from riskloom.operators.reshape import pivot_totals
from riskloom.sources.tables import read_lookup_lists, read_table

REPORTING_DATE = date(2024, 6, 30)

VALID_CONDITION = "valid_flag = '1'"
LIFE = "business = 'life'"
GENERAL = "business = 'general'"

QUARTER_COLUMNS = {1: "q1_buy", 2: "q2_buy", 3: "q3_buy", 4: "q4_buy"}
AGE_BANDS = {"child": 0, "youth": 15, "adult": 25, "senior": 65}
BMI_BANDS = {"under": 0, "normal": 18.5, "over": 25, "obese": 30}
LIFE_PROFILE_COLUMNS = [
    "sex",
    "marital",
    "profession",
    "age_band",
    "smoker",
    "bmi_band",
]


def get_latest_records(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` from the latest record per key, based on ``row_no``."""
    projected_df = df.select(key, "row_no", *columns)
    return latest_per_key(projected_df, [key], ["row_no"]).drop("row_no")


def read_current_clients(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the latest valid record for each client."""
    return get_latest_records(
        read_table(spark, data_dir, "client_master").filter(VALID_CONDITION),
        "client_no",
        *columns,
    )


def client_name() -> Column:
    """Concatenate the right-trimmed given name and surname, returning null if either is null."""
    return expr("concat(rtrim(given_name), ' ', rtrim(surname)) as client_name")


def read_policy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all policy header records, adding ``client_no`` as a copy of ``owner_no``."""
    return read_table(spark, data_dir, "policy_headers").selectExpr(
        "*", "owner_no as client_no"
    )


def read_current_policies(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the latest valid record for each policy."""
    return get_latest_records(
        read_policy_versions(spark, data_dir).filter(VALID_CONDITION),
        "policy_no",
        *columns,
    )


def read_claims_by_kind(
    spark: SparkSession, data_dir: str, *claim_kinds: str
) -> DataFrame:
    return read_table(spark, data_dir, "claim_records").filter(
        col("claim_kind").isin(*claim_kinds)
    )


def has_codes(**codes: Sequence[str]) -> Column:
    """Build a predicate that each column matches one of its codes, ignoring trailing spaces."""
    predicates = []
    for column, values in codes.items():
        # The prefix filter is logically redundant, but unlike rtrim it is pushed down to Parquet.
        prefix_filter = " or ".join(f"{column} like '{value}%'" for value in values)
        predicates.append(
            f"({prefix_filter}) and rtrim({column}) in ({', '.join(map(repr, values))})"
        )
    return expr(" and ".join(predicates))


def is_receipt() -> Column:
    """Build a predicate that matches premium receipts in the ledger."""
    return has_codes(sub_code=["LP"], sub_type=["S"], batch_code=["B522"])


def compute_ledger_totals(
    spark: SparkSession, data_dir: str, condition: Column, key: str, output_col: str
) -> DataFrame:
    """Deduplicate the ledger entries matching ``condition`` and sum their amounts per key."""
    ledger = read_table(spark, data_dir, "ledger_entries").filter(condition)
    return (
        ledger.select("entry_no", key, "amount")
        .distinct()
        .groupBy(key)
        .agg(F.sum("amount").alias(output_col))
    )


def money_to_double(amount_expr: str, output_col: str | None = None) -> Column:
    """Cast an exact monetary amount to double, replacing null with 0."""
    return expr(f"double(coalesce({amount_expr}, 0)) as {output_col or amount_expr}")


def count_purchases_by_quarter(policy_versions: DataFrame) -> DataFrame:
    """Count each client's distinct policies by the calendar quarter of their start date."""
    quarter = F.quarter(parse_yyyymmdd("start_date")).alias("quarter")
    policy_quarters = policy_versions.select(
        "client_no", "policy_no", quarter
    ).distinct()
    return pivot_totals(
        policy_quarters, "client_no", "quarter", QUARTER_COLUMNS, lit(1)
    )


def read_life_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``LIFE_PROFILE_COLUMNS`` for each current client who is an insured life.

    Uses the client's latest insured-life record. ``policy_no`` comes from that record, and
    ``life_is_valid`` indicates whether it is valid.
    """
    lives = read_table(spark, data_dir, "insured_lives")
    underwriting_cols = ["occupation", "smoking", "entry_age", "bmi"]
    lives = get_latest_records(
        lives, "client_no", "policy_no", "valid_flag", *underwriting_cols
    )
    occupations = read_lookup_lists(spark, data_dir, "occupation")
    lives = decode(lives, occupations, {"occupation": "occupation"}, "PROF_UNKNOWN")
    return lives.join(
        read_current_clients(spark, data_dir, "sex", "marital"), "client_no"
    ).select(
        "client_no",
        "policy_no",
        expr(VALID_CONDITION).alias("life_is_valid"),
        allowed_or_default("sex", ["F", "M"], "unknown").alias("sex"),
        allowed_or_default("marital", ["M", "D", "S"], "unknown").alias("marital"),
        col("occupation").alias("profession"),
        assign_band("entry_age", AGE_BANDS).alias("age_band"),
        flag("smoking != 'N'").alias("smoker"),
        when(col("bmi") > 0, assign_band("bmi", BMI_BANDS)).alias("bmi_band"),
    )
