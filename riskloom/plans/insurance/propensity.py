"""Cross-sell propensity features and scores for life and general insurance clients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit

from riskloom.functions.dates import parse_yyyymmdd, calendar_year_diff
from riskloom.functions.values import assign_band, flag
from riskloom.operators.joins import attach
from riskloom.plans.insurance import records
from riskloom.plans.insurance.records import (
    GENERAL,
    LIFE,
    QUARTER_COLUMNS,
    REPORTING_DATE,
    VALID_CONDITION,
)
from riskloom.plans.insurance.scoring import Target, score_with_logistic
from riskloom.sources.output import JobOutput

__all__ = [
    "life_propensity_extract",
    "general_propensity_extract",
    "life_propensity_scores",
    "general_propensity_scores",
]

PURCHASE_PROPENSITY = Target(("client_no",), "bought_more", "buy")

PREMIUM_INCOME_CODES = {
    "sub_code": ["LE"],
    "sub_type": ["LP", "SP"],
    "batch_code": ["B522", "T679", "T642"],
}

PROFILE_FLAGS = {
    "sex": {"F": "female", "M": "male"},
    "marital": {"M": "married", "D": "divorced", "S": "single", "W": "widowed"},
}

# Schema of the published life propensity scores, used by downstream jobs.
LIFE_SCORES_SCHEMA = """
    client_no bigint, bought_more int, sex string, marital string, profession string,
    age_band string, smoker int, bmi_band string, q1_buy bigint, q2_buy bigint, q3_buy bigint,
    q4_buy bigint, coverages bigint, premium_paid double, is_test boolean, p_buy double,
    p_not_buy double, predicted int"""


def _label_multi_product_owners(policy_versions: DataFrame) -> DataFrame:
    """Label each policy owner by whether they own more than one distinct product."""
    policies_by_client = policy_versions.filter("product is not null").groupBy(
        "client_no"
    )
    return policies_by_client.agg(
        flag(count_distinct("product") > 1).alias("bought_more")
    )


def life_propensity_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for life clients whose latest insured-life record is valid.

    One row per client: profile attributes, quarterly purchase counts across both lines of business,
    and the coverage count and premium income of the policy that most recently insured them.
    """
    policy_versions = records.read_policy_versions(spark, data_dir).filter(
        VALID_CONDITION
    )
    risk_type_count = expr("array_size(array_distinct(array_compact(risks.risk_type)))")
    coverages = records.get_latest_records(
        policy_versions.withColumn("coverages", risk_type_count),
        "policy_no",
        "coverages",
    )
    is_premium_income = records.has_codes(**PREMIUM_INCOME_CODES)
    premiums = records.compute_ledger_totals(
        spark, data_dir, is_premium_income, "policy_no", "premium_paid"
    )
    clients = (
        records.read_life_profiles(spark, data_dir)
        .filter("life_is_valid")
        .join(_label_multi_product_owners(policy_versions.filter(LIFE)), "client_no")
        .join(records.count_purchases_by_quarter(policy_versions), "client_no")
    )
    return attach(
        clients, coverages.join(premiums, "policy_no", "full"), "policy_no"
    ).select(
        "client_no",
        "bought_more",
        *records.LIFE_PROFILE_COLUMNS,
        *QUARTER_COLUMNS.values(),
        expr("coalesce(coverages, 0L) as coverages"),
        records.money_to_double("premium_paid"),
    )


def general_propensity_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the feature table for general insurance clients.

    One row per client: one-hot encoded sex, marital status and age band, quarterly purchase counts,
    and the number of valid claims.
    """
    policy_versions = (
        records.read_policy_versions(spark, data_dir)
        .filter(VALID_CONDITION)
        .filter(GENERAL)
    )
    claims = records.read_claims_by_kind(spark, data_dir, "general").filter(
        VALID_CONDITION
    )
    claim_counts = claims.groupBy("client_no").agg(
        count_distinct("claim_no").alias("claims")
    )
    clients = (
        records.read_current_clients(spark, data_dir, "birth_date", *PROFILE_FLAGS)
        .withColumn("age", calendar_year_diff(parse_yyyymmdd("birth_date"), lit(as_of)))
        .withColumn("age_band", assign_band("age", records.AGE_BANDS))
        .join(_label_multi_product_owners(policy_versions), "client_no")
        .join(records.count_purchases_by_quarter(policy_versions), "client_no")
        .join(claim_counts, "client_no", "left")
    )
    flag_exprs = []
    for column, names_by_code in PROFILE_FLAGS.items():
        flag_exprs += [
            f"int({column} <=> '{code}') as {name}"
            for code, name in names_by_code.items()
        ]
        flag_exprs.append(
            f"if({column} in {tuple(names_by_code)}, 0, 1) as {column}_unknown"
        )
    flag_exprs += [
        f"int(age_band <=> '{name}') as {name}" for name in records.AGE_BANDS
    ]
    return clients.fillna(0, "claims").selectExpr(
        "client_no", "bought_more", *flag_exprs, *QUARTER_COLUMNS.values(), "claims"
    )


def life_propensity_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score and publish each life client's propensity to buy another product."""
    output = JobOutput(spark, "life_propensity_scores", out_dir)
    return score_with_logistic(
        life_propensity_extract(spark, data_dir), PURCHASE_PROPENSITY, output
    )


def general_propensity_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score and publish each general insurance client's propensity to buy another product."""
    output = JobOutput(spark, "general_propensity_scores", out_dir)
    return score_with_logistic(
        general_propensity_extract(spark, data_dir, as_of), PURCHASE_PROPENSITY, output
    )
