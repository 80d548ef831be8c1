"""Feature extraction, timing analysis and risk scoring for policy lapses."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_distinct, expr, when

from riskloom.functions.dates import age_in_years, abs_day_diff, parse_yyyymmdd
from riskloom.functions.values import flag, map_values, default_if_empty
from riskloom.operators.joins import attach, decode, with_totals
from riskloom.operators.ranking import latest_per_key, with_row_numbers
from riskloom.operators.selection import chi_squared_sort_order, chi_squared_scores
from riskloom.plans.insurance import records
from riskloom.plans.insurance.records import (
    GENERAL,
    LIFE,
    QUARTER_COLUMNS,
    REPORTING_DATE,
    VALID_CONDITION,
)
from riskloom.plans.insurance.scoring import (
    NUM_SELECTED_FEATURES,
    Target,
    score_with_logistic,
)
from riskloom.runtime.workspace import materialize
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_lookup_lists

__all__ = [
    "general_lapse_extract",
    "latest_policy_transactions",
    "lapse_timing",
    "life_lapse_extract",
    "general_lapse_scores",
    "life_lapse_scores",
    "chi2_feature_scores",
]

# Statuses in scope for lapse analysis: in force, lapsed, and first or second reminder sent.
OPEN_STATUSES = ("IF", "LA", "FR", "SR")
LAPSED_CONDITION = "status = 'LA'"

CLIENT_TYPES = {"C": "corporate_client", "P": "personal_client"}
CLIENT_CATEGORICAL_COLUMNS = ["sex", "marital", "occupation", "country"]
POLICY_CATEGORICAL_COLUMNS = [
    "status",
    "product",
    "renewal_type",
    "pay_plan",
    "bill_freq",
    "bill_channel",
    "territory",
    "major_class",
    "sales_channel",
]

GENERAL_LAPSE = Target(("policy_no", "owner_no"), "lapsed", "lapse", leaks=("status",))
LIFE_LAPSE = Target(("policy_no", "client_no"), "lapsed", "lapse", leaks=("status",))


def _read_open_general_policies(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    versions = records.read_policy_versions(spark, data_dir).filter(GENERAL)
    return records.get_latest_records(
        versions.filter(col("status").isin(*OPEN_STATUSES)), "policy_no", *columns
    )


def _sum_money_array(amounts: str) -> Column:
    """Sum an array of monetary amounts, accumulating in integer cents."""
    add_cents = "(cents, amount) -> cents + coalesce(bigint(amount * 100), 0)"
    return expr(f"aggregate({amounts}, 0L, {add_cents}) / 100")


def general_lapse_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the feature table for general policies owned by active clients.

    Returns one row per policy with its latest open or lapsed version, owner attributes, decoded
    categorical columns, totals over its deduplicated risks, and claim count.
    """
    policies = _read_open_general_policies(
        spark,
        data_dir,
        "client_no",
        "renewal_count",
        "risks",
        *POLICY_CATEGORICAL_COLUMNS,
    )
    with_distinct_risks = policies.withColumn(
        "risks", expr("array_distinct(array_compact(risks))")
    )
    policies = with_distinct_risks.withColumns(
        {
            "lapsed": flag(LAPSED_CONDITION),
            "classification": expr("if(major_class = 'VEH', 'motor', 'non-motor')"),
            "risk_count": array_size("risks"),
            "sum_insured": _sum_money_array("risks.sum_insured"),
            "risk_premium": _sum_money_array("risks.premium"),
        }
    )
    claims = records.read_claims_by_kind(spark, data_dir, "general")
    policies = with_totals(
        policies.drop("risks"), claims, "policy_no", claims=count_distinct("claim_no")
    )

    owner_cols = [
        "client_type",
        "client_role",
        "client_status",
        "birth_date",
        "postcode",
        *CLIENT_CATEGORICAL_COLUMNS,
    ]
    owners = records.read_current_clients(spark, data_dir, *owner_cols)
    owners = owners.filter("client_role = 'C' and client_status = 'AC'").withColumns(
        {
            "client_type": map_values("client_type", CLIENT_TYPES),
            "age": age_in_years(parse_yyyymmdd("birth_date"), as_of),
            "sex": expr("if(sex = '', 'U', sex)"),
            "postcode": default_if_empty("postcode", "Unknown"),
        }
    )

    categorical_cols = CLIENT_CATEGORICAL_COLUMNS + POLICY_CATEGORICAL_COLUMNS
    numeric_cols = [
        "renewal_count",
        "risk_count",
        "sum_insured",
        "risk_premium",
        "claims",
    ]
    joined = attach(policies, owners, "client_no", "inner").fillna(
        0, ["age", *numeric_cols]
    )
    decoded = decode(
        joined,
        read_lookup_lists(spark, data_dir, *categorical_cols),
        dict(zip(categorical_cols, categorical_cols)),
        "Unknown",
    )
    return decoded.selectExpr(
        "policy_no",
        "client_no as owner_no",
        "lapsed",
        "client_type",
        "age",
        *categorical_cols,
        "postcode",
        "classification",
        *numeric_cols,
    )


def latest_policy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions with each policy's highest transaction number; ties are conflicts."""
    versions = records.read_policy_versions(spark, data_dir)
    transactions = versions.select(
        "policy_no", "tran_no", "row_no", "valid_flag", "status"
    )
    return latest_per_key(transactions, ["policy_no"], ["tran_no"], keep_ties=True)


def lapse_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days between a general policy's lapse and its start, expiry, next bill and last claim.

    These metrics are for retrospective analysis. They are excluded from the feature table to avoid
    target leakage.
    """
    milestone_cols = {
        "start": "start_date",
        "expiry": "expiry_date",
        "next_bill": "next_bill_date",
    }
    policies = _read_open_general_policies(
        spark, data_dir, "status", "status_date", *milestone_cols.values()
    )
    claims = records.read_claims_by_kind(spark, data_dir, "general")
    latest_claims = records.get_latest_records(
        claims, "policy_no", "valid_flag", "claim_date"
    ).filter(VALID_CONDITION)
    lapse_date = parse_yyyymmdd("status_date")
    claim_date = parse_yyyymmdd("claim_date")
    return (
        policies.filter(LAPSED_CONDITION)
        .join(latest_claims, "policy_no", "left")
        .select(
            "policy_no",
            lapse_date.alias("lapse_date"),
            claim_date.alias("last_claim_date"),
            *[
                abs_day_diff(lapse_date, parse_yyyymmdd(date_col)).alias(
                    f"days_from_{name}"
                )
                for name, date_col in milestone_cols.items()
            ],
            when(claim_date.isNull(), 0)
            .otherwise(abs_day_diff(lapse_date, claim_date))
            .alias("days_from_claim"),
        )
    )


def life_lapse_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for life policies whose owner is a current client and insured life.

    Returns one row per policy with its latest valid version and the owner's profile, health bands
    and life policy purchases by quarter.
    """
    versions = (
        records.read_policy_versions(spark, data_dir)
        .filter(LIFE)
        .filter(VALID_CONDITION)
    )
    order_cols = ["tran_no", "row_no"]
    policies = latest_per_key(
        versions.select("policy_no", "client_no", "status", *order_cols),
        ["policy_no"],
        order_cols,
    )
    owners = records.read_life_profiles(spark, data_dir).drop("policy_no")
    owners = owners.join(records.count_purchases_by_quarter(versions), "client_no")
    return attach(policies, owners, "client_no", "inner").select(
        "policy_no",
        "client_no",
        "status",
        flag(LAPSED_CONDITION).alias("lapsed"),
        *records.LIFE_PROFILE_COLUMNS,
        *QUARTER_COLUMNS.values(),
    )


def general_lapse_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score and publish each general policy's lapse risk."""
    output = JobOutput(spark, "general_lapse_scores", out_dir)
    return score_with_logistic(
        general_lapse_extract(spark, data_dir, as_of), GENERAL_LAPSE, output
    )


def life_lapse_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score and publish each life policy's lapse risk."""
    output = JobOutput(spark, "life_lapse_scores", out_dir)
    return score_with_logistic(life_lapse_extract(spark, data_dir), LIFE_LAPSE, output)


def chi2_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate life lapse features by chi-squared score; the model uses the top ten."""
    dataset = materialize(life_lapse_extract(spark, data_dir))
    scores = chi_squared_scores(
        dataset, LIFE_LAPSE.features(dataset).columns, LIFE_LAPSE.label
    )
    return with_row_numbers(scores, chi_squared_sort_order()).selectExpr(
        "feature",
        "score",
        "int(position) as position",
        f"position <= {NUM_SELECTED_FEATURES} as selected",
    )
