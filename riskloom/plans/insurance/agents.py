"""Feature extraction and churn scoring for sales agents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from riskloom.functions.dates import NULL_DATE_SENTINEL, abs_day_diff, parse_yyyymmdd
from riskloom.functions.values import flag
from riskloom.models.logistic import fit_logistic
from riskloom.models.scorer import FeaturePipeline, Scorer
from riskloom.operators.encoding import fit_indicator_encoder
from riskloom.operators.impute import PlaceholderNullifier, Filler, fit_imputer
from riskloom.operators.joins import attach
from riskloom.operators.reshape import numeric_columns, text_columns
from riskloom.operators.scaling import fit_scaler
from riskloom.plans.insurance import records
from riskloom.plans.insurance.records import GENERAL, LIFE, REPORTING_DATE
from riskloom.plans.insurance.scoring import (
    Target,
    publish_scores,
    score_with_best_model,
)
from riskloom.runtime.workspace import materialize
from riskloom.sources.files import read_csv
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_table

__all__ = [
    "life_agent_extract",
    "general_agent_extract",
    "life_agent_churn_scores",
    "general_agent_churn_scores",
    "agent_churn_from_file",
]

AGENT_CHURN = Target(("agent_no",), "churned", "churn")

LIFE_CATEGORICAL_COLUMNS = [
    "commission_class",
    "pay_method",
    "pay_freq",
    "agent_type",
    "branch",
    "reporting_level",
]
GENERAL_CATEGORICAL_COLUMNS = [
    "agent_type",
    "branch",
    "reporting_level",
    "territory",
    "sales_channel",
]

LIFE_EXTRACT_SCHEMA = """
    agent_no bigint, churned int, commission_class string, pay_method string, pay_freq string,
    agent_type string, branch string, reporting_level string, sex string, age_days int,
    service_days int, policies bigint, claims bigint, claim_amount double, payment_amount double,
    commission double"""


def _read_agents(
    spark: SparkSession, data_dir: str, business_filter: str, as_of: date, *columns: str
) -> DataFrame:
    """Read a business line's agents who are current clients, with churn label, age and tenure."""
    agents = read_table(spark, data_dir, "agents").filter(business_filter)
    clients = records.read_current_clients(spark, data_dir, "sex", "birth_date")
    is_active = col("ended_date") == NULL_DATE_SENTINEL
    service_end_date = when(is_active, lit(as_of)).otherwise(
        parse_yyyymmdd("ended_date")
    )
    return attach(agents, clients, "client_no", "inner").select(
        "agent_no",
        (1 - flag(is_active)).alias("churned"),
        *columns,
        "sex",
        datediff(lit(as_of), parse_yyyymmdd("birth_date")).alias("age_days"),
        abs_day_diff(service_end_date, parse_yyyymmdd("appointed_date")).alias(
            "service_days"
        ),
    )


def _read_policies_sold(
    spark: SparkSession, data_dir: str, business_filter: str
) -> DataFrame:
    versions = records.read_policy_versions(spark, data_dir).filter(business_filter)
    return versions.select("agent_no", "policy_no").distinct()


def life_agent_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the feature table for life agents.

    Returns one row per agent with tenure, lifetime policy count, the death claims and benefits paid
    on those policies, and commission earned.
    """
    claims = (
        records.read_claims_by_kind(spark, data_dir, "death", "benefit")
        .groupBy("policy_no")
        .agg(
            expr("max(claim_kind = 'death') as has_death"),
            expr("sum(if(claim_kind = 'death', amount, null)) as death"),
            expr("sum(if(claim_kind = 'benefit', amount, null)) as benefit"),
        )
    )
    policies = attach(_read_policies_sold(spark, data_dir, LIFE), claims, "policy_no")
    agent_totals = policies.groupBy("agent_no").agg(
        count("*").alias("policies"),
        count_if("has_death").alias("claims"),
        F.sum("death").alias("claim_amount"),
        F.sum("benefit").alias("payment_amount"),
    )
    is_commission = expr(LIFE) & records.has_codes(
        sub_code=["LA"], sub_type=["IC", "RC", "SG"]
    )
    commissions = records.compute_ledger_totals(
        spark, data_dir, is_commission, "agent_no", "commission"
    )
    agents = _read_agents(spark, data_dir, LIFE, as_of, *LIFE_CATEGORICAL_COLUMNS)
    joined = agents.join(agent_totals, "agent_no", "left").join(
        commissions, "agent_no", "left"
    )
    amount_cols = [
        records.money_to_double(name)
        for name in ("claim_amount", "payment_amount", "commission")
    ]
    return joined.fillna(0, ["policies", "claims"]).select(
        *agents.columns, "policies", "claims", *amount_cols
    )


def general_agent_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the feature table for general insurance agents.

    Returns one row per agent with tenure, credit limit, lifetime policy count, the claims booked to
    the agent, and commission earned.
    """
    policy_counts = (
        _read_policies_sold(spark, data_dir, GENERAL)
        .groupBy("agent_no")
        .agg(count("*").alias("policies"))
    )
    claims = (
        records.read_claims_by_kind(spark, data_dir, "general")
        .groupBy("agent_no")
        .agg(
            count_distinct("claim_no").alias("claims"),
            F.abs(F.sum("amount")).alias("claims_paid"),
        )
    )
    is_commission = expr(GENERAL) & records.has_codes(sub_code=["GC"])
    commissions = records.compute_ledger_totals(
        spark, data_dir, is_commission, "agent_no", "commission"
    )
    agents = _read_agents(
        spark, data_dir, GENERAL, as_of, *GENERAL_CATEGORICAL_COLUMNS, "credit_limit"
    )
    joined = agents.join(policy_counts, "agent_no", "left").join(
        claims, "agent_no", "left"
    )
    return (
        joined.join(commissions, "agent_no", "left")
        .fillna(0, ["policies", "claims"])
        .select(
            *agents.drop("credit_limit").columns,
            records.money_to_double("credit_limit"),
            "policies",
            "claims",
            records.money_to_double("claims_paid"),
            records.money_to_double("commission"),
        )
    )


def life_agent_churn_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score and publish each life agent's churn risk using the best candidate model."""
    output = JobOutput(spark, "life_agent_churn_scores", out_dir)
    return score_with_best_model(
        life_agent_extract(spark, data_dir, as_of), AGENT_CHURN, output
    )


def general_agent_churn_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score and publish each general agent's churn risk using the best candidate model."""
    output = JobOutput(spark, "general_agent_churn_scores", out_dir)
    return score_with_best_model(
        general_agent_extract(spark, data_dir, as_of), AGENT_CHURN, output
    )


def agent_churn_from_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Export the life agent feature table as CSV and score churn using only that file."""
    output = JobOutput(spark, "agent_churn_from_file", out_dir)
    path = output.csv(life_agent_extract(spark, data_dir, as_of), "extract")
    return score_agent_file(read_csv(spark, path, LIFE_EXTRACT_SCHEMA), output)


def score_agent_file(extract: DataFrame, output: JobOutput) -> DataFrame:
    """Fit an imputation, scaling, encoding and logistic regression pipeline and publish its scores.

    Columns are preprocessed by data type, and no resampling is applied. Agents whose number ends in
    0, 1 or 2 form the test set.
    """
    dataset = materialize(extract.withColumn("is_test", expr("abs(agent_no % 10) < 3")))
    train_df = AGENT_CHURN.features(dataset.filter("not is_test"))
    numeric_cols = numeric_columns(train_df)
    string_cols = text_columns(train_df)
    median_imputer = fit_imputer(train_df, numeric_cols, "median").or_zero()
    impute_steps = [
        median_imputer,
        PlaceholderNullifier(non_empty=string_cols),
        Filler(dict.fromkeys(string_cols, "missing")),
    ]
    imputed = FeaturePipeline(impute_steps, []).apply(train_df)
    scaler = fit_scaler(imputed, numeric_cols)
    encoder = fit_indicator_encoder(imputed, string_cols)
    feature_cols = numeric_cols + encoder.columns
    pipeline = FeaturePipeline(
        [*impute_steps, scaler, encoder], feature_cols, encoder.sparse
    )
    examples = AGENT_CHURN.examples(dataset, pipeline)
    model = fit_logistic(examples, len(feature_cols), sparse=encoder.sparse)
    scores = publish_scores(dataset, Scorer(pipeline, model), AGENT_CHURN, output)
    return scores.drop("p_not_churn")
