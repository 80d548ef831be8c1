"""Customer churn survival analysis and customer lifetime value (CLTV) jobs."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit, struct, trim, upper

from riskloom.functions.dates import NULL_DATE_SENTINEL, parse_yyyymmdd
from riskloom.functions.values import assign_band, default_if_empty
from riskloom.models.hazards import HazardModel, fit_hazards
from riskloom.operators.encoding import fit_ordinal_encoder
from riskloom.operators.joins import attach
from riskloom.operators.ranking import first_per_key, with_ranks
from riskloom.plans.insurance import records
from riskloom.plans.insurance.records import REPORTING_DATE, VALID_CONDITION
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    create_local_dataframe,
)
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_lookup_lists, read_table

__all__ = [
    "lifetime_value_extract",
    "client_net_profit",
    "churn_hazard_model",
    "churn_baseline_hazard",
    "hazard_assumption_check",
    "customer_lifetime_value",
]

ENTRY_AGE_BANDS = {
    "young age": 0,
    "working age group": 21,
    "old age": 51,
    "retired group": 61,
}
PAID_BAND = """
    case when paid between 0 and 100000 then 'low value'
         when paid > 1000000 then 'high value' else 'medium value' end"""
DAYS_IF_NOT_STARTED = 10

SURVIVAL_COLUMNS = [
    *(
        "client_no",
        "sex",
        "marital",
        "occupation",
        "age_band",
        "paid_band",
        "market_based",
    ),
    *("churned", "elapsed_days", "latitude", "longitude"),
]
PUBLISHED_DETAILS = [
    "client_name",
    "sex",
    "marital",
    "occupation",
    "latitude",
    "longitude",
]

CATEGORICAL_COVARIATES = ["sex", "marital", "occupation", "age_band", "paid_band"]
CORRELATION_THRESHOLD = 0.1
PH_TEST_SIGNIFICANCE = 0.01

# Discount rates for each of the next five years.
DISCOUNT_RATES = (0.12, 0.11, 0.10, 0.09, 0.08)
VALUE_BANDS = {"low value": 0, "medium value": 30, "high value": 60}

# Schema of the published CLTV output, used by downstream jobs.
LIFETIME_VALUE_SCHEMA = """
    client_no bigint, churned int, elapsed_days int, net_profit double, survival_1 double,
    survival_2 double, survival_3 double, survival_4 double, survival_5 double, cltv_score double,
    percentile double, cltv_band string, client_name string, sex string, marital string,
    occupation string, latitude double, longitude double"""


def lifetime_value_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the survival analysis dataset, with one row per client.

    Includes living clients who have paid a premium and are the first insured life on a policy they
    own. Columns include days since the first policy started, a churn flag (no policy in force),
    entry age and premium bands, a flag for holding fund units, and location.
    """
    return (
        _build_client_facts(spark, data_dir, as_of)
        .filter("is_observed")
        .select(*SURVIVAL_COLUMNS)
    )


def client_net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute premiums minus benefits paid for each personal client with a premium receipt."""
    personal_clients = _build_client_facts(spark, data_dir, REPORTING_DATE).filter(
        "is_person"
    )
    return personal_clients.select("client_no", "premium", "claims_paid", "net_profit")


def _build_client_facts(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Compute survival features and profit for each current client with a premium receipt.

    Both come from a single aggregation. Each joined table is unique on its join key, so the
    optimizer can eliminate joins whose columns are unused.
    """
    receipts = records.compute_ledger_totals(
        spark, data_dir, records.is_receipt(), "policy_no", "paid"
    )
    ledger = read_table(spark, data_dir, "ledger_entries")
    unit_linked_policies = (
        ledger.filter(records.has_codes(sub_code=["UN"])).select("policy_no").distinct()
    )
    benefits_by_policy = records.read_claims_by_kind(
        spark, data_dir, "benefit"
    ).groupBy("policy_no")
    first_lives = read_table(spark, data_dir, "insured_lives").filter(
        f"{VALID_CONDITION} and life_no = '01'"
    )
    entry_ages = first_lives.groupBy("policy_no", "client_no").agg(
        F.min("entry_age").alias("entry_age")
    )
    client_aggregates = (
        records.read_current_policies(
            spark, data_dir, "client_no", "status", "start_date"
        )
        .join(receipts.withColumn("has_receipt", lit(True)), "policy_no", "left")
        .join(
            unit_linked_policies.withColumn("has_units", lit(True)), "policy_no", "left"
        )
        .join(
            benefits_by_policy.agg(F.sum("amount").alias("benefits")),
            "policy_no",
            "left",
        )
        .join(
            entry_ages.withColumn("is_insured", lit(True)),
            ["policy_no", "client_no"],
            "left",
        )
        .groupBy("client_no")
        .agg(
            datediff(lit(as_of), F.min(parse_yyyymmdd("start_date"))).alias("days"),
            expr("sum(paid) as paid"),
            expr("sum(benefits) as claims_paid"),
            expr("min(entry_age) as entry_age"),
            expr("int(count(has_units) > 0) as market_based"),
            expr("int(count_if(status = 'IF') = 0) as churned"),
            expr("max(has_receipt) as has_receipt"),
            expr("max(is_insured) as is_insured"),
        )
        .filter("has_receipt")
    )
    clients = records.read_current_clients(
        spark,
        data_dir,
        *("death_date", "sex", "marital", "occupation", "province"),
        *("client_type", "client_role", "given_name", "surname"),
    ).withColumn("province", upper(trim("province")))
    provinces = read_lookup_lists(spark, data_dir, "province")
    provinces = provinces.select(
        upper(trim("item")).alias("province"), "entry_no", "place"
    )
    province_lookup = first_per_key(provinces, ["province"], ["entry_no"])
    return attach(
        clients.join(client_aggregates, "client_no"), province_lookup, "province"
    ).select(
        *("client_no", "sex", "marital", "market_based", "churned", "place.*"),
        default_if_empty("occupation", "ANYS").alias("occupation"),
        assign_band("entry_age", ENTRY_AGE_BANDS).alias("age_band"),
        expr(PAID_BAND).alias("paid_band"),
        expr(f"if(days < 0, {DAYS_IF_NOT_STARTED}, days) as elapsed_days"),
        records.client_name(),
        records.money_to_double("paid", "premium"),
        records.money_to_double("claims_paid"),
        records.money_to_double(
            "zeroifnull(paid) - zeroifnull(claims_paid)", "net_profit"
        ),
        expr(
            f"death_date = {NULL_DATE_SENTINEL} and is_insured and days is not null as is_observed"
        ),
        expr("client_type = 'P' and client_role = 'C' as is_person"),
    )


def _encode_and_fit_churn(df: DataFrame) -> tuple[DataFrame, HazardModel]:
    """Ordinal-encode categorical covariates and return the encoded data and fitted Cox model."""
    filled_df = df.fillna("", CATEGORICAL_COVARIATES)
    encoded_df = fit_ordinal_encoder(filled_df, CATEGORICAL_COVARIATES).transform(
        filled_df
    )
    return encoded_df, fit_hazards(
        encoded_df, ["market_based", *CATEGORICAL_COVARIATES], "elapsed_days", "churned"
    )


def _build_churn_model(spark: SparkSession, data_dir: str, as_of: date) -> HazardModel:
    return _encode_and_fit_churn(
        materialize(lifetime_value_extract(spark, data_dir, as_of))
    )[1]


def _build_coefficient_table(spark: SparkSession, model: HazardModel) -> DataFrame:
    rows = zip(
        model.covariates,
        model.means,
        model.coefficients,
        model.std_errors,
        model.event_correlations,
    )
    schema = "covariate string, mean_value double, coef double, std_error double, churn_corr double"
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "covariate",
        "mean_value",
        "coef",
        "exp(coef) as hazard_ratio",
        "std_error",
        "churn_corr",
        f"coalesce(abs(churn_corr) > {CORRELATION_THRESHOLD}, false) as relevant",
    )


def _build_ph_test_table(spark: SparkSession, model: HazardModel) -> DataFrame:
    rows = zip(model.covariates, model.drift, model.drift_p_values, model.std_errors)
    test_results = create_local_dataframe(
        spark,
        rows,
        "covariate string, statistic double, p_value double, std_error double",
    )
    is_violated = expr(f"coalesce(p_value < {PH_TEST_SIGNIFICANCE}, false)")
    return (
        test_results.filter("std_error is not null")
        .drop("std_error")
        .withColumn("violated", is_violated)
    )


def churn_hazard_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each covariate's Cox coefficient, hazard ratio and unadjusted churn correlation."""
    return _build_coefficient_table(spark, _build_churn_model(spark, data_dir, as_of))


def churn_baseline_hazard(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return baseline hazard and survival (at the covariate means) for each observed duration."""
    model = _build_churn_model(spark, data_dir, as_of)
    rows = zip(
        model.durations,
        model.at_risk,
        model.events,
        model.hazard,
        np.cumsum(model.hazard),
    )
    schema = """elapsed_days int, at_risk bigint, events bigint, hazard double,
                cumulative_hazard double"""
    return create_local_dataframe(spark, rows, schema).selectExpr(
        "*", "exp(-cumulative_hazard) as survival"
    )


def hazard_assumption_check(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Test the proportional hazards assumption (constant effect over time) for each covariate."""
    return _build_ph_test_table(spark, _build_churn_model(spark, data_dir, as_of))


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Compute and publish the CLTV score, percentile and band of each client who has not churned.

    CLTV assumes the client's net profit recurs in each of the next five years, weighted by the
    survival probability for that year and discounted to present value.
    """
    output = JobOutput(spark, "customer_lifetime_value", out_dir)
    clients = materialize(
        _build_client_facts(spark, data_dir, as_of).filter("is_observed")
    )
    encoded_df, model = _encode_and_fit_churn(
        clients.withColumn("details", struct(*PUBLISHED_DETAILS))
    )
    cltv_df = materialize(
        compute_lifetime_values(encoded_df.filter("is_person"), model, "details")
    )
    run_concurrently(
        spark,
        lambda: output.csv(cltv_df.select("*", "details.*").drop("details")),
        lambda: output.report("coefficients", _build_coefficient_table(spark, model)),
        lambda: output.report(
            "proportional_hazards", _build_ph_test_table(spark, model)
        ),
    )
    return cltv_df.drop("details")


def compute_lifetime_values(
    clients: DataFrame, model: HazardModel, *passthrough_cols: str
) -> DataFrame:
    """Compute yearly survival, CLTV, percentile and band from the covariates and ``net_profit``."""
    rates = dict(enumerate(DISCOUNT_RATES, 1))
    survival_probs = model.survival("elapsed_days", [365 * year for year in rates])
    survival_df = clients.withColumn("chances", survival_probs).selectExpr(
        "client_no",
        "churned",
        "elapsed_days",
        "net_profit",
        *passthrough_cols,
        *[
            f"if(churned = 0, chances[{year - 1}], null) as survival_{year}"
            for year in rates
        ],
    )
    discounted_survival_sql = " + ".join(
        f"survival_{year} / pow(1 + {rates[year]}, {year})" for year in rates
    )
    scored_df = materialize(
        survival_df.selectExpr(
            "*", f"net_profit * ({discounted_survival_sql}) as cltv_score"
        )
    )
    percentile = expr("100 * at_most / ranked")
    return with_ranks(scored_df, "cltv_score").select(
        *scored_df.columns,
        percentile.alias("percentile"),
        assign_band(percentile, VALUE_BANDS).alias("cltv_band"),
    )
