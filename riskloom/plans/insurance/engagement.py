"""Premium payment defaults and engagement scores for life clients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from riskloom.functions.dates import (
    date_to_int,
    calendar_month_diff,
    parse_yyyymmdd,
    calendar_year_diff,
)
from riskloom.functions.values import flag, map_values
from riskloom.operators.joins import attach, with_first_event
from riskloom.operators.ranking import with_ranks
from riskloom.plans.insurance import records
from riskloom.plans.insurance.records import REPORTING_DATE, VALID_CONDITION
from riskloom.runtime.workspace import run_concurrently, materialize
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_table

__all__ = ["payment_defaults", "engagement_scores"]

# Lookback in months for recent defaults, keyed by billing frequency (payments per year).
RECENT_MONTHS = {"12": 2, "26": 6, "01": 12}
RECENT_PURCHASE_DAYS = 1000

SCORE_WEIGHTS = {
    "products": 5,
    "policies": 4,
    "approved_claims": 3,
    "cancelled_claims": -3,
    "default_rate": -3,
}


def payment_defaults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish instalments due before ``as_of``, flagging those with no receipt in their period."""
    instalments = materialize(
        _read_due_instalments(spark, data_dir, as_of).drop("started")
    )
    JobOutput(spark, "payment_defaults", out_dir).csv(instalments)
    return instalments


def engagement_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score and rank each billed client, and publish both the scores and the payment defaults.

    Products, policies and approved claims raise the score; cancelled claims and defaults lower it.
    """
    output = JobOutput(spark, "engagement_scores", out_dir)
    instalments = materialize(_read_due_instalments(spark, data_dir, as_of))

    def publish_scores() -> DataFrame:
        claims = records.read_claims_by_kind(spark, data_dir, "benefit").filter(
            VALID_CONDITION
        )
        scores = materialize(_compute_client_scores(instalments, claims, as_of))
        percent_rank = "100 * below / greatest(ranked - 1, 1) as percentile_rank"
        ranked = with_ranks(scores, "score").selectExpr(*scores.columns, percent_rank)
        output.csv(ranked)
        return ranked

    defaults_output = JobOutput(spark, "payment_defaults", output.root)
    return run_concurrently(
        spark, publish_scores, lambda: defaults_output.csv(instalments.drop("started"))
    )[0]


def _read_due_instalments(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    instalments = read_table(spark, data_dir, "instalments").filter(VALID_CONDITION)
    instalments = instalments.filter(f"from_date < {date_to_int(as_of)}").filter(
        parse_yyyymmdd("from_date").isNotNull()
    )
    receipts = read_table(spark, data_dir, "ledger_entries").filter(
        records.is_receipt()
    )
    with_receipts = with_first_event(
        instalments, receipts, "policy_no", "from_date", "to_date", "effective_date"
    )

    policies = records.read_current_policies(
        spark, data_dir, "client_no", "product", "start_date"
    )
    clients = (
        read_table(spark, data_dir, "client_master")
        .filter(VALID_CONDITION)
        .select("client_no")
    )
    policies_with_start = policies.withColumn("started", parse_yyyymmdd("start_date"))
    client_policies = attach(
        policies_with_start, clients.distinct(), "client_no", "inner"
    )

    enriched = attach(with_receipts, client_policies, "policy_no", "inner").withColumns(
        {
            "from_date": parse_yyyymmdd("from_date"),
            "to_date": parse_yyyymmdd("to_date"),
            "defaulted": flag("effective_date is null"),
            "recent_months": map_values("bill_freq", RECENT_MONTHS),
        }
    )
    months_since = calendar_month_diff(col("from_date"), lit(as_of))
    return enriched.withColumn("months_since", months_since).selectExpr(
        "row_no",
        "client_no",
        "policy_no",
        "product",
        "bill_freq",
        "from_date",
        "to_date",
        "defaulted",
        "months_since",
        "defaulted * int(months_since <= recent_months) as recent_default",
        "started",
    )


def _compute_client_scores(
    instalments: DataFrame, claims: DataFrame, as_of: date
) -> DataFrame:
    # Aggregate claims and instalments per policy before joining to avoid fan-out.
    claim_counts = claims.groupBy("policy_no").agg(
        expr("count_if(status = 'AL') as approved"),
        expr("count_if(status in ('BT', 'CL')) as cancelled"),
    )
    policy_stats = instalments.groupBy(
        "policy_no", "client_no", "product", "started"
    ).agg(
        expr("count(*) as payments"),
        expr("sum(defaulted) as defaults"),
        expr("sum(recent_default) as recent_defaults"),
    )
    as_of_col = lit(as_of)
    client_stats = (
        policy_stats.join(claim_counts, "policy_no", "left")
        .groupBy("client_no")
        .agg(
            expr("count(distinct product) as products"),
            expr("count(*) as policies"),
            expr("sum(payments) as payments"),
            expr("sum(defaults) as defaults"),
            expr("sum(recent_defaults) as recent_defaults"),
            expr("sum(defaults) / sum(payments) as default_rate"),
            expr("coalesce(sum(approved), 0) as approved_claims"),
            expr("coalesce(sum(cancelled), 0) as cancelled_claims"),
            flag(datediff(as_of_col, F.max("started")) <= RECENT_PURCHASE_DAYS).alias(
                "recent_purchase"
            ),
            calendar_year_diff(F.min("started"), as_of_col).alias("years_on_file"),
        )
    )
    history_cols = ["recent_purchase", "years_on_file"]
    score_sql = " + ".join(
        f"{weight} * {name}" for name, weight in SCORE_WEIGHTS.items()
    )
    return client_stats.selectExpr(
        *client_stats.drop(*history_cols).columns,
        f"round({score_sql}, 9) as score",
        *history_cols,
        "int(years_on_file div policies) as purchase_frequency",
    )
