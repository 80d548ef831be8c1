"""Streaming jobs that incrementally process a source table as files arrive.

Each call processes all available files and returns the cumulative result. Rerunning with the same
``out_dir`` resumes from the checkpoint. No job uses a watermark, because duplicates can arrive
arbitrarily late and late rows must still be included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.operators.ranking import latest_per_key
from riskloom.operators.sentiment import SENTIMENT_CODES, with_polarity
from riskloom.plans.insurance.records import (
    VALID_CONDITION,
    is_receipt,
    money_to_double,
)
from riskloom.plans.payments.examples import INFORMATIVE_FEATURES, read_payments
from riskloom.plans.payments.fraud import fit_fraud_bayes
from riskloom.plans.reviews.feed import parse_tweets, tweet_captures
from riskloom.plans.reviews.sentiment import clean_reviews, read_lexicon
from riskloom.runtime.workspace import create_local_dataframe
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_lookup_lists, stream_table
from riskloom.streaming.results import (
    run_available_now,
    deduplicate_stream,
    upsert_stream,
)

__all__ = [
    "stream_tweet_sentiment",
    "stream_fraud_alerts",
    "stream_current_policies",
    "stream_premium_totals",
]

POLICY_COLUMNS = [
    "tran_no",
    "business",
    "owner_no",
    "agent_no",
    "product",
    "status",
    "start_date",
]
ALERT_SCHEMA = "payment_id bigint, elapsed_hours double, amount double, log_odds double"


def stream_tweet_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming tweets and maintain sentiment counts per company and day."""
    group_keys = ["company", "capture_date"]
    count_cols = ["tweets", *SENTIMENT_CODES]

    def score_sentiment(captures_df: DataFrame) -> DataFrame:
        parsed_df = parse_tweets(
            captures_df, read_lookup_lists(spark, data_dir, "handle")
        )
        tweets_df = clean_reviews(parsed_df).selectExpr(
            "capture_id",
            "review_clean",
            "coalesce(company, 'Unknown') as company",
            "date(captured_at) as capture_date",
        )
        scored_df = with_polarity(
            tweets_df, ["capture_id"], "review_clean", read_lexicon(spark, data_dir)
        )
        indicator_exprs = [
            f"bigint(sentiment_code = {code}) as {label}"
            for label, code in SENTIMENT_CODES.items()
        ]
        return scored_df.selectExpr(
            *group_keys, "1L as tweets", *indicator_exprs, "compound"
        )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *[F.sum(name).alias(name) for name in (*count_cols, "compound")]
        )

    stream_df = tweet_captures(stream_table(spark, data_dir, "social_captures"))
    output = JobOutput(spark, "stream_tweet_sentiment", out_dir)
    totals_df = upsert_stream(
        deduplicate_stream(stream_df, "capture_id"),
        output,
        score_sentiment,
        aggregate_totals,
    )
    return totals_df.selectExpr(
        *group_keys, *count_cols, "compound / tweets as mean_compound"
    )


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming payments with the saved naive Bayes model and append fraud alerts.

    The model is fitted on the first run whose training data contains both classes, then reused by
    later runs. The stream does not start until a model exists, so no payment goes unscored.
    """
    output = JobOutput(spark, "stream_fraud_alerts", out_dir)
    if (model := output.saved_model()) is None:
        fitted_model = fit_fraud_bayes(read_payments(spark, data_dir))
        if fitted_model.classes != [0, 1]:
            return create_local_dataframe(spark, [], ALERT_SCHEMA)
        model = output.model(fitted_model)
    scored_df = stream_table(spark, data_dir, "card_payments").withColumn(
        "log_odds", model.log_odds(INFORMATIVE_FEATURES)
    )
    alerts_df = scored_df.filter("log_odds > 0").selectExpr(
        "payment_id", "elapsed_seconds / 3600 as elapsed_hours", "amount", "log_odds"
    )
    run_available_now(
        alerts_df.writeStream.format("parquet").option("path", output.path("result")),
        output,
    )
    return spark.read.schema(ALERT_SCHEMA).parquet(output.path("result"))


def stream_current_policies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each policy's latest valid version by ``row_no``, regardless of arrival order."""
    stream_df = stream_table(spark, data_dir, "policy_headers").filter(VALID_CONDITION)
    return upsert_stream(
        stream_df.select("policy_no", "row_no", *POLICY_COLUMNS),
        JobOutput(spark, "stream_current_policies", out_dir),
        prepare=lambda df: df,
        merge=lambda df: latest_per_key(df, ["policy_no"], ["row_no"]),
    )


def stream_premium_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each policy's receipt count, total premium received and latest payment date."""
    postings_df = stream_table(spark, data_dir, "ledger_entries").filter(is_receipt())
    receipts_df = postings_df.filter("policy_no is not null").select(
        "entry_no", "policy_no", "amount", "effective_date"
    )

    def prepare_receipts(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(
            "last_paid", parse_yyyymmdd("effective_date")
        ).selectExpr(
            "policy_no",
            "1L as receipts",
            "cast(amount as decimal(38, 2)) as premium",
            "last_paid",
        )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("policy_no").agg(
            expr("sum(receipts) as receipts"),
            expr("sum(premium) as premium"),
            expr("max(last_paid) as last_paid"),
        )

    output = JobOutput(spark, "stream_premium_totals", out_dir)
    totals_df = upsert_stream(
        deduplicate_stream(receipts_df, "entry_no"),
        output,
        prepare_receipts,
        aggregate_totals,
    )
    return totals_df.withColumn("premium", money_to_double("premium"))
