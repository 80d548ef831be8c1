"""Customer purchase features and a coupon redemption model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

from riskloom.functions.dates import parse_short_date, duration_columns
from riskloom.models.logistic import fit_logistic
from riskloom.models.scorer import FeaturePipeline, Scorer
from riskloom.operators.encoding import fit_indicator_encoder
from riskloom.operators.evaluation import binary_summary
from riskloom.operators.impute import Filler
from riskloom.operators.joins import (
    attach,
    find_hot_keys,
    sample_for_hot_keys,
    with_group_totals,
    drop_null_keys,
    with_totals,
)
from riskloom.operators.reshape import numeric_columns, wide_aggregate
from riskloom.operators.scaling import compute_column_stats, build_scaler_from_stats
from riskloom.runtime.workspace import run_concurrently, materialize
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_table

__all__ = [
    "coupon_transactions",
    "coupon_customer_features",
    "coupon_redemption_features",
    "coupon_redemption_scores",
]

OFFER_COLUMNS = [
    "offer_id",
    "campaign_id",
    "coupon_id",
    "customer_id",
    "redemption_status",
]
OFFER_CATEGORIES = [
    *(
        "campaign_type",
        "coupon_id",
        "age_range",
        "marital_status",
        "rented",
        "family_size",
    ),
    *("no_of_children", "income_bracket"),
]

# Items up to this size get a coupon whose ID is their size. Promoted items get an additional
# coupon whose ID is their size plus PROMOTION_COUPON_THRESHOLD.
MAX_SIZE_WITH_COUPON = 40
PROMOTION_COUPON_THRESHOLD = 50

COUNT_AGGREGATES = ("count", "nunique")
NUMERIC_AGGREGATES = ("mean", "max", "min", "sum", "std")
CUSTOMER_AGGREGATES = {
    **dict.fromkeys(
        ["date_d", "date_m", "date_w", "item_id", "coupon_id"], COUNT_AGGREGATES
    ),
    **dict.fromkeys(["brand", "category", "brand_type"], COUNT_AGGREGATES),
    **dict.fromkeys(
        ["quantity", "selling_price", "other_discount", "coupon_discount"],
        NUMERIC_AGGREGATES,
    ),
    **dict.fromkeys(
        ["marked_price", "disc_percent", "price_per_quan", "marked_by_sale"],
        NUMERIC_AGGREGATES,
    ),
    "tot_disc": NUMERIC_AGGREGATES,
    **dict.fromkeys(
        ["discount_bin", "coupons_acquired"], (*NUMERIC_AGGREGATES, "quantile")
    ),
    **dict.fromkeys(
        ["items_bought", "coupon_to_item"], (*NUMERIC_AGGREGATES, "quantile")
    ),
}


def coupon_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct purchase and item coupon, with price ratios and daily totals."""
    return _load_transactions(spark, data_dir)[0]


def _load_transactions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[int]]:
    """Return the coupon transactions and the hot customer key hashes from ``find_hot_keys``."""
    line_items = read_table(spark, data_dir, "lineitem").filter(
        "l_shipdate is not null"
    )
    orders = read_table(spark, data_dir, "orders").filter("o_custkey is not null")
    order_customers = orders.selectExpr(
        "o_orderkey as l_orderkey", "o_custkey as customer_id"
    )
    sample = attach(
        sample_for_hot_keys(line_items), order_customers, "l_orderkey", "inner"
    )
    hot_keys = find_hot_keys(sample, ["customer_id"])
    purchases = attach(line_items, order_customers, "l_orderkey", "inner").selectExpr(
        "customer_id",
        "date(l_shipdate) as sale_date",
        "l_partkey as item_id",
        "l_quantity as quantity",
        "l_extendedprice as selling_price",
        "-l_extendedprice * l_tax as other_discount",
        "-l_extendedprice * l_discount as coupon_discount",
    )
    items = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey as item_id",
        "p_brand as brand",
        "p_type as category",
        "right(p_brand, 1) as brand_type",
        f"""array_compact(array(
                if(p_size <= {MAX_SIZE_WITH_COUPON}, p_size, null),
                if(p_type = 'PROMO', {PROMOTION_COUPON_THRESHOLD} + p_size, null))) as coupons""",
    )
    return enrich_purchases(purchases, items, hot_keys), hot_keys


def enrich_purchases(
    purchases: DataFrame, items: DataFrame, hot_keys: list[int] | None = None
) -> DataFrame:
    """Join purchases to items and their ``coupons`` arrays, and derive row-level features.

    A single shuffle by customer is reused for deduplication, daily totals and downstream
    per-customer aggregations. To avoid skew, customers in ``hot_keys`` skip this repartition.
    If not provided, ``hot_keys`` is estimated from a sample.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(sample_for_hot_keys(purchases), ["customer_id"])
    item_counts = items.groupBy(*items.columns).agg(count("*").alias("item_copies"))
    joined = attach(purchases, item_counts, "item_id")
    is_hot = xxhash64("customer_id").isin(hot_keys)
    non_hot_df = _with_row_features(
        joined.filter(~is_hot).repartition("customer_id"), hot_days=[]
    )
    return (
        non_hot_df.union(_with_row_features(joined.filter(is_hot)))
        if hot_keys
        else non_hot_df
    )


def _with_row_features(
    joined: DataFrame, hot_days: list[int] | None = None
) -> DataFrame:
    """Deduplicate purchases, explode by ``item_copies`` and coupon, and add row-level features."""
    explode_copies = expr("explode(array_repeat(0, int(coalesce(item_copies, 1))))")
    replicated = (
        joined.distinct().withColumn("item_copies", explode_copies).drop("item_copies")
    )
    transactions = (
        replicated.withColumn("coupon_id", explode_outer("coupons"))
        .drop("coupons")
        .selectExpr(
            "*",
            "selling_price - other_discount - coupon_discount as marked_price",
            "try_divide(marked_price - selling_price, selling_price) as disc_percent",
        )
    )
    with_daily_totals = with_group_totals(
        transactions,
        ["customer_id", "sale_date"],
        hot_days,
        coupons_acquired=count("coupon_id"),
        items_bought=count("item_id"),
        tot_disc=F.sum("disc_percent"),
    )
    return with_daily_totals.selectExpr(
        "customer_id",
        "sale_date",
        "day(sale_date) as date_d",
        "month(sale_date) as date_m",
        "weekofyear(sale_date) as date_w",
        *("item_id", "brand", "category", "brand_type", "coupon_id"),
        *("quantity", "selling_price", "other_discount", "coupon_discount"),
        "if(coupon_discount >= 0, 0, 1) as discount_bin",
        "marked_price",
        "disc_percent",
        "try_divide(marked_price, quantity) as price_per_quan",
        "try_divide(marked_price, selling_price) as marked_by_sale",
        *("coupons_acquired", "items_bought", "tot_disc"),
        "items_bought - coupons_acquired as coupon_to_item",
    )


def coupon_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coupon transactions into 85 purchase features per customer."""
    transactions, hot_keys = _load_transactions(spark, data_dir)
    return wide_aggregate(
        transactions, "customer_id", CUSTOMER_AGGREGATES, hot=hot_keys
    )


def coupon_redemption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offer feature table from campaigns, purchase history and customer demographics."""
    campaigns = read_table(spark, data_dir, "coupon_campaigns").select(
        "campaign_id",
        "campaign_type",
        parse_short_date("start_text").alias("start_date"),
        parse_short_date("end_text").alias("end_date"),
    )
    offers = read_table(spark, data_dir, "coupon_offers")
    demographics = read_table(spark, data_dir, "customer_demographics")
    transactions, hot_keys = _load_transactions(spark, data_dir)
    return redemption_features(offers, campaigns, transactions, demographics, hot_keys)


def coupon_redemption_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_date: date = date(2000, 1, 1),
    cost: float = 0.3,
) -> DataFrame:
    """Predict each offer's redemption probability, training on campaigns before ``split_date``.

    The model is a logistic regression on one-hot encoded categorical features and standardised
    numeric features, with missing numeric values imputed by the training mean. It is evaluated
    on the labelled offers from campaigns starting on or after ``split_date``.
    """
    output = JobOutput(spark, "coupon_redemption_scores", out_dir)
    is_test = coalesce(col("start_date") >= split_date, lit(False))
    features_df = materialize(
        coupon_redemption_features(spark, data_dir).withColumn("is_later", is_test)
    )
    train_df = features_df.filter("not is_later and redemption_status in (0, 1)")
    numeric_features = numeric_columns(
        features_df.drop(*OFFER_COLUMNS, *OFFER_CATEGORIES)
    )
    column_stats, encoder = run_concurrently(
        spark,
        lambda: compute_column_stats(train_df, numeric_features),
        lambda: fit_indicator_encoder(train_df, OFFER_CATEGORIES),
    )
    imputer = Filler(
        {name: stats.mean for name, stats in column_stats.items()}
    ).or_zero()
    steps = [imputer, build_scaler_from_stats(column_stats, "standard"), encoder]
    pipeline = FeaturePipeline(
        steps, numeric_features + encoder.columns, encoder.sparse
    )
    examples = pipeline.transform(train_df).withColumnRenamed(
        "redemption_status", "label"
    )
    model = fit_logistic(examples, len(pipeline.columns), cost, encoder.sparse)

    scored = output.model(Scorer(pipeline, model)).transform(features_df, "p_redeem")
    prediction_expr = "int(p_redeem > 0.5) as predicted"
    scored = materialize(
        scored.selectExpr(*OFFER_COLUMNS, "is_later", "p_redeem", prediction_expr)
    )
    output.csv(scored)
    output.report(
        "later",
        binary_summary(scored.filter("is_later"), "redemption_status", "p_redeem"),
    )
    return scored


def redemption_features(
    offers: DataFrame,
    campaigns: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    hot_keys: list[int] | None = None,
) -> DataFrame:
    """Build one feature row per offer of a ``coupon_id`` to a ``customer_id`` in a campaign.

    Adds the campaign and its duration from ``start_date`` to ``end_date``, the number of days on
    which the customer bought items covered by the coupon, their purchase aggregates, and their
    attributes from ``customers``, with null strings filled with 'Other' and null numbers with 0.
    Passing the transactions' hot customer keys as ``hot_keys`` (see ``find_hot_keys``) skips
    materialising the transactions and avoids most shuffles.
    """
    transactions = materialize(transactions) if hot_keys is None else transactions
    transactions = drop_null_keys(transactions, "customer_id")
    durations = {
        f"campaign_{unit}": n
        for unit, n in duration_columns("start_date", "end_date").items()
    }
    features_df = attach(offers, campaigns.withColumns(durations), "campaign_id")
    purchase_days = count_distinct("sale_date")
    features_df = with_totals(
        features_df,
        transactions,
        ["customer_id", "coupon_id"],
        days_bought=purchase_days,
    )
    customer_features = wide_aggregate(
        transactions, "customer_id", CUSTOMER_AGGREGATES, hot=hot_keys
    )
    features_df = attach(
        features_df,
        customer_features.join(customers, "customer_id", "full"),
        "customer_id",
    )
    demographic_columns = customers.drop("customer_id").columns
    return features_df.fillna("Other", demographic_columns).fillna(
        0, demographic_columns
    )
