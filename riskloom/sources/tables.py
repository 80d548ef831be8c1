"""Parquet source table readers. Schemas are explicit, so no data is read for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.runtime.session import enable_skew_join_optimization

MONEY_TYPE = "decimal(15,2)"

SCHEMAS = {
    "client_master": """
        row_no bigint, client_no bigint, valid_flag string, client_type string, client_role string,
        client_status string, given_name string, surname string, sex string, birth_date int,
        death_date int, marital string, occupation string, country string, postcode string,
        province string, city string""",
    "agents": f"""
        agent_no bigint, client_no bigint, business string, appointed_date int, ended_date int,
        agent_type string, branch string, reporting_level string, commission_class string,
        pay_method string, pay_freq string, territory string, sales_channel string,
        credit_limit {MONEY_TYPE}""",
    "policy_headers": f"""
        row_no bigint, policy_no bigint, tran_no int, valid_flag string, business string,
        owner_no bigint, agent_no bigint, product string, status string, start_date int,
        expiry_date int, status_date int, next_bill_date int, bill_freq string, bill_channel string,
        pay_plan string, renewal_type string, territory string, major_class string,
        sales_channel string, renewal_count int,
        risks array<struct<risk_type: string, sum_insured: {MONEY_TYPE}, premium: {MONEY_TYPE}>>""",
    "insured_lives": """
        row_no bigint, policy_no bigint, client_no bigint, life_no string, valid_flag string,
        occupation string, smoking string, entry_age int, bmi double""",
    "claim_records": f"""
        row_no bigint, claim_no bigint, policy_no bigint, client_no bigint, agent_no bigint,
        claim_kind string, valid_flag string, status string, claim_date int, amount {MONEY_TYPE},
        note string""",
    "instalments": """
        row_no bigint, policy_no bigint, valid_flag string, from_date int, to_date int,
        bill_freq string""",
    "ledger_entries": f"""
        entry_no bigint, policy_no bigint, agent_no bigint, business string, sub_code string,
        sub_type string, batch_code string, effective_date int, amount {MONEY_TYPE},
        posted_at timestamp_ntz""",
    "lookups": """
        entry_no bigint, list_name string, item string, lang string, long_desc string,
        weight double, place struct<latitude: double, longitude: double, population: bigint>""",
    "social_captures": """
        capture_id bigint, kind string, target string, captured_at timestamp_ntz, body string""",
    "market_prices": """
        market_id bigint, market string, province string, city string, report_month string,
        quantity bigint, price_min double, price_max double, price_mod double""",
    "card_payments": f"""
        payment_id bigint, elapsed_seconds bigint,
        {", ".join(f"v{i} double" for i in range(1, 29))}, amount double, is_fraud int""",
    "vehicle_listings": """
        listing_id bigint, maker string, model string, body_type string, fuel string, drive string,
        age_range string, wheelbase double, width double, curb_weight double, engine_size double,
        horsepower double, fuel_economy double, wheel_count int, units_sold double,
        resale_value double, price double""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "coupon_campaigns": """
        campaign_id bigint, campaign_type string, start_text string, end_text string""",
    "coupon_offers": """
        offer_id bigint, campaign_id bigint, coupon_id bigint, customer_id bigint,
        redemption_status int""",
    "customer_demographics": """
        customer_id bigint, age_range string, marital_status string, rented int, family_size string,
        no_of_children string, income_bracket int""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a folder.

    Every job starts by reading a table, so ``enable_skew_join_optimization`` is called here.
    """
    enable_skew_join_optimization(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read a source table as a file stream."""
    enable_skew_join_optimization(spark)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file source requires a folder or a glob pattern; this glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")


def read_lookup_lists(
    spark: SparkSession, data_dir: str, *list_names: str
) -> DataFrame:
    """Read the English entries of the given code, place or word lookup lists."""
    lookups_df = read_table(spark, data_dir, "lookups")
    return lookups_df.filter("lang = 'E'").filter(col("list_name").isin(*list_names))
