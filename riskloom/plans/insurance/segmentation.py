"""Customer segmentation by lifetime value, propensity, demographics and city population."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.dates import age_in_years, parse_yyyymmdd
from riskloom.functions.draws import random_choice
from riskloom.functions.text import zero_pad
from riskloom.functions.values import assign_band
from riskloom.models.prototypes import fit_k_prototypes
from riskloom.operators.joins import attach
from riskloom.operators.profile import null_counts
from riskloom.plans.insurance import records
from riskloom.plans.insurance.lifetime_value import (
    LIFETIME_VALUE_SCHEMA,
    customer_lifetime_value,
)
from riskloom.plans.insurance.propensity import (
    LIFE_SCORES_SCHEMA,
    life_propensity_scores,
)
from riskloom.plans.insurance.records import REPORTING_DATE
from riskloom.runtime.workspace import run_concurrently, materialize
from riskloom.sources.files import read_csv
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_lookup_lists

__all__ = ["customer_segmentation_feed", "customer_segment_clusters"]

# Minimum city population for each tier and population class.
TIERS = {
    "Tier-1": 100_000,
    "Tier-2": 50_000,
    "Tier-3": 20_000,
    "Tier-4": 9_999,
    "Tier-5": 5_000,
}
POPULATION_CLASSES = {"Metropolitan": 999_999, "Urban": 99_999, "Semi-Urban": 9_999}

# The source has no profession category, so each client gets a random one, stable across runs.
PROFESSION_CATEGORIES = ("White Collar Job", "Blue Collar Job", "Other")

FEED_SCHEMA = """
    client_no bigint, client_ref string, client_name string, sex string, marital string, age int,
    cltv_band string, propensity double, city string, population bigint, tier string,
    population_class string, profession_category string, latitude double, longitude double"""

NUMERIC_COLUMNS = ["age", "propensity"]
CATEGORICAL_COLUMNS = ["sex", "marital", "cltv_band", "tier", "profession_category"]
NUM_SEGMENTS = 3


def _read_job_output(
    spark: SparkSession, out_dir: str, job_name: str, schema: str, *columns: str
) -> DataFrame:
    """Read columns from an upstream job's CSV output, where client numbers may be zero-padded."""
    path = JobOutput(spark, job_name, out_dir).current()
    return read_csv(spark, path, schema, columns=["client_no", *columns])


def customer_segmentation_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run the lifetime value and life propensity jobs, then join their outputs into a feed."""
    output_root = JobOutput(spark, "customer_segmentation_feed", out_dir).root
    run_concurrently(
        spark,
        lambda: customer_lifetime_value(spark, data_dir, output_root, as_of),
        lambda: life_propensity_scores(spark, data_dir, output_root),
    )
    return publish_feed_from_outputs(spark, data_dir, output_root, as_of)


def publish_feed_from_outputs(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date
) -> DataFrame:
    """Publish the segmentation feed (``FEED_SCHEMA``) from the job outputs under ``out_dir``.

    Includes only clients found in both the CLTV and propensity outputs whose city is in the lookup.
    """
    output = JobOutput(spark, "customer_segmentation_feed", out_dir)
    cltv_bands = _read_job_output(
        spark, out_dir, "customer_lifetime_value", LIFETIME_VALUE_SCHEMA, "cltv_band"
    )
    propensities = _read_job_output(
        spark, out_dir, "life_propensity_scores", LIFE_SCORES_SCHEMA, "p_buy"
    )
    cities = read_lookup_lists(spark, data_dir, "city").selectExpr(
        "item as city", "place.*"
    )
    client_cols = ["given_name", "surname", "sex", "marital", "birth_date", "city"]

    clients_with_cltv = materialize(
        records.read_current_clients(spark, data_dir, *client_cols).join(
            cltv_bands, "client_no"
        )
    )
    clients_with_propensity = materialize(
        clients_with_cltv.join(propensities, "client_no")
    )
    clients_with_city = attach(clients_with_propensity, cities, "city", "inner")
    feed = clients_with_city.select(
        "client_no",
        zero_pad(col("client_no"), 8).alias("client_ref"),
        records.client_name(),
        "sex",
        "marital",
        age_in_years(parse_yyyymmdd("birth_date"), as_of).alias("age"),
        "cltv_band",
        col("p_buy").alias("propensity"),
        "city",
        "population",
        assign_band("population", TIERS, "Tier-6").alias("tier"),
        assign_band("population", POPULATION_CLASSES, "Rural").alias(
            "population_class"
        ),
        random_choice(PROFESSION_CATEGORIES, "client_no", seed="profession").alias(
            "profession_category"
        ),
        "latitude",
        "longitude",
    )
    run_concurrently(
        spark,
        lambda: output.csv(feed),
        lambda: output.report("after_lifetime_value", null_counts(clients_with_cltv)),
        lambda: output.report("after_propensity", null_counts(clients_with_propensity)),
        lambda: output.report("after_city", null_counts(clients_with_city)),
    )
    return feed.drop("latitude", "longitude")


def customer_segment_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish the segmentation feed, then cluster its clients into three segments."""
    output = JobOutput(spark, "customer_segment_clusters", out_dir)
    customer_segmentation_feed(spark, data_dir, output.root, as_of)
    feed = _read_job_output(
        spark,
        output.root,
        "customer_segmentation_feed",
        FEED_SCHEMA,
        *NUMERIC_COLUMNS,
        *CATEGORICAL_COLUMNS,
    )
    return segment_clients(feed, output)


def segment_clients(feed: DataFrame, output: JobOutput) -> DataFrame:
    """Cluster clients with a non-null age using k-prototypes, and report the cluster prototypes."""
    clients = materialize(feed.filter("age is not null"))
    model = fit_k_prototypes(
        clients, "client_no", NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, NUM_SEGMENTS
    )
    if model is None:
        return clients.selectExpr(
            "*", "int(null) as cluster", "double(null) as distance"
        )
    output.report("prototypes", model.describe())
    return output.model(model).transform(clients)
