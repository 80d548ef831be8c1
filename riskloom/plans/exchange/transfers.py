"""Lossless export and re-import of tables through files and databases."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import NULL_DATE_SENTINEL, parse_yyyymmdd
from riskloom.runtime.workspace import run_concurrently, materialize
from riskloom.sources.database import Database
from riskloom.sources.documents import from_column_documents, to_column_documents
from riskloom.sources.files import read_csv, read_json
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_table

__all__ = [
    "claim_file_round_trip",
    "column_documents_to_rows",
    "database_load_and_extract",
]

CLAIM_COLUMNS = ["row_no", "policy_no", "status", "claim_date", "amount", "note"]
LISTING_COLUMNS = [
    "listing_id",
    "maker",
    "body_type",
    "age_range",
    "horsepower",
    "price",
]
AGENT_COLUMNS = [
    "agent_no",
    "client_no",
    "business",
    "agent_type",
    "branch",
    "appointed_date",
    "credit_limit",
]

JDBC_CONF_PREFIX = "spark.riskloom.jdbc."


def claim_file_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export claims as CSV (with and without a header) and JSON, then read each format back."""
    output = JobOutput(spark, "claim_file_round_trip", out_dir)
    claims = read_table(spark, data_dir, "claim_records")

    def round_trip_csv(name: str, header: bool) -> DataFrame:
        path = output.csv(claims, name, header=header)
        return read_csv(spark, path, claims.schema, header, CLAIM_COLUMNS)

    round_trips = {
        "csv_header": lambda: round_trip_csv("csv_header", header=True),
        "csv_plain": lambda: round_trip_csv("csv_plain", header=False),
        "json": lambda: read_json(
            spark, output.json(claims, "json"), claims.schema, CLAIM_COLUMNS
        ),
    }
    results = zip(round_trips, run_concurrently(spark, *round_trips.values()))
    tagged_dfs = [
        df.selectExpr(f"'{name}' as file_format", "*") for name, df in results
    ]
    return reduce(DataFrame.union, tagged_dfs).withColumn(
        "claim_date", parse_yyyymmdd("claim_date")
    )


def column_documents_to_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export listings as column-oriented JSON, parse them back into rows and write those as CSV."""
    output = JobOutput(spark, "column_documents_to_rows", out_dir)
    listings = read_table(spark, data_dir, "vehicle_listings").select(*LISTING_COLUMNS)
    serialized = to_column_documents(listings, "listing_id")
    documents = spark.read.text(output.publish("documents", serialized.write.text))
    parsed = materialize(
        from_column_documents(documents, "value", "listing_id", listings.schema)
    )
    output.csv(parsed)
    return parsed


def database_load_and_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    connection: Mapping[str, str] | None = None,
    table: str = "agents",
    connections: int = 4,
) -> DataFrame:
    """Append life agents and then all others to a database table, and export the active agents.

    ``connection`` holds JDBC options and defaults to the ``spark.riskloom.jdbc.<option>`` session
    config. ``connections`` is the number of concurrent read or write tasks.
    """
    database = Database(spark, connection or _get_jdbc_options(spark), connections)
    agents = read_table(spark, data_dir, "agents")
    database.append(agents.filter("business <=> 'life'"), table)
    database.append(agents.filter("not business <=> 'life'"), table)

    select_list = ", ".join(map(database.quote, AGENT_COLUMNS))
    active_query = f"SELECT {select_list} FROM {table} WHERE {database.quote('ended_date')} = {NULL_DATE_SENTINEL}"
    active_agents = materialize(database.query(active_query, split_by="agent_no"))
    JobOutput(spark, "database_load_and_extract", out_dir).csv(active_agents)
    return active_agents


def _get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    options = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
    if "url" not in options:
        raise ValueError(f"pass a connection or set {JDBC_CONF_PREFIX}url")
    return options
