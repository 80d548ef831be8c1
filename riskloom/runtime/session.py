"""SparkSession setup with recommended defaults. Jobs also work with any other session."""

from pyspark.sql import SparkSession

# Splits skewed join partitions even if the next step could have reused the join's partitioning.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    FORCE_SKEW_JOIN_KEY: "true",
    # Let Spark remove a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "riskloom", conf: dict[str, str] | None = None
) -> SparkSession:
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Enable ``FORCE_SKEW_JOIN_KEY`` unless the session already sets it. Called at job startup."""
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")
