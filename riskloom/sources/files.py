"""CSV and JSON readers and writers that round-trip data losslessly.

Nulls stay distinct from empty strings, and whitespace, quotes, backslashes and line breaks are
preserved.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are each read by one task, so limit their size.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, header: bool = True, split_by: Sequence[str] = ()
) -> None:
    """Write CSV files to a new directory, partitioned by the ``split_by`` columns."""
    writer = df.write.options(**CSV_DIALECT).partitionBy(*split_by)
    writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path, header=header)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read ``columns`` from CSV files, failing if a header does not match ``schema``."""
    # Spark's default null marker is the empty string, which would also turn a quoted "" into null.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    df = reader.csv(
        path, schema=schema, header=header, enforceSchema=False, mode="FAILFAST"
    )
    return df.select(*columns)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line."""
    df.write.json(path, lineSep="\n")


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    return spark.read.json(path, schema=schema, lineSep="\n", mode="FAILFAST").select(
        *columns
    )
