"""Test helpers for running jobs, computing expected results in SQL, and building tables."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.catalog import jobs
from riskloom.plans.sql_text import expand
from riskloom.sources.tables import SCHEMAS

# Non-nullable columns, in addition to each table's first column.
REQUIRED_COLUMNS = {
    "client_master": ["client_no"],
    "policy_headers": ["policy_no"],
    "insured_lives": ["policy_no"],
    "claim_records": ["claim_no", "policy_no"],
    "instalments": ["policy_no"],
    "ledger_entries": ["posted_at"],
    "lookups": ["list_name", "item", "lang"],
    "social_captures": ["kind", "target", "captured_at"],
    "card_payments": ["elapsed_seconds", *(f"v{i}" for i in range(1, 29))],
}
SKEWED_COLUMNS = {
    "policy_headers": "owner_no",
    "ledger_entries": "policy_no",
    "instalments": "policy_no",
    "claim_records": "agent_no",
    "vehicle_listings": "maker",
    "market_prices": "market_id",
    "lineitem": "l_partkey",
    "orders": "o_custkey",
}
TABLES_WITH_DUPLICATES = (
    "ledger_entries",
    "social_captures",
    "market_prices",
    "lineitem",
)


class Tables:
    """A directory of source tables that can be queried with Spark and DuckDB."""

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder

    def frame(self, job: str, **options):
        return jobs()[job](self.spark, self.folder, **options)

    def run(self, job: str, key=None, **options) -> pd.DataFrame:
        return _to_indexed_pandas(self.frame(job, **options).toArrow(), key)

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
            return connection.sql(expand(query)).to_arrow_table()

    def rows(self, query: str, key=None) -> pd.DataFrame:
        return _to_indexed_pandas(self.sql(query), key)

    def cells(self, job: str, columns: str = "*") -> list[tuple]:
        """Return the selected columns of a job's result as tuples, sorted by those columns."""
        selected_df = self.frame(job).select(*columns.split())
        return list(map(tuple, selected_df.orderBy(*selected_df.columns).collect()))

    def fill(self, name: str, columns: str, *rows: tuple, **common_values) -> None:
        """Append rows given as tuples of values for ``columns``. Omitted values are null."""
        self.add(
            name, [dict(zip(columns.split(), row)) | common_values for row in rows]
        )

    def create_empty(self) -> None:
        for name in SCHEMAS:
            self.add(name, [])

    def add(self, name: str, rows: list[dict] | pa.Table) -> None:
        """Append rows to a table as a new Parquet file. Omitted columns are null."""
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            )
        table_dir = Path(self.folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )


def _to_indexed_pandas(table: pa.Table, key) -> pd.DataFrame:
    pdf = table.to_pandas()
    return pdf.set_index(key, verify_integrity=True).sort_index() if key else pdf


def count_shuffles(df) -> int:
    """Count the shuffles in a DataFrame's physical plan. Call this before it is executed."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return sum(line.lstrip(" :+-").startswith("Exchange") for line in lines)


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables with damage that is made up for the tests."""
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in TABLES_WITH_DUPLICATES:
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        for index, column in enumerate(table.column_names):
            values = table[column]
            if SKEWED_COLUMNS.get(name) == column:
                values = pc.if_else(
                    rng.random(len(table)) < 1 / 3, values.drop_null()[0], values
                )
            if index and column not in REQUIRED_COLUMNS.get(name, []):
                values = values.take(
                    pa.array(np.arange(len(table)), mask=rng.random(len(table)) < 0.04)
                )
            table = table.set_column(index, column, values)
        if name in TABLES_WITH_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), target_dir / f"{name}.parquet"
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _values_match(actual_row, expected_row), dict(
            zip(actual.column_names, zip(actual_row, expected_row))
        )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded = [
            (value is None, round(value or 0, 5))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and wanted is not None:
        return (
            found == wanted
            or len(found) == len(wanted)
            and all(map(_values_match, found, wanted))
        )
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def get_current_version_dir(out_dir: Path, job: str, name: str) -> Path:
    """Return the directory of the latest published version."""
    return max((out_dir / job / name).glob("*/_PUBLISHED")).parent


def report(out_dir: Path, job: str, name: str):
    version_dir = get_current_version_dir(out_dir, job, f"reports/{name}")
    if (version_dir / "figures.json").exists():
        return json.loads((version_dir / "figures.json").read_text())
    part_files = sorted(version_dir.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def read_published_table(out_dir: Path, job: str, name: str = "result") -> pd.DataFrame:
    """Read the current version of a table that a job published as CSV or Parquet."""
    version_dir = get_current_version_dir(out_dir, job, name)
    csv_files = list(version_dir.rglob("*.csv"))
    return (
        pd.concat(map(pd.read_csv, csv_files))
        if csv_files
        else pd.read_parquet(version_dir)
    )
