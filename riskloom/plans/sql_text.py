"""Load and expand the reference SQL queries stored alongside the jobs.

Each job that can be expressed in SQL has a DuckDB query in a file of the same name, written for
clarity rather than scale. Tests compare the job's output with the query's. ``$name`` in a
statement expands to the contents of ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parents[1]

# The ``REAL_DATE(column)`` macro parses a yyyymmdd number as a date, or returns null if invalid.
REAL_DATE = (
    r"CASE WHEN \1 BETWEEN 10000101 AND 99991231 "
    r"THEN try_strptime(\1::VARCHAR, '%Y%m%d')::DATE END"
)


def load_sql(name: str) -> str:
    (path,) = PACKAGE_DIR.rglob(f"{name}.sql")
    return expand(path.read_text(encoding="utf-8"))


def expand(statement: str) -> str:
    statement = re.sub(r"REAL_DATE\(([\w.]+)\)", REAL_DATE, statement)
    return re.sub(r"\$([a-z]\w+)", lambda match: f"(\n{load_sql(match[1])})", statement)
