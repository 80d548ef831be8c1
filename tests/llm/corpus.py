"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

# Names that collide with the operators' internal columns, including case variants.
CONFLICTING_COLUMN_NAMES = (
    "row Number salt n_rows node ROOT bits seen digest found host key a.b".split()
)


def generate_text(seed: int, num_words: int = 120, sentence_length: int = 8) -> str:
    """Generate sentences of random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    starts = range(0, num_words, sentence_length)
    return " ".join(
        " ".join(words[i : i + sentence_length]).capitalize() + "." for i in starts
    )


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts with ids starting at 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    null_string = lit(None).cast("string")
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(
            {
                "lang": null_string,
                "source": null_string,
                "n_chars": length("text").cast("long"),
            }
        )
    )


def write_embeddings(folder: Path, rows: list[tuple]) -> str:
    """Write (id, vector) pairs as the embeddings table in ``folder`` and return the folder path."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / "embeddings.parquet")
    return str(folder)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n "),
    (4, "Ünïcödé text 漢字 🙂\x1f end\x0b\x0cA  B  C"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (None, generate_text(6)),
    (7, generate_text(7, 200_000)),
    (8, "x" * 100_000),
]


def add_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns and ``output_cols``."""
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *output_cols)
        ],
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_sorted_records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
