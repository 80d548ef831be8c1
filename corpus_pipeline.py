"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. All
but the last return exactly the columns of the documents table and drop any extra columns,
regardless of name. Empty input produces empty output, and there is no limit on text length.
"""

import hashlib
import os
from functools import partial
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.jobs import read_benchmark
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import pack_pieces
from riskloom.llm.quality import apply_quality_rules, fit_quality_rules
from riskloom.llm.secret_examples import generate_synthetic_findings
from riskloom.llm.secrets import fit_secret_forest, scan_secrets
from riskloom.llm.tokens import tokenize_into_pieces
from riskloom.runtime.workspace import new_checkpoint_path, spread
from riskloom.sources.output import JobOutput
from riskloom.sources.storage import list_file_metadata, read_text, write_text
from riskloom.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SOURCE_TABLES = ("documents", "labels", "benchmark")

# Lineage marker stored with each stage's output to identify the input it was built from.
ORIGIN_FILE = "_ORIGIN"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts.

    Duplicate rows get the same result.
    """
    docs = spread(docs.select(*DOCUMENT_COLUMNS))
    rules = fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates using five-word shingles, keeping one row (lowest id) per group.

    Rows with no words or a null id are never grouped and are always kept.
    """
    return drop_near_duplicates(spread(docs.select(*DOCUMENT_COLUMNS)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain benchmark passages. Null and empty texts are kept."""
    docs = spread(docs.select(*DOCUMENT_COLUMNS))
    scanned_df = find_contamination(docs, read_benchmark(spark, sf_dir))
    return scanned_df.filter("not contaminated").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected rows. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    scanned_df = scan_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return scanned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and sequence position.

    Null text is treated as empty.
    """
    pieces_df = tokenize_into_pieces(spread(docs.select("doc_id", "text")))
    return pack_pieces(pieces_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes Parquet under ``out_dir``, which the next stage reads. ``out_dir`` defaults
    to a new checkpoint directory shared by all executors. A rerun with the same ``out_dir`` reuses
    completed stages whose input, source files, code and tokenizer are unchanged, and publishes a
    new version of the others.
    """
    out_dir = out_dir or new_checkpoint_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    origin = _compute_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        output = JobOutput(spark, name, out_dir)
        if _read_origin(output) != origin:
            output.publish(
                "result",
                partial(_write_stage_output, stage(spark, docs, sf_dir), origin),
            )
        origin = output.current()
        docs = spark.read.parquet(origin)
    return docs


def _compute_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the source file metadata, the code (which holds the settings) and the tokenizer path."""
    sources = [
        list_file_metadata(spark, f"{sf_dir}/{table}.parquet")
        for table in SOURCE_TABLES
    ]
    modules = [Path(__file__), *files("riskloom.llm").iterdir()]
    code = sorted(
        module.read_bytes() for module in modules if module.name.endswith(".py")
    )
    payload = repr((sources, code, os.environ.get("TOKENIZER_DIR")))
    return hashlib.sha256(payload.encode()).hexdigest()


def _read_origin(output: JobOutput) -> str | None:
    for version_dir in output.editions()[-1:]:
        if list_file_metadata(output.spark, f"{version_dir}/{ORIGIN_FILE}"):
            return read_text(output.spark, f"{version_dir}/{ORIGIN_FILE}")
    return None


def _write_stage_output(result: DataFrame, origin: str, folder: str) -> None:
    result.write.parquet(folder)
    write_text(result.sparkSession, f"{folder}/{ORIGIN_FILE}", origin)
