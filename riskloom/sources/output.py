"""Versioned output storage for a job's tables, models and reports."""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from riskloom.runtime.workspace import new_checkpoint_path
from riskloom.sources.files import write_csv, write_json
from riskloom.sources.model_store import load_model, save_model
from riskloom.sources.storage import list_committed_folders, write_text

log = logging.getLogger("riskloom")

PUBLISHED_MARKER = "_PUBLISHED"
MAX_LOGGED_ROWS = 1000


class JobOutput:
    """Job outputs under ``<out_dir>/<job>``. ``out_dir`` defaults to a new shared checkpoint path.

    A rerun replaces a table, model or report atomically: it writes the next numbered version and
    commits it with an empty ``_PUBLISHED`` marker. The latest committed version is the current one.
    Files are never overwritten or deleted, so readers never see a mix of two runs, and an
    interrupted write leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.root = out_dir or new_checkpoint_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{self.job}/{name}"

    def editions(self, name: str = "result") -> list[str]:
        """List the paths of all published versions of ``name``, oldest first."""
        return list_committed_folders(self.spark, self.path(name), PUBLISHED_MARKER)

    def current(self, name: str = "result") -> str:
        """Return the path of the latest published version."""
        if not (version_paths := self.editions(name)):
            raise FileNotFoundError(f"nothing has been published in {self.path(name)}")
        return version_paths[-1]

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn``, commit it, and return its path."""
        versions = [
            int(path.rsplit("/", 1)[-1].split("-")[0]) for path in self.editions(name)
        ]
        folder = self.path(
            f"{name}/{max(versions, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(folder)
        write_text(self.spark, f"{folder}/{PUBLISHED_MARKER}", "")
        log.info("%s published %s", self.job, folder)
        return folder

    def csv(self, df: DataFrame, name: str = "result", **options) -> str:
        """Publish as CSV, with a header by default. ``options`` are passed to ``write_csv``."""
        return self.publish(name, lambda folder: write_csv(df, folder, **options))

    def json(self, df: DataFrame, name: str) -> str:
        return self.publish(name, lambda folder: write_json(df, folder))

    def parquet(self, df: DataFrame, name: str) -> DataFrame:
        """Publish as Parquet and return a DataFrame that reads the published files."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def model(self, model, name: str = "model"):
        """Save a model and return the reloaded copy, so that scoring uses the persisted model."""
        self.publish(name, lambda folder: save_model(self.spark, model, folder))
        return self.saved_model(name)

    def saved_model(self, name: str = "model"):
        """Load the latest model saved by this or an earlier run, or return None if none exists."""
        version_paths = self.editions(name)
        return load_model(self.spark, version_paths[-1]) if version_paths else None

    def report(self, name: str, figures: dict | list | DataFrame) -> None:
        """Log metrics and publish them under ``reports/<name>``.

        DataFrames are written as JSON Lines, and are not logged if they exceed ``MAX_LOGGED_ROWS``.
        """
        if isinstance(figures, DataFrame):
            json_df = figures.select(
                to_json(struct("*"), {"ignoreNullFields": "false"})
            )
            rows = json_df.take(MAX_LOGGED_ROWS + 1)
            if len(rows) > MAX_LOGGED_ROWS:
                self.publish(f"reports/{name}", json_df.write.text)
                return
            filename, text = "part-00000.txt", "\n".join(line for (line,) in rows)
        else:
            filename, text = "figures.json", json.dumps(
                figures, default=_to_json_serializable
            )
        self.publish(
            f"reports/{name}",
            lambda folder: write_text(self.spark, f"{folder}/{filename}", text),
        )
        log.info("%s %s: %s", self.job, name, text)


def _to_json_serializable(value):
    return value.tolist() if hasattr(value, "tolist") else str(value)
