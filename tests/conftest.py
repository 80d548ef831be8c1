import os
from contextlib import suppress
from pathlib import Path

import pytest

from riskloom.runtime.session import build_session
from tests.support import Tables, write_dirty_tables

DEFAULT_DATASET = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default=DEFAULT_DATASET, help="a folder under TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("riskloom-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(spark, request) -> Tables:
    folder = request.config.getoption("tables", DEFAULT_DATASET)
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))


@pytest.fixture(scope="session")
def rough_tables(spark, tables, tmp_path_factory) -> Tables:
    """Provide tables with extra nulls, duplicates, and skewed keys holding a third of the rows."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_tables(tables.folder, folder)
    return Tables(spark, str(folder))


@pytest.fixture
def own_tables(spark, tmp_path) -> Tables:
    """Provide a folder of empty tables for a test to populate."""
    empty_tables = Tables(spark, str(tmp_path / "tables"))
    empty_tables.create_empty()
    return empty_tables


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configs for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def checkpoints(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each checkpoint written during a test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df, *args, **kwargs):
        checkpointed_df = original_checkpoint(df, *args, **kwargs)
        folder = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        sizes.append(
            sum(
                file.stat().st_size for file in os.scandir(folder.removeprefix("file:"))
            )
        )
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return sizes


@pytest.fixture
def held_shuffles(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of the test's shuffle files still on disk after each checkpoint."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in block_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        }

    dataframe_cls = type(spark.range(0))
    sizes = []
    preexisting_files = list_shuffle_files()
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df, *args, **kwargs):
        checkpointed_df = original_checkpoint(df, *args, **kwargs)
        total_bytes = 0
        for file in list_shuffle_files() - preexisting_files:
            with suppress(FileNotFoundError):
                total_bytes += file.stat().st_size
        sizes.append(total_bytes)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return sizes
