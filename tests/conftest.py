import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import settings as hypothesis_settings

from billsieve.session import build_session
from billsieve.sources.dataset import Dataset
from billsieve.sources.store import Store
from billsieve.sources.tables import ParquetTable
from tests.helpers import Stopped
from tests.odd_tables import write_edge_case_tables, write_tables

hypothesis_settings.register_profile(
    "repeatable", derandomize=True, database=None, deadline=None, max_examples=500
)
hypothesis_settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("billsieve-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(sample_root, odd_folder, empty_folder) -> list[str]:
    """Return the paths of a sample dataset, an edge-case dataset and an empty dataset."""
    return [str(sample_root / "sf0.001"), odd_folder, empty_folder]


@pytest.fixture
def odd(spark, odd_folder) -> Dataset:
    return Dataset(spark, odd_folder)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.open(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Return a context manager that simulates a job crash just before rows are written to a given table."""
    original_write = ParquetTable._write

    @contextmanager
    def inject_write_failure(target_table: ParquetTable):
        def write_or_fail(table: ParquetTable, *args):
            if table.path == target_table.path:
                raise Stopped
            return original_write(table, *args)

        with monkeypatch.context() as patch:
            patch.setattr(ParquetTable, "_write", write_or_fail)
            yield

    return inject_write_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing so queries are planned as for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
