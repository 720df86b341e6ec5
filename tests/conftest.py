import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from dealmill.operators.skew import HOT_KEY_ROWS_SETTING
from dealmill.session import build_session
from dealmill.sources.files import Folder
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """A session that simulates large data: no automatic broadcasts and a low hot-key threshold.

    Partition coalescing is disabled, and the time zone has a DST transition during the change feed.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(HOT_KEY_ROWS_SETTING, "5")
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_book(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_book(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stop_at_commit(monkeypatch):
    """A context manager that fails a job just before its ``nth`` commit, after data is written."""
    original_create_text = Folder.create_text

    @contextmanager
    def inject_commit_failure(nth=1):
        commit_counter = count(1)

        def create_text_or_fail(folder, name, text):
            if next(commit_counter) >= nth:
                raise InterruptedError("stopped by the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure
