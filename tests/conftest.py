"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import MessageLogWriter
from wordweir.session import SHARED_FOLDER_SETTING, build_session
from wordweir.sources.tables import TRIGGER_BYTES_SETTING

SETTINGS = {
    # Retry failed tasks, as a cluster would.
    "spark.master": "local[*,2]",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # UTC+05:45 exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # Process one file per micro-batch.
    TRIGGER_BYTES_SETTING: "1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session("wordweir-tests", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case tables, with streaming tables shuffled across several files."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir, seed=7)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(spark: SparkSession, tmp_path) -> MessageLogWriter:
    return MessageLogWriter(spark, tmp_path / "log")


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "output")
