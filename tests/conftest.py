import os
from pathlib import Path

import pytest

from changefold.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    MAX_WHOLE_FILE_BYTES,
    MIN_SEGMENT_ROWS,
    ROWS_PER_KEY_RANGE,
    build_session,
)
from changefold.sinks.warehouse import Warehouse
from changefold.sources.incoming import IncomingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "changefold-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def new_session(spark):
    """Return a factory for isolated sessions. ``as_if_large`` forces the large-table code paths on small data."""

    def create_session(as_if_large=False):
        session = spark.newSession()
        if as_if_large:
            session.conf.set(MIN_SEGMENT_ROWS, "2")
            session.conf.set(MAX_BROADCAST_ROWS, "2")
            session.conf.set(MAX_BROADCAST_BYTES, "10")
            session.conf.set(ROWS_PER_KEY_RANGE, "200")
            session.conf.set(MAX_WHOLE_FILE_BYTES, "1000")
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return session

    return create_session


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, new_session):
    """Return a session, parametrized over the small-table and large-table query plans."""
    return new_session(as_if_large=request.param == "as_if_large")


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def inbox(tmp_path):
    incoming_dir = tmp_path / "incoming"
    incoming_dir.mkdir()
    return incoming_dir


@pytest.fixture
def incoming(spark, inbox):
    return IncomingFolder(spark, inbox)
