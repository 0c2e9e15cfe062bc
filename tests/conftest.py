"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from leadmill import local_session
from leadmill.operators.domains import SuffixList
from leadmill.sources.warehouse import Warehouse
from tests.support import SUFFIX_RULES, frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8, "6g", {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def suffixes(spark) -> SuffixList:
    return SuffixList(frame(spark, "suffix_rules", SUFFIX_RULES))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for one test, then restore the original values."""
    original_conf = {}

    def set_options(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small test data spans multiple partitions, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
