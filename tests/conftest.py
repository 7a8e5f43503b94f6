"""Shared pytest fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fundlake.operators.joins import MAX_BROADCAST_ROWS_SETTING
from fundlake.operators.running import MAX_GROUP_ROWS_SETTING
from fundlake.session import build_session, configure
from tests.awkward_feeds import generate_edge_case_feeds
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Skip the C2 JIT compiler, whose overhead outweighs its benefit for thousands of tiny stages.
        # The Turkish locale checks that results are locale-independent.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.language=tr",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fundlake-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def wide_spark(spark: SparkSession) -> SparkSession:
    """Return a session that exercises large-table code paths on small inputs.

    Partition coalescing and automatic broadcast joins are disabled, and a low group size limit triggers skew
    handling. The non-UTC time zone checks that results do not depend on the session time zone.
    """
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "10")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "40")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample feeds at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))
