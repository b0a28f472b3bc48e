import os
from pathlib import Path

import hypothesis
import pytest

from claimbook.session import session_builder
from tests.support.awkward import generate_edge_case_tables
from tests.support.jts import Jts
from tests.support.tables import settings, write_tables

hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="comma-separated sample folders to compare results on"
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or "awkward,sf0.01"
        metafunc.parametrize("folder", datasets.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("claimbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture(scope="session")
def samples():
    """Return the folder that holds the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small synthetic tables with many nulls, ties, duplicates and invalid geometries."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def folder(request):
    """Return each dataset used to compare results with an independent reference implementation."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return str(request.getfixturevalue("samples") / request.param)


@pytest.fixture
def scattered(spark):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield spark
