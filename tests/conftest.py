import os
from pathlib import Path

import pytest

from ledgerloom.session import start_session
from ledgerloom.stages.output import OutputLayout
from tests.awkward import generate_edge_case_tables
from tests.support import LOW_LIMITS_CONF, with_settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = start_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output(tmp_path):
    return OutputLayout(str(tmp_path / "out put"))


@pytest.fixture
def everything_is_hot(spark):
    with with_settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["plain", "split"])
def either_route(request):
    """Run a test twice: with default settings, and with skew handling forced by `everything_is_hot`."""
    if request.param == "split":
        request.getfixturevalue("everything_is_hot")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for table_name, rows in generate_edge_case_tables(seed=1).items():
        write_table(folder, table_name, rows)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request, data_dir):
    """Run a test against both the sample tables and the edge-case tables."""
    return (
        str(data_dir / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("awkward_dir")
    )
