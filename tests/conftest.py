import pytest

from tabmine.operators.joins import BROADCAST_BYTES_SETTING
from tabmine.session import build_session, session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run all query tests on this folder below TEST_DATA_DIR, such as sf0.01, or on 'made-up'",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tabmine-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    """Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, settings):
        yield
