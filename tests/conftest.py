import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables
from zonecover.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # The test data spans a DST transition in this time zone, exposing any use of local time.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request) -> Path:
    return request.getfixturevalue(request.param)
