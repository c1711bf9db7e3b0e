import os

import pytest

from inktrail import build_session
from tests.awkward_export import write_edge_case_export, write_export

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def exports(tmp_path_factory):
    """Map export names to directories: three scale factors, plus edge-case and empty exports."""
    samples_dir = os.environ["TEST_DATA_DIR"]
    return {
        **{name: f"{samples_dir}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_edge_case_export(tmp_path_factory.mktemp("awkward")),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def data_dir(request, exports):
    """Parametrize over the export directories that every query is tested against."""
    return exports[request.param]
