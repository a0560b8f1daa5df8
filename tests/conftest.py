from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.helpers import SMALL_DATA_CONF, write_case
from threadtrace.session import build_session, overridden


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def finely_sliced(spark):
    """Lower the size thresholds so that small inputs exercise the code paths for large groups."""
    with overridden(spark, SMALL_DATA_CONF):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_tuning(request):
    if request.param == "sliced":
        request.getfixturevalue("finely_sliced")


@pytest.fixture(scope="session")
def sample_case() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample cases")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_case(tmp_path_factory) -> str:
    return write_case(tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=1))


@pytest.fixture(scope="session")
def empty_case(tmp_path_factory) -> str:
    return write_case(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_case(request) -> str:
    """Provide sample data (default config), edge-case data (low thresholds) and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("finely_sliced")
    return request.getfixturevalue(f"{request.param}_case")
