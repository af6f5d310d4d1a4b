import os
from pathlib import Path

import pytest

from cardmill import snapshot
from cardmill.session import build_session
from tests.made_up import write_edge_case_folder, write_empty_folder
from tests.support import AS_OF, TRAINING_CUTOFF

SAMPLE_DATES = {
    snapshot.AS_OF_SETTING: str(AS_OF),
    snapshot.TRAINING_CUTOFF_SETTING: str(TRAINING_CUTOFF),
    snapshot.FORECAST_FROM_SETTING: "2023-10-01",
    snapshot.FORECAST_THROUGH_SETTING: "2024-03-26",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        **SAMPLE_DATES,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the sample dataset and a small edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "out")
