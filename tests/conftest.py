import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from airtally.folders import Folder
from airtally.session import build_session, changed_settings
from tests.awkward import write_edge_case_folder
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a non-UTC time zone to expose timezone-dependent behaviour."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward")).path


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request, data_root, awkward_dir) -> str:
    """Run the test against both the sample dataset and the edge-case dataset."""
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture
def data(tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def spread_out(configure):
    """Disable partition coalescing and use single-row Arrow batches to mimic large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        }
    )
