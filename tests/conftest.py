import os
from pathlib import Path

import pytest

from lapledger.runtime import WINDOW_ROWS_SETTING, build_session
from tests.league import League
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=[None, 3], ids=["whole_groups", "split_groups"])
def any_window_size(request, spark):
    """Run a test with the default window row limit, and again with one small enough to split every group."""
    with settings(spark, {WINDOW_ROWS_SETTING: request.param} if request.param else {}):
        yield


@pytest.fixture(scope="module")
def few_partitions(spark):
    """Use three shuffle partitions, for modules that run many jobs on small inputs."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture
def league(spark, tmp_path) -> League:
    return League(tmp_path / "sources")


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
