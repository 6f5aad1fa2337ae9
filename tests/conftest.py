import logging
import os
from pathlib import Path

import pytest

from lakeferry.session import build_session, get_local_settings
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        get_local_settings(8)
        | {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[8,2]",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.warehouse.dir": str(work_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            # This zone has a DST transition within the data's range (31 March 2024); no result may depend on it.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the folder containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a small edge-case dataset with many nulls, duplicates and unusual strings, and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session", params=["odd", "sample"])
def folder(request) -> str:
    """Parametrize a test over the generated edge-case dataset and a sample dataset."""
    if request.param == "odd":
        return request.getfixturevalue("odd_folder")
    return str(request.getfixturevalue("sample_root") / "sf0.01")
