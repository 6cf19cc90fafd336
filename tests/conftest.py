import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_copy, write_edge_case_copy
from tests.support import DATASET_CONFS, settings
from veilframe import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_copy(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(params=DATASET_CONFS)
def any_tables(request, spark):
    with settings(spark, DATASET_CONFS[request.param]):
        yield request.getfixturevalue(request.param)
