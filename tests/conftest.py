import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from demandflow.queries.chain import RetailDataset
from demandflow.session import build_session
from demandflow.sources.workspace import Workspace
from tests.hostile_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def chain(spark, hostile_dir):
    return RetailDataset(spark, hostile_dir)


def generated_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    """Data directory with about two dozen series."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Data directory with a few hundred series, enough for accuracy assertions."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Data directory with small, handwritten edge-case tables."""
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(hostile_dir, tmp_path_factory):
    """Data directory with an empty copy of every input table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(hostile_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
