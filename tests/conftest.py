import os

import pytest
from pyspark.sql import SparkSession

from cinetally.session import DEFAULTS
from tests import samples


@pytest.fixture(scope="session")
def spark():
    """Yield a session with a large UTC offset to expose dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULTS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def larger_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    rows_by_table = {name: [] for name in samples.ARROW_SCHEMAS}
    return samples.write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)
